"""Reports and recommendations for coaches, analysts and tournament planners."""
