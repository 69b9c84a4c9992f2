"""The warehouse: cleaned tables, dimensions, aggregates and facts."""
