"""Batch lookups of statistics by name."""
