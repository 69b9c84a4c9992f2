"""Structured Streaming jobs that keep the live tables current."""
