"""Readers for the source files and the live feed, and storage for job output tables."""
