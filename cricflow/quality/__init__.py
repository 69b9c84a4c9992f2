"""Data quality rules, quality gates, profiling and feature drift detection."""
