"""Ball-by-ball cricket analytics on PySpark: warehouse, features, models and live tables."""

__version__ = "0.1.0"
