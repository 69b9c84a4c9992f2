"""Feature engineering for model training and serving."""
