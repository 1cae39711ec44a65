"""Model training and prediction jobs."""
