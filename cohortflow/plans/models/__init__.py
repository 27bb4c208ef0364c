"""Statistical and machine learning models."""
