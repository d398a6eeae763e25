"""Statistical and machine learning models for fleet readings."""
