"""Statistical and machine learning models for air quality readings."""
