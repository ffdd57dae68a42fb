"""Predict the gender-and-age cohort of mobile devices from their usage logs with Spark."""

__version__ = "0.1.0"
