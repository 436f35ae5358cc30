"""Predict the lifetime value of new customers from their first weeks, using Apache Spark."""

__version__ = "0.1.0"
