"""Funnel, retention and churn analytics for product event logs, on Apache Spark."""

__version__ = "0.1.0"
