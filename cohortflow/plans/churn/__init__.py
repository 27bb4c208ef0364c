"""Inactivity churn."""
