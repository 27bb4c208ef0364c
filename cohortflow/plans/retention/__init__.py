"""Retention and active users."""
