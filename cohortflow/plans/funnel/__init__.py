"""Funnels and conversion."""
