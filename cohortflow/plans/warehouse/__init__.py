"""Data cleaning and dimensional modelling."""
