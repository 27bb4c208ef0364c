"""Readers and writers for input datasets, stored tables, CSV exports and databases."""
