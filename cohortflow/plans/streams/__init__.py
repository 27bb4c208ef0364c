"""Streaming jobs, run over archived input."""
