"""Data profiling and quality audits for the event log."""
