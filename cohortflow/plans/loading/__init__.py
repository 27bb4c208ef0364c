"""Event ingestion and export."""
