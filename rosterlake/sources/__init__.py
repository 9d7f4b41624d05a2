"""Data I/O: source schemas, CSV ingestion and table storage."""
