"""Data quality: pre-load and post-load checks, and audits of changes made during cleaning."""
