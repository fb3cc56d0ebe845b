"""Structured Streaming variants of the ingest, cleaning and indicator jobs."""
