"""Structured Streaming jobs: auto-ingest of notified files and running aggregates."""
