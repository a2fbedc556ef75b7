"""Structured Streaming jobs: staged ingest of arriving dump files and continuous request scoring."""
