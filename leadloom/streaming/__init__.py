"""Incremental forms of the ingest and media jobs on Structured Streaming."""
