"""Incremental ingest: forecast files handled as they land, with Structured Streaming."""
