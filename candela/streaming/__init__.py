"""Streaming jobs over the landed bar feed: ingest, running coverage, latest close, refresh on arrival."""
