"""Structured Streaming versions of the payload ingest and the activity assessment."""
