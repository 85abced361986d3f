"""Structured Streaming jobs: topic-to-bronze ingest and the disturbed replay run."""
