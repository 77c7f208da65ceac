"""Structured Streaming jobs: topic ingestion, event-time windows, user vectors."""
