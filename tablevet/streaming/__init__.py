"""Structured Streaming jobs: deduplicating ingest, daily quality monitor, edit upserts."""
