"""Structured Streaming jobs: event ingest, outcome upserts and incremental features."""
