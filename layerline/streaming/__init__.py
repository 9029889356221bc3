"""Incremental sales layers: Structured Streaming jobs and a day-keyed upsert store."""
