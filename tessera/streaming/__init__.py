"""Structured Streaming jobs and batch-merge (upsert) tables."""
