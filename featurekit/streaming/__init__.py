"""Structured Streaming versions of the ingestion, upsert and aggregation jobs."""
