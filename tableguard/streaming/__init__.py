"""Structured Streaming ingestion and alerting, resumable from checkpoints."""
