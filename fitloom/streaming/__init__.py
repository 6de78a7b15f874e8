"""Structured Streaming queries for ingestion, scoring and monitoring. All resume from their checkpoints."""
