"""Structured Streaming jobs: continuous ingestion of landed responses and a live index."""
