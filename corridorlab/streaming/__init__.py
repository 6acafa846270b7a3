"""Continuous ingestion of delivered export files with Structured Streaming."""
