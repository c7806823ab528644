"""Structured Streaming ingestion of landed order files."""
