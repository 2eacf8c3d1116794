"""Structured Streaming jobs and incremental merges."""
