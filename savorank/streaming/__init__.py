"""Continuous ingestion of the review feed with Structured Streaming."""
