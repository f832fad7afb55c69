"""Structured Streaming forms of the landing and publishing jobs."""
