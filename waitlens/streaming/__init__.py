"""Structured Streaming versions of the collection and consolidation jobs."""
