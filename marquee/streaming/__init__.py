"""Structured Streaming versions of the cleaning, store and summary jobs."""
