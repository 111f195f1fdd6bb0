"""Structured Streaming versions of the cleaning and reporting jobs."""
