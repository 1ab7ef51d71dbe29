"""Structured Streaming versions of the cleaning and daily-count jobs."""
