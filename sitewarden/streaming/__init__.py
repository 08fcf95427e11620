"""Structured Streaming jobs with exactly-once table updates and no cutoff for late data."""
