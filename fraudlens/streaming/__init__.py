"""Structured Streaming jobs with exactly-once, late-data-safe outputs."""
