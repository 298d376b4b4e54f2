"""Structured Streaming jobs over the statistics and grading feeds."""
