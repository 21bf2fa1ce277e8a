"""Structured Streaming jobs that update tables exactly once and accept arbitrarily late data."""
