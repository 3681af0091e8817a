"""Structured Streaming jobs: index maintenance, search answers and tier lookups."""
