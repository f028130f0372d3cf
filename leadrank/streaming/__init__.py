"""Structured Streaming queries that incrementally update scores, call lists and counts."""
