"""Structured Streaming jobs that read from file sources."""
