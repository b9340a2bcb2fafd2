"""Structured Streaming jobs that keep summaries current as rows arrive."""
