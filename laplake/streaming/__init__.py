"""Structured Streaming jobs over a live packet capture."""
