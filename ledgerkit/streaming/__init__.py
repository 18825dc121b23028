"""Structured Streaming jobs over the event tables."""
