"""Structured Streaming jobs over the event and verification feeds."""
