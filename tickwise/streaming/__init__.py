"""Structured Streaming jobs over the bar message stream."""
