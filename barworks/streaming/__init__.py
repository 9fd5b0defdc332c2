"""Structured Streaming jobs over landed vendor rows."""
