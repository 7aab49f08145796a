"""Structured Streaming jobs over the live comment feed."""
