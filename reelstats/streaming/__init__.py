"""Structured Streaming jobs over the rating feed."""
