"""Structured Streaming jobs over the booking change feed."""
