"""Structured Streaming jobs over the request, score and servicing feeds."""
