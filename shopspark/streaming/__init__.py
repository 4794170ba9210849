"""Structured Streaming jobs over the request log, each with a batch twin."""
