"""Structured Streaming jobs over the article feed and the request log."""
