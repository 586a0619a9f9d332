"""Structured Streaming jobs that update stored tables as results and survey rows arrive."""
