"""Structured Streaming jobs that update tables as bars, files and requests arrive."""
