"""Structured Streaming jobs over landing lines as they arrive."""
