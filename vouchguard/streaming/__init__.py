"""Structured Streaming jobs that update stored tables incrementally and can be restarted at any point."""
