"""Structured Streaming jobs that update stored tables as raw files arrive."""
