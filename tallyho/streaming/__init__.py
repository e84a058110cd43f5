"""Structured Streaming jobs over a stream of game messages or bid calls."""
