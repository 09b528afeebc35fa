"""Structured Streaming jobs that incrementally update tables and handle arbitrarily late readings."""
