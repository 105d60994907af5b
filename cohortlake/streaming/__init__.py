"""Structured Streaming jobs that incrementally update lake tables as files arrive."""
