"""Structured Streaming jobs that incrementally update output tables as study files arrive."""
