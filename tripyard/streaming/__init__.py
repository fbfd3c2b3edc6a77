"""Structured Streaming jobs that incrementally update the lake and the warehouse as source files arrive."""
