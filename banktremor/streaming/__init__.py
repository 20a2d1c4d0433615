"""Structured Streaming jobs that incrementally update news indices and feeds as files arrive."""
