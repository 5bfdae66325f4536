"""Structured Streaming jobs that incrementally update pair counts, sessions and alerts."""
