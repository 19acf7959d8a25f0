"""Structured Streaming jobs that incrementally update the layers, sessions and metrics."""
