"""Structured Streaming jobs that process CDC feed files as they arrive."""
