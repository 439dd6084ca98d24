"""Structured Streaming jobs that incrementally update features and scores."""
