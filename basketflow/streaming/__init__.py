"""Structured Streaming jobs that incrementally update tables from folders of incoming files."""
