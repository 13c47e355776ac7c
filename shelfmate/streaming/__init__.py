"""Structured Streaming jobs that incrementally update tables from ratings and page views."""
