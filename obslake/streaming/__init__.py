"""Structured Streaming jobs that keep silver tables current."""
