"""Structured Streaming jobs that keep marts and reports current."""
