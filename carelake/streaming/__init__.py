"""Structured Streaming forms of the two change logs."""
