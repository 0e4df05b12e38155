"""Structured Streaming load of landed sales files."""
