"""Structured Streaming jobs over the login topic."""
