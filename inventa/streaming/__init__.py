"""Structured Streaming jobs over landed responses that keep arriving as files."""
