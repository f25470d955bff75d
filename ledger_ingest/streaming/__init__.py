"""Structured Streaming jobs over landed files and transaction streams."""
