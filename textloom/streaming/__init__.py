"""Structured Streaming jobs over an arriving line feed."""
