"""Structured Streaming jobs over report, people and purchase streams."""
