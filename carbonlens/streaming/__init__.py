"""Structured Streaming jobs over arriving credit and activity files."""
