"""Structured Streaming jobs over arriving audit documents and exported lines."""
