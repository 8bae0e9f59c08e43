"""Structured Streaming jobs over arriving household submissions."""
