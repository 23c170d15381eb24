"""Structured Streaming jobs over arriving feed records and review pages."""
