"""Structured Streaming versions of the counting jobs over a stream of delivered lines."""
