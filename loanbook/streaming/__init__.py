"""Structured Streaming jobs over arriving state and reserve rows."""
