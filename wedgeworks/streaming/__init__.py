"""Structured Streaming jobs over edge files landing in a folder."""

__all__ = [
]
