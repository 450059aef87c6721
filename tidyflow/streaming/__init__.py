"""Structured Streaming sources, sinks and jobs."""

__all__ = [
]
