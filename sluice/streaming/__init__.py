"""Structured Streaming: maintain the current state and day totals as files land."""

__all__ = []
