"""Structured Streaming jobs: continuous ingestion, typing, running audits and per-key state."""

__all__ = [
]
