"""Structured Streaming: append-only table sources, scorers and stateful alerts."""
