"""Structured Streaming: line sources, idempotent batch sinks and the stream jobs."""
