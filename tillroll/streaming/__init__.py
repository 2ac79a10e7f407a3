"""Structured Streaming jobs, arrival-order replay and idempotent sinks."""
