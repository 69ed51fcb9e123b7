"""Structured Streaming jobs and their idempotent table sinks."""
