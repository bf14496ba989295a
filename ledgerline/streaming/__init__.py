"""Structured Streaming jobs that keep the current version of keyed records as deliveries arrive."""
