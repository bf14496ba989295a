"""Readers with declared schemas, and the sinks that write job outputs."""
