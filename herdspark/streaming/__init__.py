"""Structured Streaming jobs that keep the herd tables current as records arrive."""
