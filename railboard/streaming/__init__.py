"""Structured Streaming jobs that load each micro-batch into a store exactly once."""
