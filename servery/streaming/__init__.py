"""Structured Streaming jobs. Each micro-batch is committed to the store once."""
