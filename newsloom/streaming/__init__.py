"""Structured Streaming jobs. Each returns a started query; call `awaitTermination` to block."""
