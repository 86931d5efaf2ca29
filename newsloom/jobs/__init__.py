"""Batch job entry points with caller-supplied sources and sinks."""
