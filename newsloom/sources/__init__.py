"""Data sources and sinks: tables, topics, exports and saved models."""
