"""Shared test utilities: synthetic tables, reference implementations and assertion helpers."""
