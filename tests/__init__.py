"""Tests for the newsloom library."""
