"""Operators that turn raw documents into training data for language models.

They expect DataFrames with an integer `doc_id` and a string `text` column. Nothing else in the
library depends on this package.
"""
