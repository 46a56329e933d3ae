"""Operators that turn raw text into training data for language models.

See ``README.md`` in this directory for a list. Nothing else in the library depends on this package.
"""
