"""Operators that prepare text, page and embedding collections as training data."""
