"""Operators for preparing a text corpus as training data."""
