"""Data sources and output storage."""
