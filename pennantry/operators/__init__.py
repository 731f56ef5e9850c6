"""Reusable DataFrame transformations. Points remain exact decimals throughout this package."""
