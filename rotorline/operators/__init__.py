"""Reusable DataFrame transformations: parsing rules and skew-safe operations on ordered data."""
