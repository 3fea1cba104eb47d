"""Exact and approximate descriptive queries over the archive."""
