"""Ingest raw CSV lines into the typed, partitioned archive."""
