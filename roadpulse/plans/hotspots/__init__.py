"""Accident hotspot detection using spatial grids or clustering."""
