"""Replay delivered accident records as live messages."""
