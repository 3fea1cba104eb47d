"""Severity model training, evaluation and scoring."""
