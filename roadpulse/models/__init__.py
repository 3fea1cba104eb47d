"""Severity and forecast models, and the feature preparation shared by training and scoring."""
