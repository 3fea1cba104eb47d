"""Orchestration of a deployment's jobs in execution order."""
