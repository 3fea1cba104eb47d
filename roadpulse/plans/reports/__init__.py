"""Query and update the store of nested incident reports."""
