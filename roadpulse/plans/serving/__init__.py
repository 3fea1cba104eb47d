"""Dashboard queries over the published views."""
