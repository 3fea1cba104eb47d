"""Statistical analysis of severity by weather, darkness and road features."""
