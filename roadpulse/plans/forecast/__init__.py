"""Daily accident counts per city and their next-day forecast."""
