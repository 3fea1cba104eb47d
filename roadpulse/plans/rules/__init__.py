"""Association rules linking combinations of conditions to severe accidents."""
