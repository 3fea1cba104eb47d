"""Reports aggregated directly from the raw input lines and published as views."""
