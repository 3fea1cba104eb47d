"""Road-accident analytics on Spark: batch jobs, live scoring and serving views."""

__version__ = "0.2.0"
