"""Structured Streaming jobs.

Functions named ``start_*`` start a streaming job and return its active query. Functions that take
``(spark, data_dir)`` run such a job until it has processed the entire recorded stream in that
directory, then return its stored output.
"""
