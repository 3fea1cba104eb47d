"""Batch jobs and queries.

Functions named ``run_*`` are jobs: they take DataFrames and a warehouse and write their outputs.
Functions taking ``(spark, data_dir)`` are queries: they read the tables in that directory and use
a temporary warehouse for any job they run.
"""
