"""Whole jobs, each a function of ``(spark, data_dir)`` that returns a DataFrame."""
