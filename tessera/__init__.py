"""tessera: cohort statistics, sensor pipelines and quadrature on Spark DataFrames.

The package is organised by what a job touches:

- ``sources``: readers and writers for ratings exports, sensor payloads, message
  topics, run logs, timing sheets and metrics tables.
- ``functions``: column-level helpers (calendar fields, the default integrand,
  Student-t p-values, JSON encoding).
- ``operators``: DataFrame-to-DataFrame building blocks (period filters, cohort
  moments, Welch tests, profiles, trapezoid integration, running totals).
- ``ml``: label indexing, feature assembly, splitting, forest training and
  evaluation on Spark ML.
- ``streaming``: Structured Streaming scoring and archiving with checkpoints.
- ``plans``: whole jobs, each a function of ``(spark, data_dir)`` returning a
  DataFrame over the Parquet tables found in ``data_dir``.
"""

__version__ = "0.1.0"
