"""Metrics tables: per-micro-batch inference metrics and one-row training reports.

Batch metrics are partitioned by run and batch and written with dynamic
partition overwrite, so a replayed micro-batch replaces its earlier row instead
of adding a second one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.sources.tables import read_table

BATCH_METRICS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType(), True),
    T.StructField("batchId", T.LongType(), True),
    T.StructField("count", T.LongType(), True),
    T.StructField("avgLatency", T.DoubleType(), True),
    T.StructField("alertPct", T.DoubleType(), True),
    T.StructField("throughput", T.DoubleType(), True),
    T.StructField("written_at", T.TimestampType(), True),
])


def read_batch_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Scan a metrics folder written by the scoring stream (all columns)."""
    return spark.read.schema(BATCH_METRICS_SCHEMA).parquet(path)


def read_batch_metrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``inference_batches`` table of a data folder."""
    return read_table(spark, data_dir, "inference_batches")


def write_training_metrics(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write a one-row report as a single CSV file with a header.

    ``overwrite`` replaces an existing report; pass it only for a folder the
    caller created itself.
    """
    mode = "overwrite" if overwrite else "errorifexists"
    df.coalesce(1).write.mode(mode).option("header", "true").csv(path)
