"""Adjust p-values for the number of tests made at once (Benjamini and Hochberg)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root


def with_adjusted_p(tests: DataFrame, p: str = "p", adjusted: str = "adjusted_p") -> DataFrame:
    """Append the share of false discoveries to expect if a test and all with smaller p-values count.

    It is the least of ``p * tests / rank`` over this and all greater p-values; equal p-values
    share the last of their ranks. Null p-values are no tests and stay null.

    Distinct p-values are cut into ranges of about equal size. Ranks and minima run within a range,
    and one small row for each range carries them on to the others.
    """
    checkpoint_root(tests.sparkSession)
    tests = tests.checkpoint()
    cut = tests.where(F.col(p).isNotNull()).groupBy(F.col(p).alias("p")).agg(F.count("*").alias("n")).repartitionByRange(
        "p").withColumn("part", F.spark_partition_id()).checkpoint()
    parts = Window.orderBy("part")
    before = cut.groupBy("part").agg(F.sum("n").alias("here")).select(
        "part", (F.sum("here").over(parts) - F.col("here")).alias("before"),
        F.sum("here").over(Window.partitionBy()).alias("tests"))
    in_part = Window.partitionBy("part")
    rank = F.col("before") + F.sum("n").over(in_part.orderBy("p"))
    raised = cut.join(F.broadcast(before), "part").withColumn("raised", F.col("p") * (F.col("tests") / rank))
    after = raised.groupBy("part").agg(F.min("raised").alias("here")).select(
        "part", F.min("here").over(Window.orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)).alias("after"))
    found = raised.join(F.broadcast(after), "part").select(
        F.col("p").alias(p), F.least(F.min("raised").over(in_part.orderBy(F.desc("p"))), "after").alias(adjusted))
    return tests.join(found, p, "left").select(*tests.columns, adjusted)
