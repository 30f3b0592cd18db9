"""Drift of live sensor readings from the history that the model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.calendar import utc_date
from tessera.plans.messages import decoded_messages
from tessera.plans.sensors import history_readings
from tessera.session import checkpoint_root
from tessera.sources.readings import FEATURES


def _value_counts(readings: DataFrame, day) -> DataFrame:
    """How often each ``feature`` has each ``value`` on each ``day``; null and NaN values are left out."""
    pairs = F.inline(F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in FEATURES)))
    return readings.select(day.alias("day"), pairs).where("value is not null and not isnan(value)").groupBy(
        "feature", "value", "day").agg(F.count("*").alias("n"))


def distribution_distance(history: DataFrame, live: DataFrame, day) -> DataFrame:
    """Greatest distance between each day's distribution of a feature and that of the history, exactly.

    The distance is greatest at a live value or just below one, so both shares are counted up
    there. Distinct values are cut into ranges of about equal size; counts run within a range and
    add to those of the ranges before, so that no task holds a whole feature.
    """
    checkpoint_root(live.sparkSession)
    counts = _value_counts(history, F.lit(None).cast("date")).withColumn("old", F.col("n")).withColumn("n", F.lit(0)).union(
        _value_counts(live, day).withColumn("old", F.lit(0)))
    cut = counts.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id()).checkpoint()

    def before(value: str, *keys: str) -> DataFrame:
        """Total of ``value`` in all earlier ranges: a row for each range and key."""
        order = Window.partitionBy("feature", *keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        return cut.groupBy("feature", *keys, "part").agg(F.sum(value).alias("total")).select(
            "feature", *keys, "part", F.coalesce(F.sum("total").over(order), F.lit(0)).alias(f"{value}_before"))

    in_part = Window.partitionBy("feature", "part")
    upto = cut.withColumn("old_upto", F.sum("old").over(in_part.orderBy("value"))).withColumn(
        "old_here", F.sum("old").over(Window.partitionBy("feature", "part", "value"))).where("day is not null").withColumn(
        "n_upto", F.sum("n").over(Window.partitionBy("feature", "part", "day").orderBy("value")))
    totals = cut.where("day is null").groupBy("feature").agg(
        F.sum("old").alias("history_n"), (F.sum(F.col("old") * F.col("value")) / F.sum("old")).alias("history_mean"))
    days = cut.where("day is not null").groupBy("feature", "day").agg(
        F.sum("n").alias("live_n"), (F.sum(F.col("n") * F.col("value")) / F.sum("n")).alias("live_mean"))
    placed = upto.join(before("old"), ["feature", "part"]).join(
        before("n", "day").where("day is not null"), ["feature", "day", "part"]).join(days, ["feature", "day"]).join(
        totals, "feature", "left")

    def gap(live_count, old_count):
        return F.abs(live_count / F.col("live_n") - old_count / F.col("history_n"))

    live_upto, old_upto = F.col("n_before") + F.col("n_upto"), F.col("old_before") + F.col("old_upto")
    distance = F.greatest(gap(live_upto, old_upto), gap(live_upto - F.col("n"), old_upto - F.col("old_here")))
    return placed.groupBy("day", "feature", "live_n", "history_n", "live_mean", "history_mean").agg(
        F.max(distance).alias("distance")).withColumn("history_n", F.coalesce("history_n", F.lit(0)))


def sensor_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of each day's live readings from the stored history, by feature."""
    return distribution_distance(history_readings(spark, data_dir), decoded_messages(spark, data_dir), utc_date("kafka_ts"))
