"""Stores of scored batches that stay the same when a batch runs again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.messages import (STAND_IN_BATCH, batch_metrics, predicted_alert, stand_in_clock, stand_in_score,
                                    with_latency)
from tessera.sources.readings import decode_messages
from tessera.streaming.scoring import StreamPaths


def stand_in_scored(records: DataFrame) -> DataFrame:
    """Records with the rule-based score, in batches of :data:`STAND_IN_BATCH` offsets."""
    scored = decode_messages(records).withColumn("score", stand_in_score()).where("score is not null")
    return with_latency(scored, stand_in_clock()).select(
        F.floor(F.col("offset") / STAND_IN_BATCH).alias("batchId"), "offset", "sensor_id", "score",
        predicted_alert(F.col("score")).alias("prediction"), "latency_ms")


def store_scored(scored: DataFrame, paths: StreamPaths) -> None:
    """Write predictions and metrics of whole batches, each in place of what it wrote before.

    ``scored`` has ``batchId``, ``prediction`` and ``latency_ms``, and may hold many batches. Each
    batch has files of its own, however small, so the work is dealt out by their number, not their size.
    """
    tasks = 2 * scored.sparkSession.sparkContext.defaultParallelism
    dealt = F.xxhash64("batchId")  # by ``batchId`` alone, Spark may reuse the metrics' own, merged partitions
    for rows, folder in ((scored, paths.predictions), (batch_metrics(scored), paths.metrics)):
        (rows.repartition(tasks, dealt).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batchId").parquet(folder))


def stores_digest(spark: SparkSession, paths: StreamPaths) -> list[tuple]:
    """Row count and order-free hash of both stores, equal for equal contents."""
    stores = [spark.read.parquet(folder) for folder in (paths.predictions, paths.metrics)]
    return [tuple(df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()) for df in stores]


def replay(batch: DataFrame, paths: StreamPaths) -> None:
    """Run stored batches again; an error if either store then holds anything else."""
    before = stores_digest(batch.sparkSession, paths)
    store_scored(batch, paths)
    after = stores_digest(batch.sparkSession, paths)
    if before != after:
        raise RuntimeError(f"the replay changed the stores from {before} to {after}")


def stored_batches(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Each batch's metrics beside what the store of predictions holds of it."""
    held = spark.read.parquet(paths.predictions).groupBy("batchId").agg(
        F.count("*").alias("stored_predictions"), F.count(F.when(F.col("prediction") == 1, 1)).alias("stored_alerts"))
    return spark.read.parquet(paths.metrics).join(held, "batchId", "left").select(
        F.col("batchId").cast("long"), "count", "avgLatency", "alertPct", F.coalesce("stored_predictions", F.lit(0)).alias(
            "stored_predictions"), F.coalesce("stored_alerts", F.lit(0)).alias("stored_alerts"))
