"""Hourly statistics by sensor, kept up to date from a message topic.

The stream remembers which messages it has seen and how far each hour has come, so a reading
counts in the hour of its own time, however late it arrives, and a message sent again counts
once. Every micro-batch stores the hours that it changed; the last stored row of an hour holds.
The stream's memory grows with the messages, so it belongs in Spark's RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.readings import decode_messages
from tessera.sources.topic import FolderTopic, KafkaTopic, read_message_stream
from tessera.streaming.consumer import overwrite_batch

HOUR_KEYS = ["sensor_id", "hour"]
HOUR_VALUES = ["readings", "alerts", "mean_temperature", "min_temperature", "max_temperature"]


def hourly_statistics(records: DataFrame) -> DataFrame:
    """Readings, alerts and temperatures by sensor and UTC hour, of a table or a stream of records.

    Messages without a sensor or a time are left out; those with the same bytes count once.
    """
    readings = decode_messages(records, ("value",)).where("sensor_id is not null and ts is not null")
    once = readings.withColumn("digest", F.sha2("value", 256)).dropDuplicates(["digest"])
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 3600) * 3600)
    return once.groupBy("sensor_id", hour.alias("hour")).agg(
        F.count("*").alias("readings"), F.count(F.when(F.col("status") == "ALERT", 1)).alias("alerts"),
        F.avg("temperature").alias("mean_temperature"), F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"))


def update_hours(spark: SparkSession, source: KafkaTopic | FolderTopic, folder: str,
                 max_per_trigger: int | None = None) -> None:
    """Take in what the topic holds beyond the last run, then stop.

    Every micro-batch opens the whole memory of the stream, so by default one takes all there is.
    """
    query = (hourly_statistics(read_message_stream(spark, source, max_per_trigger)).writeStream.outputMode("update")
             .foreachBatch(lambda hours, batch_id: overwrite_batch(hours, f"{folder}/hours", batch_id))
             .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()


def current_hours(spark: SparkSession, folder: str) -> DataFrame:
    """The statistics as last corrected, one row for each sensor and hour."""
    last = F.max_by(F.struct(*HOUR_VALUES), "batchId").alias("last")
    return spark.read.parquet(f"{folder}/hours").groupBy(*HOUR_KEYS).agg(last).select(*HOUR_KEYS, "last.*")
