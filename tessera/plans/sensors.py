"""Sensor-history jobs over the ``sensor_batches`` table.

Each row of the table is one fetched batch: a JSON array of readings as text.
``history_readings`` turns it into one typed row per array element; every
profile and training input below starts from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.student_t import t_test_p_value
from tessera.ml.split import holdout_part
from tessera.operators.profile import describe_numeric, profile_counts, quantiles
from tessera.operators.welch import welch_columns
from tessera.session import fresh_dir
from tessera.sources.history import read_json_history, write_json_history
from tessera.sources.readings import (FEATURES, READING_FIELDS, encode_reading,
                                      explode_json_payloads, payload_readings,
                                      spread_long_history, spread_payloads,
                                      unparseable_payloads)
from tessera.sources.tables import read_table
from tessera.sources.topic import FolderTopic, publish_records, reading_messages

CLASSES = ("NORMAL", "ALERT")


def history_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings of every batch payload: ``batch_id, pos, <reading fields>``."""
    batches = read_table(spark, data_dir, "sensor_batches").select("batch_id", "payload")
    return explode_json_payloads(spread_long_history(batches), "payload", ("batch_id",))


def labelled(readings: DataFrame) -> DataFrame:
    """Readings whose status is exactly one of the two classes."""
    return readings.filter(F.col("status").isin(*CLASSES))


# ---------------------------------------------------------------- ingest and storage

def sensor_payload_explode(spark: SparkSession, data_dir: str,
                           quarantine_path: str | None = None) -> DataFrame:
    """One row per array element of every payload; unparseable payloads go to a quarantine."""
    batches = read_table(spark, data_dir, "sensor_batches")
    target = quarantine_path or fresh_dir(spark, "quarantine", "sensor_batches")
    unparseable_payloads(batches).write.mode("errorifexists").parquet(target)
    return explode_json_payloads(batches, "payload", ("batch_id",))


def ingest_batches(batches: DataFrame, history_folder: str, topic: FolderTopic) -> DataFrame:
    """Store each non-empty parsed batch as one JSON-array file, then publish its readings.

    Returns ``batch_id, readings`` for the batches written. History is written
    before anything is published, and the history read back must hold exactly
    the published readings; a mismatch raises.
    """
    parsed = (spread_payloads(batches.select("batch_id", "payload"))
              .select("batch_id", payload_readings(F.col("payload")).alias("readings"))
              .filter(F.size("readings") > 0)).persist()
    write_json_history(parsed, history_folder)
    published = parsed.select("batch_id", F.posexplode("readings").alias("pos", "r")) \
                      .select("batch_id", "pos", *[F.col("r")[f].alias(f) for f in READING_FIELDS])
    publish_records(reading_messages(published), topic)
    counts = parsed.select("batch_id", F.size("readings").cast("bigint").alias("readings"))
    spark = batches.sparkSession
    stored = read_json_history(spark, history_folder).count()
    expected = counts.agg(F.coalesce(F.sum("readings"), F.lit(0))).first()[0]
    if stored != expected:
        raise RuntimeError(f"history holds {stored} readings, expected {expected}")
    parsed.unpersist()
    return counts


def sensor_history_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole ingest job: history files and one keyless message per reading, under fresh folders."""
    batches = read_table(spark, data_dir, "sensor_batches")
    history = fresh_dir(spark, "sensor_history")
    topic = FolderTopic(fresh_dir(spark, "sensor_topic"))
    return ingest_batches(batches, history, topic)


def sensor_records_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every history reading as one JSON object string, null fields left out."""
    readings = history_readings(spark, data_dir)
    return readings.select("batch_id", "pos",
                           encode_reading(F.struct(*[F.col(f) for f in READING_FIELDS]))
                           .alias("json"))


# ---------------------------------------------------------------- profiles

def sensor_history_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total readings, non-null ids and statuses, exact NORMAL and ALERT counts."""
    return profile_counts(history_readings(spark, data_dir), "sensor_id", "status", CLASSES)


def sensor_history_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of each feature over the history."""
    return describe_numeric(history_readings(spark, data_dir), FEATURES)


def sensor_describe_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature statistics for NORMAL and ALERT readings side by side."""
    return describe_numeric(labelled(history_readings(spark, data_dir)), FEATURES, ("status",))


def sensor_profile_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: readings, class counts, alert share, feature means, first and last time."""
    readings = history_readings(spark, data_dir).filter(F.col("sensor_id").isNotNull())
    normal = F.count(F.when(F.col("status") == "NORMAL", 1))
    alert = F.count(F.when(F.col("status") == "ALERT", 1))
    return (readings.groupBy("sensor_id")
                    .agg(F.count(F.lit(1)).alias("readings"), normal.alias("normal"),
                         alert.alias("alert"),
                         *[F.avg(f).alias(f"mean_{f}") for f in FEATURES],
                         F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
                    .withColumn("alert_share",
                                F.try_divide(F.col("alert").cast("double"),
                                             (F.col("normal") + F.col("alert")).cast("double")))
                    .select("sensor_id", "readings", "normal", "alert", "alert_share",
                            *[f"mean_{f}" for f in FEATURES], "first_ts", "last_ts"))


def sensor_feature_welch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch t-test of each feature between ALERT (first) and NORMAL (second) readings."""
    readings = labelled(history_readings(spark, data_dir))
    aggs = []
    for f in FEATURES:
        for cls, tag in (("ALERT", "alert"), ("NORMAL", "normal")):
            v = F.when(F.col("status") == cls, F.col(f))
            aggs += [F.count(v).alias(f"{f}_{tag}_n"), F.avg(v).alias(f"{f}_{tag}_mean"),
                     F.var_samp(v).alias(f"{f}_{tag}_var")]
    summary = readings.agg(*aggs)
    rows = F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"),
                 *[F.col(f"{f}_{tag}_{s}").alias(f"{tag}_{s}")
                   for tag in ("alert", "normal") for s in ("n", "mean", "var")])
        for f in FEATURES]))
    long = summary.select(rows)
    t, dof = welch_columns(F.col("alert_mean"), F.col("alert_var"), F.col("alert_n"),
                           F.col("normal_mean"), F.col("normal_var"), F.col("normal_n"))
    return (long.withColumn("t", t).withColumn("df", dof)
                .withColumn("p", t_test_p_value(F.col("t"), F.col("df")))
                .select("feature", F.col("alert_n").alias("n_alert"),
                        F.col("normal_n").alias("n_normal"),
                        F.col("alert_mean").alias("mean_alert"),
                        F.col("normal_mean").alias("mean_normal"), "t", "df", "p"))


def sensor_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of each feature per class."""
    return quantiles(labelled(history_readings(spark, data_dir)), FEATURES,
                     [0.25, 0.5, 0.75, 0.99], ["q25", "q50", "q75", "q99"], ("status",))


# ---------------------------------------------------------------- training inputs

def status_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label index per distinct status: 0 for the most frequent, ties by status (byte order).

    The window runs over the small table of distinct statuses, not over readings.
    """
    counts = (history_readings(spark, data_dir).filter(F.col("status").isNotNull())
              .groupBy("status").agg(F.count(F.lit(1)).alias("count")))
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("status").asc()))
    return counts.select("status", "count", (rank - 1).cast("double").alias("label"))


def feature_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature, humidity and pressure as one array per reading, null as NaN."""
    readings = history_readings(spark, data_dir)
    nan = F.lit(float("nan"))
    complete = F.lit(True)
    for f in FEATURES:
        complete = complete & F.col(f).isNotNull()
    return readings.select(
        "batch_id", "pos",
        F.array(*[F.coalesce(F.col(f), nan) for f in FEATURES]).alias("features"),
        complete.alias("complete"))


def holdout_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Repeatable 80/20 train/test part of every history reading (hash of key and seed)."""
    readings = history_readings(spark, data_dir)
    return readings.select("batch_id", "pos",
                           holdout_part(["batch_id", "pos"], seed, 0.8).alias("part"))

