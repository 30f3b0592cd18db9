"""Jobs over raw topic records (``sensor_messages``): decoding, validation, latency, scores.

Several jobs use a rule-based stand-in score so their results do not depend on
a fitted model: ``score = min(max(temperature, 0) / 200, 1)``, predicted alert
when ``score > 0.5``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.calendar import utc_date
from tessera.operators.trapezoid import integrate_series
from tessera.operators.windows import running_total
from tessera.session import fresh_dir
from tessera.sources.readings import FEATURES, READING_FIELDS, decode_messages
from tessera.sources.tables import read_table

ALERT, NORMAL = "ALERT", "NORMAL"
STAND_IN_BATCH = 1000
STAND_IN_CLOCK_MS = 5000
DAY_MICROS = 86_400_000_000


def decoded_messages(spark: SparkSession, data_dir: str,
                     keep: tuple[str, ...] = ("offset",)) -> DataFrame:
    """Every topic record decoded: ``*keep, <reading fields>, kafka_ts``."""
    return decode_messages(read_table(spark, data_dir, "sensor_messages"), keep)


def stand_in_score(temperature: str | Column = "temperature") -> Column:
    """Rule-based alert score in [0, 1] from temperature; null temperature gives null."""
    t = F.col(temperature) if isinstance(temperature, str) else temperature
    # greatest() and least() pass over nulls, so a missing temperature is kept out of them.
    return F.when(t.isNotNull(), F.least(F.greatest(t, F.lit(0.0)) / F.lit(200.0), F.lit(1.0)))


def predicted_alert(score: Column, threshold: float = 0.5) -> Column:
    """1.0 when the score is above the threshold, else 0.0 (null score stays null)."""
    return F.when(score > F.lit(threshold), F.lit(1.0)).when(score.isNotNull(), F.lit(0.0))


def status_label(status: str | Column = "status") -> Column:
    """1.0 for exactly ALERT, 0.0 for exactly NORMAL, null otherwise."""
    s = F.col(status) if isinstance(status, str) else status
    return F.when(s == F.lit(ALERT), F.lit(1.0)).when(s == F.lit(NORMAL), F.lit(0.0))


def with_latency(df: DataFrame, process_time: Column | None = None,
                 broker_col: str = "kafka_ts") -> DataFrame:
    """Stamp ``process_time`` (default: now) and latency from the broker time.

    ``latency_ms`` truncates both times to whole seconds before subtracting;
    ``latency_precise_ms`` keeps millisecond precision.
    """
    stamped = df.withColumn("process_time", process_time if process_time is not None
                            else F.current_timestamp())
    return (stamped
            .withColumn("latency_ms", (F.unix_seconds("process_time")
                                       - F.unix_seconds(broker_col)) * F.lit(1000))
            .withColumn("latency_precise_ms",
                        F.floor((F.unix_micros("process_time") - F.unix_micros(broker_col))
                                / F.lit(1000)).cast("bigint")))


def stand_in_clock(offset: str = "offset", broker_col: str = "kafka_ts") -> Column:
    """A repeatable processing time: broker time plus ``offset mod 5000`` milliseconds."""
    return F.timestamp_micros(F.unix_micros(broker_col)
                              + F.pmod(F.col(offset), F.lit(STAND_IN_CLOCK_MS)) * F.lit(1000))


def validation_reason() -> Column:
    """First reason a decoded reading cannot be scored, or null when it is valid."""
    all_null = F.lit(True)
    for f in READING_FIELDS:
        all_null = all_null & F.col(f).isNull()
    missing_feature = F.lit(False)
    for f in FEATURES:
        missing_feature = missing_feature | F.col(f).isNull()
    return (F.when(all_null, F.lit("unparseable"))
             .when(missing_feature, F.lit("missing_feature"))
             .when(~F.coalesce(F.col("status").isin(ALERT, NORMAL), F.lit(False)),
                   F.lit("bad_status"))
             .when(F.col("ts").isNull(), F.lit("missing_ts")))


# ---------------------------------------------------------------- whole jobs

def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per topic record, bad ones included (all-null fields), with broker time."""
    return decoded_messages(spark, data_dir)


def message_validation(spark: SparkSession, data_dir: str,
                       quarantine_path: str | None = None) -> DataFrame:
    """Reason each record is not scorable (null when valid); rejected raw values go to a quarantine."""
    records = read_table(spark, data_dir, "sensor_messages")
    judged = decode_messages(records, ("offset", "value")).withColumn("reason", validation_reason())
    target = quarantine_path or fresh_dir(spark, "quarantine", "sensor_messages")
    (judged.filter(F.col("reason").isNotNull()).select("offset", "value", "reason")
           .write.mode("errorifexists").parquet(target))
    return judged.select("offset", "reason")


def message_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processing time from the repeatable stand-in clock and latency at whole-second precision."""
    decoded = decoded_messages(spark, data_dir).select("offset", "kafka_ts")
    return with_latency(decoded, stand_in_clock()).select(
        "offset", "kafka_ts", "process_time", "latency_ms", "latency_precise_ms")


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = decoded_messages(spark, data_dir)
    score = stand_in_score()
    return decoded.withColumn("score", score).withColumn("prediction", predicted_alert(F.col("score")))


def alert_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose stand-in prediction is an alert."""
    return (_scored(spark, data_dir).filter(F.col("prediction") == 1.0)
            .select("offset", "sensor_id", "temperature", "score"))


def scored_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stand-in micro-batch (``offset div 1000``): rows, mean latency, alert percentage."""
    scored = (_scored(spark, data_dir).filter(F.col("score").isNotNull())
              .withColumn("batchId", F.floor(F.col("offset") / F.lit(STAND_IN_BATCH)).cast("bigint")))
    timed = with_latency(scored, stand_in_clock())
    return batch_metrics(timed, "batchId")


def batch_metrics(scored: DataFrame, batch_col: str = "batchId") -> DataFrame:
    """Row count, mean ``latency_ms`` and ``100 * alerts / count`` per non-empty batch."""
    return scored.groupBy(batch_col).agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("latency_ms").alias("avgLatency"),
        (F.lit(100.0) * F.count(F.when(F.col("prediction") == 1.0, 1))
         / F.count(F.lit(1))).alias("alertPct"))


def score_metrics(scored: DataFrame, score_col: str = "score", label_col: str = "label",
                  prediction_col: str = "prediction", block_width: float = 1e-3) -> DataFrame:
    """One row: ``rows``, exact ROC AUC, accuracy and class-weighted F1; null if a class is absent.

    ``AUC = sum over scores s of pos(s) * (neg_below(s) + neg(s) / 2) / (P * N)``,
    so tied scores count one half. Rows are first reduced to one row per
    distinct ``(score, prediction)`` (map-side), then the negatives below each
    score come from a blockwise running total, and a single final aggregate
    gives every figure. No row-level sort and no join of results.
    """
    y = F.col(label_col)
    per_score = scored.groupBy(F.col(score_col).alias("s"), F.col(prediction_col).alias("p")).agg(
        F.count(F.when(y == 1.0, 1)).alias("pos"), F.count(F.when(y == 0.0, 1)).alias("neg"))
    keyed = (per_score.withColumn("__k", F.lit(0))
             .withColumn("__order", F.col("s") / F.lit(block_width)))
    cum = running_total(keyed, ["__k"], "__order", "neg", "neg_upto", block_size=1)
    p = F.col("p")
    totals = cum.agg(
        F.sum(F.col("pos") * (F.col("neg_upto") - F.col("neg") / F.lit(2.0))).alias("c"),
        F.sum("pos").alias("P"), F.sum("neg").alias("N"),
        F.sum(F.when(p == 1.0, F.col("pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(p == 1.0, F.col("neg")).otherwise(0)).alias("fp"),
        F.sum(F.when(p == 0.0, F.col("neg")).otherwise(0)).alias("tn"),
        F.sum(F.when(p == 0.0, F.col("pos")).otherwise(0)).alias("fn"))

    def f1(tp, fp, fn):
        precision = F.coalesce(F.try_divide(tp.cast("double"), (tp + fp).cast("double")), F.lit(0.0))
        recall = F.coalesce(F.try_divide(tp.cast("double"), (tp + fn).cast("double")), F.lit(0.0))
        both = precision + recall
        return F.when(both > 0, 2 * precision * recall / both).otherwise(F.lit(0.0))

    tp, tn, fp, fn = (F.coalesce(F.col(c), F.lit(0)) for c in ("tp", "tn", "fp", "fn"))
    pos, neg = F.coalesce(F.col("P"), F.lit(0)), F.coalesce(F.col("N"), F.lit(0))
    rows = pos + neg
    ok = (pos > 0) & (neg > 0)
    return totals.select(
        rows.cast("bigint").alias("rows"),
        F.when(ok, F.col("c") / (pos.cast("double") * neg)).alias("auc"),
        F.when(ok, (tp + tn) / rows.cast("double")).alias("accuracy"),
        F.when(ok, (pos * f1(tp, fp, fn) + neg * f1(tn, fn, fp)) / rows.cast("double")).alias("f1"))


def prediction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC, accuracy and weighted F1 of the stand-in score against status."""
    scored = (_scored(spark, data_dir).withColumn("label", status_label())
              .filter(F.col("label").isNotNull() & F.col("score").isNotNull()))
    return score_metrics(scored)


def sensor_temperature_integral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and UTC day, the trapezoid integral of temperature over time in degree-hours.

    Identical repeated readings count once. Readings are ordered by time, then
    temperature; each series is cut into hour blocks so no task sorts a whole
    sensor-day.
    """
    readings = (decoded_messages(spark, data_dir)
                .filter(F.col("sensor_id").isNotNull() & F.col("temperature").isNotNull()
                        & F.col("ts").isNotNull())
                .select("sensor_id", "ts", "temperature")
                .dropDuplicates(["sensor_id", "ts", "temperature"]))
    day = utc_date("ts")
    day_start = F.unix_date(day).cast("bigint") * F.lit(DAY_MICROS)
    hours = (F.unix_micros("ts") - day_start) / F.lit(3.6e9)
    series = readings.select("sensor_id", day.alias("day"), hours.alias("hour"), "temperature")
    return integrate_series(series, "hour", "temperature", ["sensor_id", "day"],
                            block_width=1.0, tie_breakers=["temperature"])


def sensor_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's unbroken runs of alerts, with peak temperature and the next normal moment.

    Messages with one sensor and time are one moment, an alert if any of them is. The number
    of normal moments so far numbers the runs; it is counted day by day, so no task sorts all
    moments of a sensor.
    """
    is_alert = F.col("status") == ALERT
    moments = (decoded_messages(spark, data_dir)
               .filter(F.col("sensor_id").isNotNull() & F.col("ts").isNotNull()
                       & F.col("status").isin(ALERT, NORMAL))
               .groupBy("sensor_id", "ts")
               .agg(F.min(F.when(is_alert, 0).otherwise(1)).alias("normal"),
                    F.max(F.when(is_alert, F.col("temperature"))).alias("temperature"))
               .withColumn("micros", F.unix_micros("ts")))
    counted = running_total(moments, ["sensor_id"], "micros", "normal", "normals", block_size=DAY_MICROS)
    # A normal moment ends the run before it, so it is grouped with that one.
    alert_ts = F.when(F.col("normal") == 0, F.col("ts"))
    return (counted.groupBy("sensor_id", (F.col("normals") - F.col("normal")).alias("episode"))
            .agg(F.min(alert_ts).alias("started_at"), F.max(alert_ts).alias("ended_at"),
                 F.count(alert_ts).alias("moments"), F.max("temperature").alias("max_temperature"),
                 F.min(F.when(F.col("normal") == 1, F.col("ts"))).alias("recovered_at"))
            .filter(F.col("moments") > 0).drop("episode"))
