"""Weekly retraining of the sensor status model on a growing history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.ml.models import cross_validate_forest, evaluate, fit_rows
from tessera.ml.published import publish
from tessera.plans.models import can_train
from tessera.session import fresh_dir
from tessera.sources.readings import explode_json_payloads, spread_long_history
from tessera.sources.tables import read_table

REPORT = "week_start date, trainCount long, testCount long, auc double, accuracy double, f1 double"


def weekly_readings(batches: DataFrame) -> DataFrame:
    """Labelled, complete readings with the Monday (UTC) of the week their batch was fetched in."""
    # Days since 1970-01-05, a Monday, are cut to whole weeks.
    days = F.floor(F.unix_seconds("fetched_at") / 86400) - 4
    week = F.date_from_unix_date((F.floor(days / 7) * 7 + 4).cast("int"))
    payloads = spread_long_history(batches.select("fetched_at", "payload"))
    return fit_rows(explode_json_payloads(payloads, keep=("fetched_at",)).withColumn("week_start", week))


def retrain_weekly(batches: DataFrame, path: str) -> DataFrame:
    """For each week but the first, train on all earlier ones, test on it, and publish at ``path``.

    One row for each week. Measures are null where the earlier readings can't be trained on
    (then nothing is published), and ``auc`` where the week holds one class only.
    """
    spark = batches.sparkSession
    readings = weekly_readings(batches).persist()
    counts = {(row["week_start"], row["status"]): row["count"] for row in
              readings.groupBy("week_start", "status").count().collect()}
    rows: list[tuple] = []
    for week in sorted({week for week, _ in counts})[1:]:
        earlier, own = readings.where(F.col("week_start") < week), readings.where(F.col("week_start") == week)
        sizes = (sum(n for (day, _), n in counts.items() if day < week), sum(n for (day, _), n in counts.items() if day == week))
        if not can_train(earlier):
            rows.append((week, *sizes, None, None, None))
            continue
        pipeline = cross_validate_forest(earlier).pipeline
        scores = evaluate(pipeline, own)
        auc = scores["auc"] if sum(day == week for day, _ in counts) == 2 else None
        rows.append((week, *sizes, auc, scores["accuracy"], scores["f1"]))
        publish(pipeline, spark.createDataFrame(rows[-1:], REPORT), path)
    readings.unpersist()
    return spark.createDataFrame(rows, REPORT)


def sensor_weekly_retraining(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Retrain week by week over the sensor history; the last model stays at ``path``, ready for scoring."""
    return retrain_weekly(read_table(spark, data_dir, "sensor_batches"), path or fresh_dir(spark, "weekly_model"))
