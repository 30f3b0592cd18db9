"""Scaling analysis of quadrature benchmark runs.

A sweep runs one program version at several worker counts, three times each.
The reports keep the best (minimum) wall time per worker count and compare it
with the one-worker time of the same sweep or version.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import fresh_dir
from tessera.sources.tables import read_table
from tessera.sources.timing import parse_run_logs, parse_timing_sheets, read_timing_csv, write_timing_csv


def best_of_runs(runs: DataFrame, by: tuple[str, ...] = ("sweep_id", "workers"),
                 time_col: str = "wall_time_s", first_run: int = 1) -> DataFrame:
    """Minimum time per group, with call count and integral taken from the first run."""
    is_first = F.col("run") == F.lit(first_run)
    return runs.groupBy(*by).agg(
        F.min("version").alias("version"),
        F.min(time_col).alias("min_time_s"),
        F.max(F.when(is_first, F.col("func_calls"))).alias("func_calls"),
        F.max(F.when(is_first, F.col("integral"))).alias("integral"))


def with_speedup(df: DataFrame, group: str, time_col: str, workers_col: str = "workers",
                 out_col: str = "speedup") -> DataFrame:
    """Append ``time at one worker / time`` within each ``group`` (null when either is missing).

    The window runs over already-aggregated rows (one per worker count), so each
    partition holds a few dozen rows.
    """
    base = F.max(F.when(F.col(workers_col) == 1, F.col(time_col))).over(Window.partitionBy(group))
    return df.withColumn(out_col, F.try_divide(base, F.col(time_col)))


def union_versions(tables: Mapping[str, DataFrame], label_col: str = "version") -> DataFrame:
    """Tag each table with its version label and concatenate them, keeping duplicates."""
    out = None
    for label, df in tables.items():
        tagged = df.withColumn(label_col, F.lit(label))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    if out is None:
        raise ValueError("no tables to union")
    return out


def series_by_version(rows: DataFrame, x: str = "workers", y: str = "func_calls",
                      version_col: str = "version") -> DataFrame:
    """One row per version holding its ``(x, y)`` points sorted by ``x`` then ``y``.

    This is the data behind a scaling chart; each series lives in one row by
    definition, so its size is that of the chart.
    """
    points = F.sort_array(F.collect_list(F.struct(F.col(x).alias(x), F.col(y).alias(y))))
    return (rows.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
                .groupBy(version_col).agg(points.alias("points")))


# ---------------------------------------------------------------- whole jobs

def _parsed_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_run_logs(read_table(spark, data_dir, "run_logs"), "stdout")


def run_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wall time, integral and call count parsed from every captured run log."""
    return _parsed_logs(spark, data_dir).select(
        "run_id", "version", "workers", "run", "wall_time_s", "integral", "func_calls")


def scaling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole timing analysis: best of three per worker count and sweep, with speed-up."""
    best = best_of_runs(_parsed_logs(spark, data_dir))
    return with_speedup(best, "sweep_id", "min_time_s").select(
        "sweep_id", "workers", "version", "min_time_s", "func_calls", "integral", "speedup")


def integral_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sweep: how many runs reported an integral and whether they all agree."""
    return _parsed_logs(spark, data_dir).groupBy("sweep_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count("integral").alias("parsed"),
        F.count_distinct("integral").alias("distinct_values"),
        (F.max("integral") - F.min("integral")).alias("spread")) \
        .withColumn("agree", F.col("distinct_values") == 1)


def timing_sheet_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every stored timing sheet."""
    sheets = read_table(spark, data_dir, "timing_sheets")
    return parse_timing_sheets(sheets).select(
        "sheet_id", "line_no", "version", "workers", "min_time_s", "func_calls", "integrand")


def timing_series_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Function calls against worker count, one sorted series per version."""
    sheets = parse_timing_sheets(read_table(spark, data_dir, "timing_sheets"))
    return series_by_version(sheets, "workers", "func_calls", "version")


def speedup_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fastest time per version and worker count over all sheets, with speed-up and efficiency."""
    sheets = parse_timing_sheets(read_table(spark, data_dir, "timing_sheets"))
    best = (sheets.filter(F.col("workers").isNotNull())
                  .groupBy("version", "workers")
                  .agg(F.count_distinct("sheet_id").alias("files"),
                       F.min("min_time_s").alias("best_time_s")))
    with_su = with_speedup(best, "version", "best_time_s")
    return with_su.select("version", "workers", "files", "best_time_s", "speedup",
                          F.try_divide(F.col("speedup"), F.col("workers").cast("double"))
                          .alias("efficiency"))


def compare_versions(times: DataFrame) -> DataFrame:
    """Fastest time of each version on the same problem and workers, and how much slower it is than the best."""
    best = times.groupBy("args", "workers", "version").agg(
        F.count_distinct("sweep_id").alias("sweeps"), F.min("min_time_s").alias("best_time_s"))
    # A window holds a row for each version.
    fastest = F.min("best_time_s").over(Window.partitionBy("args", "workers"))
    return best.withColumn("slowdown", F.try_divide("best_time_s", fastest))


def timing_version_comparison(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write each sweep's timing file, read the files of every version back and compare the versions."""
    folder = folder or fresh_dir(spark, "timing_files")
    best = best_of_runs(_parsed_logs(spark, data_dir), ("args", "sweep_id", "workers"))
    labels = ("version", "args", "sweep_id")
    write_timing_csv(best.where("version <> 'mpi'"), folder, labels)
    write_timing_csv(best.where("version = 'mpi'"), folder, labels, "Ranks")
    versions = [row["version"] for row in best.select("version").distinct().collect()]
    if not versions:
        return compare_versions(best)
    return compare_versions(union_versions(
        {version: read_timing_csv(spark, f"{folder}/version={version}", "args string, sweep_id long") for version in versions}))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_PARSED_LOGS = r"""
parsed AS (
  SELECT run_id, sweep_id, version, workers, run,
    CASE WHEN isfinite(TRY_CAST(regexp_extract(stdout, 'WALL CLOCK Time:[ \t]*([^\s]+)', 1) AS DOUBLE))
         THEN TRY_CAST(regexp_extract(stdout, 'WALL CLOCK Time:[ \t]*([^\s]+)', 1) AS DOUBLE) END
      AS wall_time_s,
    CASE WHEN isfinite(TRY_CAST(regexp_extract(stdout, 'integral =[ \t]*([^\s]+)', 1) AS DOUBLE))
         THEN TRY_CAST(regexp_extract(stdout, 'integral =[ \t]*([^\s]+)', 1) AS DOUBLE) END
      AS integral,
    TRY_CAST(regexp_extract(stdout, 'FUNC CALL COUNT:[ \t]*([^\s]+)', 1) AS BIGINT) AS func_calls
  FROM run_logs)
"""

RUN_LOG_PARSE_SQL = f"""
WITH {_PARSED_LOGS}
SELECT run_id, version, workers, run, wall_time_s, integral, func_calls FROM parsed
"""

SCALING_REPORT_SQL = f"""
WITH {_PARSED_LOGS},
best AS (
  SELECT sweep_id, workers, min(version) AS version, min(wall_time_s) AS min_time_s,
         max(func_calls) FILTER (WHERE run = 1) AS func_calls,
         max(integral) FILTER (WHERE run = 1) AS integral
  FROM parsed GROUP BY sweep_id, workers)
SELECT sweep_id, workers, version, min_time_s, func_calls, integral,
       max(min_time_s) FILTER (WHERE workers = 1) OVER (PARTITION BY sweep_id) / min_time_s
         AS speedup
FROM best
"""

INTEGRAL_AGREEMENT_SQL = f"""
WITH {_PARSED_LOGS}
SELECT sweep_id, count(*) AS runs, count(integral) AS parsed,
       count(DISTINCT integral) AS distinct_values, max(integral) - min(integral) AS spread,
       count(DISTINCT integral) = 1 AS agree
FROM parsed GROUP BY sweep_id
"""

_SHEET_ROWS = r"""
s AS (SELECT sheet_id, version, regexp_split_to_array(content, '\r?\n') AS lines FROM timing_sheets),
l AS (SELECT sheet_id, version, lines[1] AS header, unnest(lines) AS line,
             generate_subscripts(lines, 1) AS line_no FROM s),
f AS (SELECT sheet_id, version, CAST(line_no AS INTEGER) AS line_no,
             list_transform(string_split(header, ','), lambda x: trim(x)) AS hf,
             list_transform(string_split(line, ','), lambda x: trim(x)) AS vf
      FROM l WHERE trim(line) <> '' AND line <> header),
c AS (SELECT sheet_id, version, line_no,
             vf[greatest(list_position(hf, 'Threads'), list_position(hf, 'Ranks'))] AS w,
             vf[list_position(hf, 'MinTime(s)')] AS t,
             vf[list_position(hf, 'FuncCalls')] AS fc,
             vf[list_position(hf, 'Integrand')] AS ig
      FROM f),
rows AS (
  SELECT sheet_id, line_no, version,
    TRY_CAST(CASE WHEN lower(w) NOT IN ('', 'nan') THEN w END AS INTEGER) AS workers,
    CASE WHEN isfinite(TRY_CAST(CASE WHEN lower(t) NOT IN ('', 'nan') THEN t END AS DOUBLE))
         THEN TRY_CAST(t AS DOUBLE) END AS min_time_s,
    TRY_CAST(CASE WHEN lower(fc) NOT IN ('', 'nan') THEN fc END AS BIGINT) AS func_calls,
    CASE WHEN isfinite(TRY_CAST(CASE WHEN lower(ig) NOT IN ('', 'nan') THEN ig END AS DOUBLE))
         THEN TRY_CAST(ig AS DOUBLE) END AS integrand
  FROM c)
"""

TIMING_SHEET_READ_SQL = f"""
WITH {_SHEET_ROWS}
SELECT sheet_id, line_no, version, workers, min_time_s, func_calls, integrand FROM rows
"""

TIMING_SERIES_BY_VERSION_SQL = f"""
WITH {_SHEET_ROWS}
SELECT version, list({{'workers': workers, 'func_calls': func_calls}} ORDER BY workers, func_calls)
         AS points
FROM rows WHERE workers IS NOT NULL AND func_calls IS NOT NULL GROUP BY version
"""

SPEEDUP_BY_VERSION_SQL = f"""
WITH {_SHEET_ROWS},
best AS (SELECT version, workers, count(DISTINCT sheet_id) AS files, min(min_time_s) AS best_time_s
         FROM rows WHERE workers IS NOT NULL GROUP BY version, workers),
su AS (SELECT *, max(best_time_s) FILTER (WHERE workers = 1) OVER (PARTITION BY version)
                   / best_time_s AS speedup FROM best)
SELECT version, workers, files, best_time_s, speedup, speedup / workers AS efficiency FROM su
"""

TIMING_VERSION_COMPARISON_SQL = f"""
WITH {_PARSED_LOGS},
best AS (SELECT args, workers, version, count(DISTINCT sweep_id) AS sweeps, min(wall_time_s) AS best_time_s
         FROM parsed JOIN (SELECT run_id, args FROM run_logs) USING (run_id) GROUP BY args, workers, version)
SELECT *, best_time_s / nullif(min(best_time_s) OVER (PARTITION BY args, workers), 0) AS slowdown FROM best
"""
