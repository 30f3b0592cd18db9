"""Benchmark outputs: captured run logs and timing CSV sheets.

Both arrive as text columns (one log or one CSV file per row). Parsing uses
regular expressions, splits and explodes on the JVM, so a table of millions of
logs is parsed in parallel without leaving generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import parse_double, parse_int, parse_long

# Markers printed by the quadrature programs, followed by the value they report.
WALL_TIME_MARKER = "WALL CLOCK Time:"
INTEGRAL_MARKER = "integral ="
CALL_COUNT_MARKER = "FUNC CALL COUNT:"

LINE_BREAK = r"\r?\n"


def _value_after(text: Column, marker: str) -> Column:
    """The first whitespace-free token after the first occurrence of ``marker``."""
    pattern = marker.replace("(", r"\(").replace(")", r"\)") + r"[ \t]*([^\s]+)"
    return F.regexp_extract(text, pattern, 1)


def parse_run_logs(df: DataFrame, text_col: str = "stdout") -> DataFrame:
    """Append ``wall_time_s``, ``integral`` and ``func_calls`` parsed from a log column.

    Each value is null when its line is missing or its text is not a finite
    number (``-nan`` included). Other lines (warnings, debug output) are ignored.
    """
    text = F.col(text_col)
    return (df.withColumn("wall_time_s", parse_double(_value_after(text, WALL_TIME_MARKER)))
              .withColumn("integral", parse_double(_value_after(text, INTEGRAL_MARKER)))
              .withColumn("func_calls", parse_long(_value_after(text, CALL_COUNT_MARKER))))


def _field(fields: Column, header: Column, names: Sequence[str]) -> Column:
    """The field under the first header name present (null if none is)."""
    positions = [F.array_position(header, n) for n in names]
    pos = F.greatest(*positions) if len(positions) > 1 else positions[0]
    return F.get(fields, (pos - 1).cast("int"))


def _cell(text: Column) -> Column:
    """Empty and ``nan`` cells are missing values."""
    return F.when(~F.lower(text).isin("", "nan"), text)


def parse_timing_sheets(df: DataFrame, content_col: str = "content",
                        keep: Sequence[str] = ("sheet_id", "version")) -> DataFrame:
    """One typed row per data line of CSV sheets stored as text.

    Lines split on CR LF or LF; ``line_no`` is the 1-based position among all
    lines of the sheet. Blank lines and repeats of the header line are skipped.
    Columns are located by header name (``Threads`` or ``Ranks``, ``MinTime(s)``,
    ``FuncCalls``, optional ``Integrand``), so sheets with and without the
    integrand column parse alike.
    """
    def cells(line: Column) -> Column:
        return F.transform(F.split(line, ","), lambda v: F.trim(v))

    # Each step has a select of its own, so that a header or line is split only once.
    sheets = df.select(*keep, F.split(F.col(content_col), LINE_BREAK).alias("__lines"))
    headed = sheets.select(*keep, "__lines", F.element_at("__lines", 1).alias("__header_text"),
                           cells(F.element_at("__lines", 1)).alias("__header"))
    exploded = headed.select(*keep, "__header_text", "__header", F.posexplode("__lines").alias("__pos", "__line"))
    rows = exploded.filter((F.trim("__line") != "") & (F.col("__line") != F.col("__header_text"))).select(
        *keep, "__header", "__pos", cells(F.col("__line")).alias("__fields"))
    header, fields = F.col("__header"), F.col("__fields")
    return rows.select(
        *keep,
        (F.col("__pos") + 1).cast("int").alias("line_no"),
        parse_int(_cell(_field(fields, header, ["Threads", "Ranks"]))).alias("workers"),
        parse_double(_cell(_field(fields, header, ["MinTime(s)"]))).alias("min_time_s"),
        parse_long(_cell(_field(fields, header, ["FuncCalls"]))).alias("func_calls"),
        parse_double(_cell(_field(fields, header, ["Integrand"]))).alias("integrand"))


def write_timing_csv(best: DataFrame, folder: str, keep: Sequence[str], workers_header: str = "Threads") -> None:
    """Write one timing CSV file for each combination of the ``keep`` columns, which name its folder."""
    (best.select(*keep, F.col("workers").alias(workers_header), F.col("min_time_s").alias("MinTime(s)"),
                 F.col("func_calls").alias("FuncCalls"), F.col("integral").alias("Integrand"))
     .repartition(*keep).write.mode("append").option("header", "true").partitionBy(*keep).csv(folder))


def read_timing_csv(spark: SparkSession, paths: str | Sequence[str], keep: str = "") -> DataFrame:
    """Read timing CSV files into typed rows, each file by its own header.

    Adds ``source`` (the file path), and the columns in ``keep`` (as DDL) that the names of
    folders give. Columns may stand in any order and ``Integrand`` may be missing; values may have
    spaces around them; empty and ``nan`` cells are null.
    """
    labels = T.StructType.fromDDL(keep) if keep else T.StructType()
    files = spark.read.schema(T.StructType([T.StructField("value", T.StringType()), *labels])).text(
        paths if isinstance(paths, str) else list(paths), wholetext=True)
    return parse_timing_sheets(files.withColumn("source", F.input_file_name()), "value", ("source", *labels.names)).drop("line_no")
