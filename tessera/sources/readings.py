"""Sensor readings: decoding JSON payloads and topic messages into typed rows.

A reading has the fixed schema ``sensor_id int, temperature double, humidity
double, pressure double, status string, ts timestamp``. Feeds are dirty:
numbers arrive as strings, ids as ``"S-12"``, times as epoch milliseconds or
local spellings, whole values as junk or arrays. Decoding therefore parses each
JSON object with every field as text, then converts each field on its own with
strict rules, so one bad field nulls only itself:

- numbers: plain decimal text only (``"23.5"`` parses, ``"NaN"`` does not);
- ``sensor_id``: integer text only;
- ``ts``: ISO-8601 with a ``T`` separator only;
- ``status``: kept exactly as sent.

Everything runs in Spark's JSON functions; no Python touches the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import parse_double, parse_int, parse_iso_timestamp

READING_SCHEMA = T.StructType([
    T.StructField("sensor_id", T.IntegerType(), True),
    T.StructField("temperature", T.DoubleType(), True),
    T.StructField("humidity", T.DoubleType(), True),
    T.StructField("pressure", T.DoubleType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("ts", T.TimestampType(), True),
])
READING_FIELDS = [f.name for f in READING_SCHEMA.fields]
FEATURES = ["temperature", "humidity", "pressure"]

#: Payloads from which a history is dealt out before it is parsed.
MANY_PAYLOADS = 500

READING_TEXT_SCHEMA = T.StructType([T.StructField(f.name, T.StringType(), True)
                                    for f in READING_SCHEMA.fields])

# ISO-8601 with microseconds and zone, used whenever a reading is written as JSON.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
JSON_OPTIONS = {"timestampFormat": JSON_TIMESTAMP_FORMAT, "ignoreNullFields": "true"}


def typed_reading(text: Column) -> Column:
    """A typed reading struct from a struct of text fields (see module notes)."""
    return F.struct(
        parse_int(text["sensor_id"]).alias("sensor_id"),
        parse_double(text["temperature"]).alias("temperature"),
        parse_double(text["humidity"]).alias("humidity"),
        parse_double(text["pressure"]).alias("pressure"),
        text["status"].alias("status"),
        parse_iso_timestamp(text["ts"]).alias("ts"),
    )


def _parsed(json_text: Column, kind: str) -> Column:
    """JSON text read as ``kind``; null for another kind, cut-off text and text after the end.

    The text becomes the only field of an object, so the parser must reach its end.
    """
    return F.from_json(F.concat(F.lit('{"value":'), json_text, F.lit("}")), f"value {kind}")["value"]


def reading_text(json_text: Column) -> Column:
    """The fields of one JSON object as text; null for anything but a complete object."""
    return _parsed(json_text, READING_TEXT_SCHEMA.simpleString())


def payload_texts(payload: Column) -> Column:
    """The elements of a JSON-array payload as structs of text; null unless a complete array.

    An element that isn't an object gives null. The second way, element by element, only
    runs for arrays that hold one.
    """
    direct = _parsed(payload, f"array<{READING_TEXT_SCHEMA.simpleString()}>")
    one_by_one = F.transform(_parsed(payload, "array<variant>"), lambda v: reading_text(F.to_json(v)))
    return F.coalesce(direct, one_by_one)


def payload_readings(payload: Column) -> Column:
    """Array of typed readings of a JSON-array payload (null when it does not parse)."""
    return F.transform(payload_texts(payload), typed_reading)


def encode_reading(reading: Column) -> Column:
    """One reading struct as a JSON object string, null fields left out, ts as ISO-8601."""
    return F.to_json(reading, JSON_OPTIONS)


def spread_payloads(batches: DataFrame) -> DataFrame:
    """The same rows, dealt out evenly to all cores.

    Payloads are small to store and slow to parse, so one task may read all of a table's and
    would then parse them alone.
    """
    return batches.repartition(2 * batches.sparkSession.sparkContext.defaultParallelism)


def spread_long_history(batches: DataFrame) -> DataFrame:
    """The same rows, dealt out as by :func:`spread_payloads` if there are many.

    A short history stays in the tasks that read it, since models trained on a few readings in
    each task have turned out worse.
    """
    return spread_payloads(batches) if batches.count() >= MANY_PAYLOADS else batches


def explode_json_payloads(df: DataFrame, payload_col: str = "payload",
                          keep: Sequence[str] = ("batch_id",)) -> DataFrame:
    """One row per array element of each payload: ``*keep, pos, <reading fields>``.

    Element order is kept as ``pos`` (from 0); repeated readings stay. An
    element that is not a JSON object gives a row of nulls. Payloads that are
    not a complete JSON array give no rows (see :func:`unparseable_payloads`).
    """
    # The parsed texts get a select of their own, so that each payload is parsed once.
    parsed = df.select(*keep, payload_texts(F.col(payload_col)).alias("__texts"))
    exploded = parsed.select(*keep, F.posexplode("__texts").alias("pos", "__text"))
    return _typed_rows(exploded, [*keep, F.col("pos").cast("int").alias("pos")])


def _typed_rows(df: DataFrame, keep: Sequence[str | Column]) -> DataFrame:
    """Typed reading columns from the struct of text in ``__text``."""
    reading = typed_reading(F.col("__text"))
    return df.select(*keep, *[reading[f].alias(f) for f in READING_FIELDS])


def unparseable_payloads(df: DataFrame, payload_col: str = "payload",
                         keep: Sequence[str] = ("batch_id", "path")) -> DataFrame:
    """Payloads that are not a complete JSON array, to set aside with their ids."""
    return (df.filter(payload_texts(F.col(payload_col)).isNull())
              .select(*keep, F.lit("not a complete JSON array").alias("reason")))


def decode_messages(df: DataFrame, keep: Sequence[str] = ("offset",),
                    value_col: str = "value", time_col: str = "timestamp") -> DataFrame:
    """Topic records to typed readings: ``*keep, <reading fields>, kafka_ts``.

    The value is read as UTF-8 text and parsed as one JSON object; junk, empty
    text, ``null`` and arrays give all-null fields. ``kafka_ts`` is the broker time.
    """
    # The parsed text gets a select of its own, so that each value is parsed once.
    parsed = df.select(*keep, F.col(time_col).alias("kafka_ts"),
                       reading_text(F.col(value_col).cast("string")).alias("__text"))
    return _typed_rows(parsed, [*keep, "kafka_ts"]).select(*keep, *READING_FIELDS, "kafka_ts")
