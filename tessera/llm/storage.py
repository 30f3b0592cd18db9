"""Working tables and Arrow batches shared by the corpus jobs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import fresh_dir

#: Rows of a few numbers or words, some tens of MB, that every task may hold.
BROADCAST_ROWS = 300_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder of the shared working area and read it back.

    Cuts the lineage: when an executor is lost, later steps read the table again instead
    of recomputing what led to it. The folder lies under ``spark.checkpoint.dir`` and
    stays there, since the returned DataFrame reads from it.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """Mark ``df`` for broadcast if ``counted``, a stored table it comes from, is small.

    By default ``df`` itself is counted. Beyond :data:`BROADCAST_ROWS` it is joined as usual.
    """
    return F.broadcast(df) if (counted or df).count() <= BROADCAST_ROWS else df


def schema_with(df: DataFrame, added: str) -> T.StructType:
    """The schema of ``df`` followed by the columns that ``added`` declares."""
    return T.StructType([*df.schema.fields, *T.StructType.fromDDL(added).fields])


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = 4 << 20) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut batches into runs of rows with about ``max_bytes`` of text, given as UTF-8 bytes.

    A null text is given as empty bytes. Every row comes whole, however long it is.
    """
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_binary())
        start, held = 0, 0
        values: list[bytes] = []
        for row in range(len(texts)):
            value = texts[row].as_py() or b""
            values.append(value)
            held += len(value)
            if held >= max_bytes:
                yield batch.slice(start, row + 1 - start), values
                start, held, values = row + 1, 0, []
        if values:
            yield batch.slice(start), values
