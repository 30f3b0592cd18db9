"""A repeatable split of documents into rows to learn from and rows held out."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """True for about one in ``folds`` ids: CRC-32 of the id as text, divisible by ``folds``.

    A null id counts as empty text.
    """
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % folds == 0
