"""Keep one row per key: the greatest by an ordering, decided in a grouped aggregate.

``max(struct(order..., rest...))`` picks the winning row with a partial
aggregate on each input partition before the shuffle, so replays of a hot key
are reduced locally instead of being sorted together in one task as a
``row_number()`` window would require. Struct ordering puts nulls first, so in a
maximum a null order field loses to any value (descending, nulls last).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple (all columns kept).

    Remaining ties are broken by the other columns in schema order, so the
    choice is deterministic.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    order_fields = [(F.col(o) if isinstance(o, str) else o).alias(f"__o{i}")
                    for i, o in enumerate(order)]
    packed = F.struct(*order_fields, *[F.col(c).alias(f"__v{i}") for i, c in enumerate(others)])
    best = df.groupBy(*keys).agg(F.max(packed).alias("__best"))
    return best.select(*keys, *[F.col(f"__best.__v{i}").alias(c) for i, c in enumerate(others)]) \
               .select(*df.columns)
