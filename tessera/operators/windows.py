"""Running aggregates that stay parallel when one partition key is hot.

A plain ``sum(...).over(Window.partitionBy(run).orderBy(batch))`` sends every
row of a run to one task. When one run holds a third of all rows that task
becomes the whole job. Here the ordered key is cut into fixed-width blocks:

1. a grouped aggregate gives each ``(partition, block)`` its total (map-side
   partial aggregation, one small row per block);
2. a window over that small block table gives each block the total of all
   earlier blocks;
3. a window over ``(partition, block)`` gives the running sum inside a block;
4. one equi-join on ``(partition, block)`` adds the two.

No task sees more than one block of one partition's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

DEFAULT_BLOCK = 4096


def running_total(df: DataFrame, partition_by: Sequence[str], order_col: str, value_col: str,
                  out_col: str = "running_total", block_size: int = DEFAULT_BLOCK,
                  extra_partition_min: Sequence[str] = ()) -> DataFrame:
    """Append ``out_col`` = sum of ``value_col`` over rows with ``order_col`` up to this row's.

    ``order_col`` must be numeric. Rows tied on ``order_col`` share one value
    (range semantics). For every column ``c`` in ``extra_partition_min`` a column
    ``<c>_partition_min`` holds its minimum over the whole partition.
    """
    parts = list(partition_by)
    blk = "__block"
    # Two branches start from these rows; the checkpoint keeps them from being made twice.
    checkpoint_root(df.sparkSession)
    keyed = df.withColumn(blk, F.floor(F.col(order_col) / F.lit(block_size))).checkpoint()
    block_aggs = [F.sum(value_col).alias("__block_sum")]
    block_aggs += [F.min(c).alias(f"__block_min_{c}") for c in extra_partition_min]
    blocks = keyed.groupBy(*parts, blk).agg(*block_aggs)
    earlier = Window.partitionBy(*parts).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*parts)
    prefix = blocks.select(
        *parts, blk,
        F.coalesce(F.sum("__block_sum").over(earlier), F.lit(0)).alias("__before"),
        *[F.min(f"__block_min_{c}").over(whole).alias(f"{c}_partition_min")
          for c in extra_partition_min])
    inside = Window.partitionBy(*parts, blk).orderBy(order_col).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    within = keyed.withColumn("__within", F.sum(value_col).over(inside))
    joined = within.join(prefix, on=[*parts, blk], how="inner")
    return (joined.withColumn(out_col, F.col("__before") + F.col("__within"))
                  .drop("__before", "__within", blk))
