"""Period filters and cohort splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.calendar import month_range_bounds

ABOVE = "above"
BELOW = "below"


def filter_period(df: DataFrame, year: int = 2014, first_month: int = 4,
                  last_month: int = 6, epoch_col: str = "timestamp") -> DataFrame:
    """Keep rows whose Unix-seconds timestamp falls in one year's inclusive month range (UTC).

    The test runs on the raw epoch column with half-open bounds, which is exact for
    integer seconds and is pushed into the Parquet scan as a range filter. Null
    timestamps drop. No other column is inspected.
    """
    lo, hi = month_range_bounds(year, first_month, last_month)
    ts = F.col(epoch_col)
    return df.filter((ts >= F.lit(lo)) & (ts < F.lit(hi)))


def is_measured(value: str | Column) -> Column:
    """True for a non-null, non-NaN numeric value."""
    v = F.col(value) if isinstance(value, str) else value
    return v.isNotNull() & ~F.isnan(v)


def cohort_of(value: str | Column, pivot: float = 3.0) -> Column:
    """``'above'`` for values strictly above the pivot, ``'below'`` strictly below.

    The pivot itself, nulls and NaN belong to no cohort (null). NaN is excluded
    explicitly because Spark orders it above every number.
    """
    v = F.col(value) if isinstance(value, str) else value
    return (F.when(~is_measured(v), F.lit(None).cast("string"))
             .when(v > F.lit(pivot), F.lit(ABOVE))
             .when(v < F.lit(pivot), F.lit(BELOW)))
