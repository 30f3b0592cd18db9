"""Calendar fields from Unix-seconds columns, always in UTC.

Dates are computed with integer day arithmetic rather than through the session
time zone, so results do not depend on ``spark.sql.session.timeZone``. Values
that are really milliseconds are still read as seconds and give far-future
dates; they are never corrected.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_date(epoch_seconds: str | Column) -> Column:
    """UTC calendar date of a Unix-seconds value (null stays null)."""
    days = F.floor(_col(epoch_seconds) / F.lit(SECONDS_PER_DAY))
    return F.date_from_unix_date(days.try_cast("int"))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    micros_per_day = SECONDS_PER_DAY * 1_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(micros_per_day)).cast("int"))


def with_calendar(df: DataFrame, epoch_col: str = "timestamp") -> DataFrame:
    """Append ``date``, ``year`` and ``month`` derived from a Unix-seconds column."""
    return (df.withColumn("date", epoch_date(epoch_col))
              .withColumn("year", F.year("date"))
              .withColumn("month", F.month("date")))


def month_range_bounds(year: int, first_month: int, last_month: int) -> tuple[int, int]:
    """Half-open Unix-seconds bounds ``[lo, hi)`` of an inclusive month range in UTC.

    Filtering on these raw bounds is equivalent to filtering on the derived year
    and month, and unlike the derived columns it reaches the Parquet scan.
    """
    if not (1 <= first_month <= last_month <= 12):
        raise ValueError(f"bad month range {first_month}..{last_month}")
    utc = _dt.timezone.utc
    lo = _dt.datetime(year, first_month, 1, tzinfo=utc)
    hi = (_dt.datetime(year + 1, 1, 1, tzinfo=utc) if last_month == 12
          else _dt.datetime(year, last_month + 1, 1, tzinfo=utc))
    return int(lo.timestamp()), int(hi.timestamp())
