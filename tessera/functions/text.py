"""Strict conversions from text fields to typed values.

``try_cast`` alone is too lenient for dirty feeds: it accepts ``nan`` and
``Infinity`` as doubles and many timestamp spellings. These helpers accept only
plain decimal numbers and ISO-8601 timestamps and give null for anything else.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, with optional fraction and exponent.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# An integer, optionally signed.
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
# ISO-8601 date and time with a 'T' separator, optional fraction and zone.
ISO_TIMESTAMP_PATTERN = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
                         r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$")


def parse_double(text: Column) -> Column:
    """Finite double from decimal text; null for blanks, ``nan``, words and overflow."""
    value = F.when(text.rlike(DECIMAL_PATTERN), F.trim(text).try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def parse_long(text: Column) -> Column:
    """64-bit integer from integer text; null otherwise (including overflow)."""
    return F.when(text.rlike(INTEGER_PATTERN), F.trim(text).try_cast("bigint"))


def parse_int(text: Column) -> Column:
    """32-bit integer from integer text; null otherwise (including overflow)."""
    return F.when(text.rlike(INTEGER_PATTERN), F.trim(text).try_cast("int"))


def parse_iso_timestamp(text: Column) -> Column:
    """Timestamp from ISO-8601 text (no zone means UTC); null for other spellings."""
    zoned = F.when(text.rlike(r"T.*(Z|[+-][0-9:]+)$"), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_TIMESTAMP_PATTERN), zoned.try_cast("timestamp"))
