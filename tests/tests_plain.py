"""Readings decoded in plain Python, to compare Spark's results with."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

from tessera.sources.readings import READING_FIELDS

_NUM = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
_INT = re.compile(r"^\s*[+-]?[0-9]+\s*$")
_ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
                  r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$")


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def plain_reading(obj):
    """Plain-Python decoding of one element, with the same strict rules."""
    if not isinstance(obj, dict):
        return (None,) * 6
    sid, t, h, p, st, ts = (_text(obj.get(k)) for k in READING_FIELDS)

    def num(x):
        if x is None or not _NUM.match(x):
            return None
        v = float(x)
        return v if math.isfinite(v) else None

    def ival(x):
        if x is None or not _INT.match(x):
            return None
        v = int(x)
        return v if -2**31 <= v < 2**31 else None

    def when(x):
        if x is None or not _ISO.match(x):
            return None
        return dt.datetime.fromisoformat(x.replace("Z", "+00:00")).astimezone(
            dt.timezone.utc).replace(tzinfo=None)

    return (ival(sid), num(t), num(h), num(p), st, when(ts))


def plain_payload(text):
    try:
        value = json.loads(text)
    except (ValueError, TypeError):
        return None
    return value if isinstance(value, list) and text.lstrip().startswith("[") else None
