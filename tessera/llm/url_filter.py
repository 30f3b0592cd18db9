"""URL verdicts from host and path rules, and from a host blocklist without a join.

The blocklist is a cascade of Bloom filters over all hosts of the corpus. The first filter
holds the listed hosts; the hosts that it wrongly lets through go into the second, the
listed hosts that the second wrongly lets through into the third, and so on until none is
left. Over the hosts it was made from, the cascade answers without error.

Everything here is DataFrame work; filters are arrays of 64-bit words that scalar subqueries
bring into the plan.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import stored

BITS_PER_KEY, PROBES = 10, 7
#: Most keys that one filter may hold (16 MB); longer lists are joined instead.
MAX_KEYS = (1 << 27) // BITS_PER_KEY

#: Words in host names that put a host on the blocklist.
BLOCKED_WORDS = ["spam", "casino", "poker", "betting", "porn", "xxx", "viagra", "malware", "phishing", "warez"]


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


RULES = [
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """Host of a URL with A-Z as a-z; empty for null and for text without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")),
                       string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """Path of a URL, without query and fragment; empty for null and text without ``://``."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct ``rule`` and ``verdict``; null if none does."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _probes(key: Column, level: int, bits: int) -> list[Column]:
    """Places of a key's bits in the filter of one level."""
    first = F.pmod(F.xxhash64(F.lit(level), key), F.lit(bits))
    step = F.pmod(F.xxhash64(key, F.lit(level)), F.lit(bits - 1)) + 1
    return [(first + step * i) % bits for i in range(PROBES)]


def _bloom_filter(keys: DataFrame, level: int, bits: int) -> DataFrame:
    """One row with the filter's ``words``: an array of ``bits`` / 64 numbers."""
    place = keys.select(F.explode(F.array(*_probes(F.col("key"), level, bits))).alias("place"))
    marked = place.select(F.expr("place div 64").alias("word"),
                          F.expr("shiftleft(1L, cast(place % 64 as int))").alias("mask"))
    empty = keys.sparkSession.range(bits // 64).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("mask"))
    words = marked.union(empty).groupBy("word").agg(F.bit_or("mask").alias("mask"))
    return words.agg(F.transform(F.array_sort(F.collect_list(F.struct("word", "mask"))),
                                 lambda x: x["mask"]).alias("words"))


class BloomCascade:
    """Exact membership for the keys it is made from: column ``key`` and boolean ``listed``.

    Null keys are left out. If a key occurs both listed and not, it counts as listed.
    """

    def __init__(self, keys: DataFrame):
        known = stored(keys.where("key is not null").groupBy("key").agg(
            F.max(F.coalesce("listed", F.lit(False))).alias("listed")), "keys")
        held, others = known.where("listed").select("key"), known.where("not listed").select("key")
        self.levels: list[tuple[DataFrame, int]] = []
        while count := held.count():
            if count > MAX_KEYS:
                raise ValueError(f"{count} keys don't fit a filter; join them instead")
            bits = 64 * max(16, count * BITS_PER_KEY // 64 + 1)
            self.levels.append((stored(_bloom_filter(held, len(self.levels), bits), "filter"), bits))
            let_through = stored(others.where(self._holds(F.col("key"), len(self.levels) - 1)), "let_through")
            held, others = let_through, held

    def _holds(self, key: Column, level: int) -> Column:
        words, bits = self.levels[level]
        found = F.lit(True)
        for place in _probes(key, level, bits):
            word = F.element_at(words.scalar(), (F.floor(place / 64) + 1).cast("int"))
            found &= F.getbit(word, (place % 64).cast("int")) == 1
        return found

    def contains(self, key: Column) -> Column:
        """Whether a key is listed. False for null."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            answer = F.when(self._holds(key, level), answer).otherwise(level % 2 == 1)
        return F.when(key.isNull(), False).otherwise(answer)


def mark_listed(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Add ``listed`` to ``rows``: whether the column ``key`` is listed in ``keys``.

    ``keys`` must name every key of ``rows``. Lists too long for a filter are joined.
    """
    listed = stored(keys.where("listed").select("key").distinct(), "listed")
    if listed.count() <= MAX_KEYS:
        return rows.withColumn("listed", BloomCascade(keys).contains(F.col(key)))
    return rows.join(listed.withColumnRenamed("key", key).withColumn("listed", F.lit(True)), key, "left").withColumn(
        "listed", F.coalesce("listed", F.lit(False)))


def has_blocked_word(host: Column, blocked: list[str]) -> Column:
    """Whether a part of the host name, between dots and hyphens, is one of the words."""
    return F.arrays_overlap(F.split(host, "[.-]"), F.array(*map(F.lit, blocked)))


def judge(pages: DataFrame, rules: list[Rule] | None = None, blocked: list[str] | None = None) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page's ``url``.

    The longest fitting rule decides. Where none fits, ``rule`` is null and the host's place
    on the blocklist decides between ``block`` and ``allow``. Pages without a host are
    allowed by it.
    """
    split = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    hosts = split.select(F.col("host").alias("key")).distinct().withColumn(
        "listed", has_blocked_word(F.col("key"), blocked or BLOCKED_WORDS))
    return mark_listed(split, "host", hosts).withColumn(
        "found", longest_rule(F.col("host"), F.col("path"), RULES if rules is None else rules)).select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"))
