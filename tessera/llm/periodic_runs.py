"""Periodic runs: stretches of a text in which the same words come again at least four times.

Every factor (row of words) of length 1, 2, 4, 8 and so on gets a number, equal for equal
factors: that of length 2L follows from those of its two halves. In a run of period p, with
L/2 < p <= L, each factor of length L comes again exactly p words later, so that successive
occurrences of factors form arithmetic progressions. A row of neighbouring factors with the
same distance p to their next occurrence is then one whole run: it can't be extended, has no
smaller period, and is found for one L only.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import schema_with, text_blocks

#: A run holds its period at least so many times, and has at least so many words.
LEAST_TIMES, LEAST_WORDS = 4, 6
_RUNS = "runs array<struct<start: bigint, length: bigint, period: bigint>>"


def find_runs(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs, sorted by start and period.

    ``words`` holds a number of 0 or more for each word and -1 between documents, the longest
    of which has ``longest`` words. Factors that occur only once are left out of later steps.
    """
    names = words.astype(np.int64)
    at = np.flatnonzero(names >= 0)
    keys, size, found = names[at], 1, [np.empty((3, 0), np.int64)]
    while len(at) and LEAST_TIMES * (size // 2 + 1) <= longest:
        order = np.argsort(keys, kind="stable")
        at, keys = at[order], keys[order]
        again, gap = keys[1:] == keys[:-1], np.diff(at)
        found.append(_progressions(at[:-1], gap, again & (2 * gap > size) & (gap <= size), size))
        repeated = np.append(again, False) | np.append(False, again)
        names[:] = -1
        names[at[repeated]] = np.cumsum(np.append(True, ~again))[repeated]
        at = np.flatnonzero(names[:-size] >= 0)
        at = at[names[at + size] >= 0]
        keys = names[at] * (len(names) + 1) + names[at + size]
        size *= 2
    start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _progressions(at: np.ndarray, gap: np.ndarray, near: np.ndarray, size: int) -> np.ndarray:
    """Join neighbouring factors of ``size`` words with the same gap to runs that are long enough."""
    order = np.argsort(at[near])
    at, gap = at[near][order], gap[near][order]
    new = np.append(True, (np.diff(at) != 1) | (np.diff(gap) != 0))[:len(at)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at))[:len(first)] - 1
    length, period = at[last] - at[first] + size + gap[first], gap[first]
    return np.array([at[first], length, period])[:, length >= np.maximum(LEAST_WORDS, LEAST_TIMES * period)]


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Find the periodic runs of every whole ``text`` and cut each down to its first period.

    Words are what stands between ASCII white space. Adds ``runs`` (start, length and period
    in words, by start and then period) and ``collapsed``, the remaining words joined by single
    spaces. All columns stay; those with the two names are replaced. A null or empty text has
    no runs and collapses to an empty one. Every row is treated on its own.
    """
    docs = docs.drop("runs", "collapsed")
    schema = schema_with(docs, f"{_RUNS}, collapsed string")

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            words = [text.split() for text in texts]
            sizes = np.array([len(own) for own in words])
            begins = np.cumsum(sizes + 1) - sizes - 1
            codes = np.full(int(sizes.sum()) + len(sizes), -1)
            is_word = np.ones(len(codes), bool)
            is_word[begins + sizes] = False
            codes[is_word] = pa.array([word for own in words for word in own],
                                      pa.binary()).dictionary_encode().indices.to_numpy()
            start, length, period = find_runs(codes, int(sizes.max()))
            drops = np.zeros(len(codes) + 1, np.int64)
            np.add.at(drops, start + period, 1)
            np.add.at(drops, start + length, -1)
            kept = np.cumsum(drops) == 0
            collapsed = [b" ".join(own if kept[a:a + n].all() else compress(own, kept[a:a + n]))
                         for own, a, n in zip(words, begins, sizes)]
            doc = np.searchsorted(begins, start, side="right") - 1
            runs = pa.StructArray.from_arrays(
                [pa.array(start - begins[doc]), pa.array(length), pa.array(period)], ["start", "length", "period"])
            ends = np.searchsorted(doc, np.arange(len(texts) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.ListArray.from_arrays(pa.array(ends), runs),
                 pa.array(collapsed, pa.binary()).cast(pa.string())], schema.names)

    return docs.mapInArrow(searched, schema)


def run_summary(found: DataFrame) -> DataFrame:
    """Number of runs, the longest one, and digests of all runs and of the collapsed text.

    ``found`` comes from :func:`repeated_runs`. The longest run (ties: smallest start, then
    period) is null where there is none; ``exponent_milli`` is its length in thousandths of
    its period.
    """
    top = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    lines = F.transform("runs", lambda run: F.concat(
        F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.start")).alias("start"),
        F.col("top.length").alias("length"), (-F.col("top.period")).alias("period"),
        F.expr("1000 * top.length div -top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
