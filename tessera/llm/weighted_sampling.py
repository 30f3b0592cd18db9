"""Document fingerprints by consistent weighted sampling.

A text is a set of words, each weighted by how often it occurs. Every sample picks one word
with its weight rounded down to a random grid of its own, and picks alike for two texts with
a probability equal to their generalised Jaccard similarity: the sum of the smaller weights
over the sum of the larger ones. So the share of equal samples estimates that similarity.

For each word and sample, two draws from a Gamma(2, 1) distribution and a uniform one come
from a hash of the word. They set the grid on which the logarithm of the weight is rounded,
and the word with the smallest resulting value is the sample.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import schema_with, text_blocks

SAMPLES = 64
#: Weighted words whose draws a task remembers before it starts anew (512 bytes each).
REMEMBERED = 160_000
#: Words that are drawn for at once; their numbers then stay in a processor's cache.
_AT_ONCE = 128

_SEEDS = np.array([xxhash.xxh64_intdigest(i.to_bytes(8, "little")) for i in range(SAMPLES)], np.uint64)
_ODD = np.uint64(0xD6E8FEB86659FD93)
#: Draws from an exponential distribution, by 16 random bits; two of them add up to Gamma(2, 1).
_EXPONENTIAL = -np.log((np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.float32)


def _scrambled(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit numbers, in place, so that each bit depends on all others."""
    for _ in range(2):
        values ^= values >> np.uint64(32)
        values *= _ODD
    values ^= values >> np.uint64(32)
    return values


def draws(words: list[bytes], weights: list[int]) -> np.ndarray:
    """For every weighted word and sample one number; a text's sample is the least of them.

    The high bits hold the value to minimise, the lowest 16 a hash of the word and its
    rounded weight, by which samples are compared.
    """
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))[:, None]
    bits = _scrambled(hashes + _SEEDS)
    parts = bits.view(np.uint16).reshape(len(words), SAMPLES, 4)
    grid = _EXPONENTIAL[parts[..., 0]] + _EXPONENTIAL[parts[..., 1]]
    value = np.log(_EXPONENTIAL[parts[..., 2]] + _EXPONENTIAL[parts[..., 3]])
    shift = ((bits * _ODD) >> np.uint64(48)).astype(np.float32) / np.float32(1 << 16)
    value -= grid * (1 - shift)
    names = np.broadcast_to((hashes * _ODD) >> np.uint64(48), value.shape).view(np.int64)
    weights = np.asarray(weights)
    if len(more := np.flatnonzero(weights > 1)):  # a weight of 1 is always rounded to step 0
        step = np.floor(np.log(weights[more, None].astype(np.float32)) / grid[more] + shift[more])
        value[more] -= grid[more] * step
        names = names.copy()
        names[more] = (_scrambled(hashes[more] + step.astype(np.uint64)) >> np.uint64(48)).view(np.int64)
        zero = step == 0
        names[more] = np.where(zero, (hashes[more] * _ODD) >> np.uint64(48), names[more])
    return ((value * np.float32(1 << 20)).astype(np.int64) << 16) | names


class Sampler:
    """Makes fingerprints and remembers the draws of weighted words."""

    def __init__(self):
        self.place: dict[tuple[bytes, int], int] = {}
        self.table = np.zeros((REMEMBERED, SAMPLES), np.int64)

    def fingerprint(self, text: bytes) -> bytes:
        """``SAMPLES`` numbers of 16 bits; all 0 for a text without words."""
        terms = list(Counter(text.lower().split()).items())
        if not terms:
            return bytes(2 * SAMPLES)
        least = np.full(SAMPLES, np.iinfo(np.int64).max)
        for start in range(0, len(terms), 4096):
            part = terms[start:start + 4096]
            places = list(map(self.place.get, part))
            if None in places:
                places = self._placed(part, [term for term, at in zip(part, places) if at is None])
            np.minimum(least, self.table.take(places, axis=0).min(axis=0), out=least)
        return (least & 0xFFFF).astype("<u2").tobytes()

    def _placed(self, terms: list[tuple[bytes, int]], new: list[tuple[bytes, int]]) -> list[int]:
        if len(self.place) + len(new) > REMEMBERED:
            self.place.clear()
            new = terms
        for start in range(0, len(new), _AT_ONCE):
            part, at = new[start:start + _AT_ONCE], len(self.place)
            self.table[at:at + len(part)] = draws(*zip(*part))
            self.place.update(zip(part, range(at, at + len(part))))
        return [self.place[term] for term in terms]


def fingerprints(docs: DataFrame, texts: dict[str, str] | None = None) -> DataFrame:
    """Add fingerprints (binary) of whole texts.

    ``texts`` maps text columns to the names of their fingerprints; by default ``text`` to
    ``fingerprint``. Words are separated by ASCII white space, and A-Z count as a-z. Equal
    texts have equal fingerprints. Null texts and texts without words share one that no other
    text has. All columns stay, apart from any with the new names.
    """
    texts = texts or {"text": "fingerprint"}
    docs = docs.drop(*texts.values())

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler()
        for rows, _ in text_blocks(batches, next(iter(texts))):
            found = [pa.array([sampler.fingerprint(text.as_py() or b"") for text in rows.column(
                rows.schema.get_field_index(column)).cast(pa.large_binary())], pa.binary()) for column in texts]
            yield pa.RecordBatch.from_arrays([*rows.columns, *found], [*rows.schema.names, *texts.values()])

    return docs.mapInArrow(sampled, schema_with(docs, ", ".join(f"`{name}` binary" for name in texts.values())))


def likeness(a: str | Column, b: str | Column) -> Column:
    """Share of equal samples of two fingerprints, from 0 to 1; null if either is null."""
    @F.pandas_udf("double")
    def share(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([None if x is None or y is None else float(
            (np.frombuffer(x, "<u2") == np.frombuffer(y, "<u2")).mean()) for x, y in zip(left, right)], dtype=float)

    return share(a, b)
