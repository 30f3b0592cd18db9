"""Near-duplicate documents by SimHash fingerprints and ball hashing.

Two fingerprints that differ in at most ``max_bits`` bits meet in the middle: some bit
pattern differs from each of them in at most half as many. So every fingerprint emits all
patterns (variants) within that distance, variants are shuffled, and fingerprints that
share one are linked.

Variants with equal leading bits travel as one row, naming the fingerprint, and are
written out only inside the task that owns those leading bits. The same variants meet,
but the shuffle carries a few dozen rows for each fingerprint instead of thousands.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.storage import stored, text_blocks

BITS = 64
HASH_SEED = 42
#: Variants written out at once inside a task (8 bytes each, a few copies).
VARIANTS_AT_ONCE = 2_000_000
#: Fingerprints that a group of leading bits should own on average.
GROUP_TARGET = 512


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """SimHash of a UTF-8 text: each bit is the strict majority among its shingles' hashes.

    A-Z count as a-z, and words are separated by ASCII white space. A text of fewer words
    than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    runs = zip(*(words[i:] for i in range(shingle_words))) if count > 1 else [words]
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(HASH_SEED))
    ones = np.zeros(BITS, np.int64)
    for done in range(0, count, 1 << 16):
        block = np.fromiter(hashes, "<u8", min(1 << 16, count - done))
        bits = np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` (the 64 bits as a bigint) of every row."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            found = np.array([fingerprint(text, shingle_words) for text in texts], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1), pa.array(found.view(np.int64))],
                ["doc_id", "text_hash", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        hashed, "doc_id long, text_hash long, fingerprint long")


def near_duplicate_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Link distinct fingerprints (column ``fingerprint``) within ``max_bits`` bits.

    Returns pairs ``a``, ``b``. Of the fingerprints that share a variant, each is linked to
    the smallest, not to all others, so a dense group of n gives about n links for each
    variant and stays connected. With an odd ``max_bits`` two fingerprints meet off the middle:
    one of them is a bit closer to the variant, and only such a one is linked to. ``prints``
    should be a stored table: it is counted first.
    """
    flips = (max_bits + 1) // 2
    lead = min(24, max(4, int(np.ceil(np.log2(max(1, prints.count()) / GROUP_TARGET + 1)))))
    masks = [(_signed(sum(1 << (BITS - 1 - i) for i in chosen)), flips - n)
             for n in range(flips + 1) for chosen in combinations(range(lead), n)]
    steps = F.array(*(F.struct(F.lit(m).cast("long").alias("mask"), F.lit(left).alias("flips_left"))
                      for m, left in masks))
    sent = (prints.select("fingerprint", F.explode(steps).alias("step"))
            .select(F.shiftrightunsigned(F.col("fingerprint").bitwiseXOR(F.col("step.mask")),
                                         BITS - lead).alias("leading"),
                    "fingerprint", "step.flips_left"))

    def meet(group: pa.Table) -> pa.Table:
        prints_in = group["fingerprint"].to_numpy().view(np.uint64)
        low = np.uint64((1 << (BITS - lead)) - 1)
        pairs = [np.zeros((0, 2), np.uint64)]
        pairs += _meetings(prints_in & low, prints_in, group["flips_left"].to_numpy(), BITS - lead, max_bits % 2)
        found = np.unique(np.concatenate(pairs), axis=0)
        return pa.table({"a": found[:, 0].view(np.int64), "b": found[:, 1].view(np.int64)})

    return sent.groupBy("leading").applyInArrow(meet, "a long, b long").distinct()


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


@lru_cache(maxsize=256)
def _flip_masks(bits: int, flips: int) -> np.ndarray:
    """All patterns with at most ``flips`` of the lowest ``bits`` bits set."""
    return np.array([sum(1 << i for i in chosen) for n in range(flips + 1)
                     for chosen in combinations(range(bits), n)], np.uint64)


def _meetings(low: np.ndarray, prints: np.ndarray, flips: np.ndarray, bits: int,
              spare: int) -> Iterator[np.ndarray]:
    """Pairs (smallest, other) of fingerprints that share a variant.

    ``low`` holds what is still free to vary of each fingerprint: its lowest ``bits`` bits,
    of which ``flips`` may change. The smallest is chosen among those that reach the variant
    with at least ``spare`` of their flips left. Input too large to write out at once is split by the
    highest free bit, flipped variants going to the other half.
    """
    size = sum(int((flips == f).sum()) * len(_flip_masks(bits, int(f))) for f in np.unique(flips))
    if size > VARIANTS_AT_ONCE and bits > 1:
        top = np.uint64(1 << (bits - 1))
        is_set = (low & top) != 0
        rest = low & (top - np.uint64(1))
        for half in (False, True):
            keep = (is_set == half) | (flips > 0)
            yield from _meetings(rest[keep], prints[keep], (flips - (is_set != half))[keep], bits - 1, spare)
        return
    variants, owners = [], []
    for f in np.unique(flips):
        chosen = np.flatnonzero(flips == f)
        masks = _flip_masks(bits, int(f))
        variants.append((low[chosen, None] ^ masks).ravel())
        owners.append((chosen, len(masks)))
    if not variants:
        return
    variants = np.concatenate(variants)
    in_order = np.sort(variants)
    shared = np.unique(in_order[1:][in_order[1:] == in_order[:-1]])
    if not len(shared):
        return
    at = np.minimum(np.searchsorted(shared, variants), len(shared) - 1)
    hits = np.flatnonzero(shared[at] == variants)
    row = np.concatenate([np.repeat(chosen, n) for chosen, n in owners])[hits]
    far = flips[row] - np.bitwise_count(variants[hits] ^ low[row]).astype(np.int64) < spare
    order = np.lexsort((prints[row], far, at[hits]))
    owner, far, variant = prints[row][order], far[order], at[hits][order]
    first = np.flatnonzero(np.r_[True, variant[1:] != variant[:-1]])
    sharing = np.diff(np.r_[first, len(owner)])
    smallest, linked = np.repeat(owner[first], sharing), np.repeat(~far[first], sharing)
    yield np.unique(np.stack([smallest, owner], axis=1)[linked & (smallest != owner)], axis=0)


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns a row for each row of ``docs``: ``doc_id``, ``text_hash`` (XXH64 of the text),
    ``fingerprint`` and ``component`` (bigint, the smallest fingerprint of the group), and
    ``component_id``, the smallest ``doc_id`` of the group. Null and empty texts have
    fingerprint 0 and group like any other. Rows without a ``doc_id`` take part but never
    name a group, unless no row of it has one; then its name is null. Rows that repeat a
    ``doc_id`` are grouped by their own texts.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
                      "distinct_fingerprints")
    linked = connected_components(near_duplicate_links(distinct, max_bits)).withColumnRenamed(
        "node", "fingerprint")
    member = distinct.join(linked, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    names = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    # Stored, and so without a known partitioning: the last join can then split a fingerprint
    # that very many documents share.
    groups = stored(member.join(names, "component").select("fingerprint", "component", "component_id"), "groups")
    return prints.join(groups, "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", "component", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each near-duplicate group.

    A row without an id stays only if no row of its group has one, and of rows that repeat
    both id and text one stays.
    """
    def keys(text_hash):
        return [F.col("doc_id").isNull().alias("no_id"), F.coalesce(F.col("doc_id").cast("long"), F.lit(0))
                .alias("id"), text_hash.alias("text_hash")]

    kept = near_duplicates(docs, shingle_words, max_bits).select("component", *keys(F.col("text_hash"))).groupBy(
        "component").agg(F.min(F.struct("no_id", "id", "text_hash")).alias("first")).select("first.*")
    names = ["no_id", "id", "text_hash"]
    marked = docs.select(F.struct("*").alias("row"), *keys(F.xxhash64("text")))
    return marked.join(kept, names, "left_semi").dropDuplicates(names).select("row.*")
