"""Phrase collocations: frequent phrases whose words keep together more than chance has them do.

Phrases are counted length by length, over whole texts. A phrase can only be frequent if the
one without its last word is. So the frequent phrases of one length go to the tasks as a
double-array trie; NumPy moves the states of all places of a text through it at once, word by
word, and counts which words follow where a state accepts. Spark sums the counts. Phrases
beyond :data:`PHRASES_AT_ONCE` form further tries, each used on all texts, so that no task
holds more than one trie of that size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.storage import stored, text_blocks

#: Phrases that one trie holds, about.
PHRASES_AT_ONCE = 250_000
#: Language of documents that name none.
UNDETERMINED = "und"
#: ASCII letters in lower case; marks and line ends, which no phrase crosses, as full stops.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz.........")
_STOP = b"."
#: Nodes with so many children get 256 slots of their own.
_WIDE = 16


class PhraseTrie:
    """Phrases of equal length as a double-array trie over the bytes of their words' numbers.

    From state ``s``, byte ``b`` leads to ``base[s] + b`` if ``check`` there names ``s``. The
    ``base`` of a last state is the phrase's place in the list that was given.
    """

    def __init__(self, phrases: list[list[bytes]]):
        self.numbers = {word: i for i, word in enumerate({word for phrase in phrases for word in phrase})}
        self.width = max(1, (len(self.numbers).bit_length() + 7) // 8)
        keys = np.array([[self.numbers[word] for word in phrase] for phrase in phrases], ">u4")
        digits = keys.view(np.uint8).reshape(*keys.shape, 4)[:, :, 4 - self.width:].reshape(len(keys), -1)
        node, nodes, edges = np.zeros(len(keys), np.int64), 1, []
        for digit in digits.T:
            steps, node = np.unique(node * 256 + digit, return_inverse=True)
            edges.append((steps >> 8, steps & 255, nodes + np.arange(len(steps))))
            node, nodes = node + nodes, nodes + len(steps)
        parent, label, child = map(np.concatenate, zip(*edges))
        slots, size = self._place(parent, label, nodes)
        slot = np.full(nodes, size)  # the root's state lies behind all slots
        slot[child] = slots
        self.root = size
        self.check = np.full(size + 256, -1, np.int32)
        self.check[slots] = slot[parent]
        self.base = np.zeros(size + 1, np.int32)
        self.base[slot[parent]] = slots - label
        self.base[slot[node]] = np.arange(len(keys))

    @staticmethod
    def _place(parent: np.ndarray, label: np.ndarray, nodes: int) -> tuple[np.ndarray, int]:
        """A free slot for every edge, at one distance from the labels of each parent."""
        children = np.bincount(parent, minlength=nodes)
        wide = np.flatnonzero(children >= _WIDE)
        base, size = np.zeros(nodes, np.int64), 256 * len(wide) + 4 * len(parent) + 512
        base[wide] = 256 * np.arange(len(wide))
        taken, claimed = np.zeros(size, bool), np.zeros(size, np.int64)
        placed = children[parent] >= _WIDE
        taken[base[parent[placed]] + label[placed]] = True
        left, random = np.flatnonzero(~placed), np.random.default_rng(0)
        while len(left):  # try a random base for every other node; the last to claim a slot gets it
            owner = parent[left]
            base[owner] = random.integers(0, size - 256, nodes)[owner]
            slots = base[owner] + label[left]
            claimed[slots] = owner
            clash = np.zeros(nodes, bool)
            clash[owner[taken[slots] | (claimed[slots] != owner)]] = True
            taken[slots[~clash[owner]]] = True
            left = left[clash[owner]]
        return base[parent] + label, size

    def walk(self, state: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Move each state on by a word's number (-1: unknown); which ones go on, and where to."""
        alive = np.flatnonzero(number >= 0)
        state, number = state[alive], number[alive]
        for shift in range(8 * (self.width - 1), -1, -8):
            to = self.base[state] + (number >> shift & 255)
            on = self.check[to] == state
            alive, state, number = alive[on], to[on], number[on]
        return alive, state

    def followers(self, first: bytes, codes: np.ndarray, words: list[bytes], length: int):
        """Phrases that start with ``first``, then ``length`` words of a text, and the word after each.

        ``codes`` holds places in ``words``, or -1 where a phrase ends. Returns phrase, code and count.
        """
        numbers = np.array([self.numbers.get(word, -1) for word in [*words, b""]])[codes]
        numbers[codes < 0] = -1
        _, state = self.walk(np.array([self.root]), np.array([self.numbers.get(first, -1)]))
        at = np.arange(len(codes) - length if len(state) else 0)
        state = np.repeat(state, len(at))
        for step in range(length):
            alive, state = self.walk(state, numbers[at + step])
            at = at[alive]
        after = codes[at + length]
        found, counts = np.unique(self.base[state[after >= 0]].astype(np.int64) * len(words) + after[after >= 0],
                                  return_counts=True)
        return found // len(words), found % len(words), counts


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, list[bytes]]]:
    """The words of some texts of one language at a time: codes (-1: a phrase ends) and distinct words."""
    for rows, texts in text_blocks(batches, max_bytes=8 << 20):
        joined = defaultdict(list)
        for lang, text in zip(rows.column(rows.schema.get_field_index("lang")).to_pylist(), texts):
            joined[lang].append(text)
        for lang, own in joined.items():
            words = _STOP.join([b"", *own, b""]).translate(_PLAIN).replace(_STOP, b" . ").split()
            coded = pa.array(words, pa.binary()).dictionary_encode()
            codes = coded.indices.to_numpy().astype(np.int64)
            codes[codes == 0] = -1  # the first word is a stop
            yield lang, codes, coded.dictionary.to_pylist()


def _count_words(docs: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` (a word; null: all words) and the number of occurrences ``a``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, codes, words in _by_language(batches):
            counts = np.bincount(codes[codes >= 0], minlength=len(words))
            counts[0] = counts.sum()
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(words)), pa.array([None, *words[1:]], pa.binary()).cast(pa.string()),
                 pa.array(counts)], ["lang", "phrase", "a"])

    return docs.mapInArrow(counted, "lang string, phrase string, a long").groupBy("lang", "phrase").agg(
        F.sum("a").alias("a"))


def _count_longer(docs: DataFrame, known: DataFrame, length: int) -> DataFrame:
    """Count every phrase of ``known`` (``id``, ``lang``, ``phrase`` of ``length`` words) with the next word."""
    sc, tries = docs.sparkSession.sparkContext, -(-known.count() // PHRASES_AT_ONCE)
    counts = []
    for part in range(max(1, tries)):
        rows = known.where(F.pmod(F.xxhash64("phrase"), F.lit(max(1, tries))) == part).select(
            "id", "lang", "phrase").toArrow()
        if not len(rows):
            continue
        # Words hold no space, so that a language after a space is a first word of its own.
        phrases = [[b" " + lang.encode(), *phrase.encode().split(b" ")]
                   for lang, phrase in zip(rows["lang"].to_pylist(), rows["phrase"].to_pylist())]
        shared = sc.broadcast((PhraseTrie(phrases), rows["id"].to_numpy()))

        def counted(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            trie, ids = shared.value
            for lang, codes, words in _by_language(batches):
                phrase, after, count = trie.followers(b" " + lang.encode(), codes, words, length)
                next_word = pa.array(words, pa.binary()).cast(pa.string()).take(pa.array(after))
                yield pa.RecordBatch.from_arrays([pa.array(ids[phrase]), next_word, pa.array(count)],
                                                 ["id", "next_word", "a"])

        counts.append(docs.mapInArrow(counted, "id long, next_word string, a long"))
    if not counts:
        return known.select("lang", "phrase", "a").limit(0)
    summed = reduce(DataFrame.union, counts).groupBy("id", "next_word").agg(F.sum("a").alias("a"))
    return summed.join(known.select("id", "lang", "phrase"), "id").select(
        "lang", F.concat_ws(" ", "phrase", "next_word").alias("phrase"), "a")


def frequent_phrases(docs: DataFrame, min_count: int = 100, longest: int = 5) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words with ``min_count`` occurrences, by language.

    Returns ``lang``, ``phrase``, ``words`` (how many) and ``a`` (occurrences), and a table of all
    words' occurrences ``n`` by ``lang``. Texts are read once for each length.
    """
    docs = docs.select(F.coalesce("lang", F.lit(UNDETERMINED)).alias("lang"), "text")
    often = F.col("a") >= min_count
    counts = stored(_count_words(docs).where(often | F.col("phrase").isNull()), "words")
    found, known = [], counts.where(often & F.col("phrase").isNotNull())
    for length in range(1, longest + 1):
        known = stored(known.select(F.monotonically_increasing_id().alias("id"), "lang", "phrase",
                                    F.lit(length).alias("words"), "a"), "phrases")
        found.append(known.drop("id"))
        if length < longest:
            known = _count_longer(docs, known, length).where(often)
    return reduce(DataFrame.union, found), counts.where("phrase is null").select("lang", F.col("a").alias("n"))


def collocations(docs: DataFrame, min_count: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by cohesion.

    A phrase of two or more words, cut in two, has the score ``1000 a n / (l r)``, rounded down:
    ``a``, ``l`` and ``r`` count the phrase and its parts, ``n`` all words of the language. The
    cut with the lowest score counts (ties: the first). Phrases that only occur within one longer
    phrase are left out. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and
    ``score``; ties go by ``a``, then by the phrase's bytes.

    ASCII letters count in lower case. Phrases don't cross the marks ``.,;:!?`` or line ends. A
    missing language is ``und``; null and empty texts hold no words; repeated rows count each
    time; an empty table gives no phrases. Other columns are ignored.
    """
    found, totals = frequent_phrases(docs, min_count, longest)
    split = F.split("phrase", " ")

    def part(start, size):
        return F.array_join(F.slice(split, start, size), " ")

    cuts = found.where("words > 1").withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", "words", "a", "cut", part(F.lit(1), F.col("cut")).alias("left_part"),
        part(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("right_part"))

    def counts(side: str, name: str) -> DataFrame:
        return found.select("lang", F.col("phrase").alias(f"{side}_part"), F.col("a").alias(name))

    cuts = stored(cuts.join(counts("left", "l"), ["lang", "left_part"]).join(
        counts("right", "r"), ["lang", "right_part"]), "cuts")
    # A part just one word shorter and no more frequent never occurs without that word.
    inner = F.explode(F.array_compact(F.array(
        F.when((F.col("cut") == F.col("words") - 1) & (F.col("l") == F.col("a")), F.col("left_part")),
        F.when((F.col("cut") == 1) & (F.col("r") == F.col("a")), F.col("right_part")))))
    within = cuts.where("words > 2").select("lang", inner.alias("phrase")).distinct()
    a, n, l, r = (F.col(name).cast("decimal(18,0)") for name in "anlr")
    scored = cuts.join(totals, "lang").withColumn("top_part", 1000 * a * n).withColumn("base_part", l * r).withColumn(
        "score", F.expr("top_part div base_part"))
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase"))
    return best.join(within, ["lang", "phrase"], "left_anti").withColumn("rank", rank).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score")
