"""Toxic documents, also where words are disguised by digits, symbols, spacing or repetition.

A disguised word is a word sent through a noisy channel. Each of its characters may stand
for several letters, or for none; a lattice holds all readings, and the Viterbi algorithm
picks the one that is cheapest to write under the channel and a character model learned
from the corpus. Restored words are then scored with what labelled documents teach.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.language_id import MAX_ORDER, LanguageModel, train
from tessera.llm.storage import schema_with, stored, text_blocks

#: Letters that a digit or symbol may stand for.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "*": "aeiou"}
#: Bits that the channel charges for a lookalike, a dropped symbol, a letter written three or more
#: times kept double, and one written twice read as single.
SWAPPED, DROPPED, DOUBLED, HALVED = 1.0, 4.0, 1.0, 4.0
#: Labelled documents that the classifier learns from, at most.
MAX_LABELLED = 200_000
#: Tokens that a task remembers before it starts anew.
REMEMBERED = 300_000
PREFIXES = range(4, 8)

_EDGES = re.compile(r"^([^\w\s])\1\1+|([^\w\s])\2\2+$|^[.,;:?\"'()\[\]{}<>%#&]+|[.,;:?\"'()\[\]{}<>%#&!]+$")
_PUNCTUATION = ".,;:?\"'()[]{}<>%#&"
_INNER = re.compile(r"[.,;:?\"'()\[\]{}<>%#&/\\_~=-]+")
_TRIPLE = re.compile(r"(.)\1\1+")
_DOUBLE = re.compile(r"(.)\1")
#: Single characters set apart by spaces; outside ASCII, a character takes two to four bytes.
_SPACED = re.compile(rb"(?<![^\s])(?:(?:[a-z0-9@$!*]|[\xc2-\xf4][\x80-\xbf]{1,3}) ){2,}"
                     rb"(?:[a-z0-9@$!*]|[\xc2-\xf4][\x80-\xbf]{1,3})(?![^\s.,!?])")


class Restorer:
    """Reads tokens as the words they most likely stand for."""

    def __init__(self, model: LanguageModel):
        self.bits = dict(zip(model.codes.tolist(), model.bits[:, 0].tolist())) if model.languages else {}
        self.escapes = dict(zip(model.contexts.tolist(), model.escapes[:, 0].tolist())) if model.languages else {}

    def _letter_bits(self, before: bytes, letter: int) -> float:
        """Cost of a byte after the ones before it; ``before`` starts no earlier than a space."""
        context, spent = int.from_bytes(before[-MAX_ORDER:], "big"), 0.0
        while True:
            if (bits := self.bits.get(context << 8 | letter)) is not None:
                return spent + bits
            spent += self.escapes.get(context, 0.0)
            if not context:
                return spent + 8
            context &= (1 << 8 * ((context.bit_length() + 7) // 8 - 1)) - 1

    def _is_usual(self, before: str, letter: str) -> bool:
        """Whether the corpus often holds a letter after the ones before it in a word."""
        context = f" {before}".encode()[-MAX_ORDER:]
        return int.from_bytes(context, "big") << 8 | letter.encode()[0] in self.bits

    def _is_plain(self, word: str) -> bool:
        """Whether nothing in the word needs restoring: only letters, and none repeated for disguise.

        A letter written twice looks like a disguise if the second is unusual there, but what
        follows would be usual after the first.
        """
        return word.isalpha() and (not _DOUBLE.search(word) or not _TRIPLE.search(word) and not any(
            not self._is_usual(word[:pair.end() - 1], pair[1])
            and self._is_usual(word[:pair.end() - 1], f"{word} "[pair.end()]) for pair in _DOUBLE.finditer(word)))

    @staticmethod
    def readings(char: str, n: int) -> list[tuple[str, float]]:
        """What a character written ``n`` times in a row may stand for, and the channel's charge in bits."""
        letters = char if char.isalpha() else LOOKALIKES.get(char, "")
        charge = 0.0 if char.isalpha() else SWAPPED
        copies = {1: 0.0} if n == 1 else {1: HALVED, 2: 0.0} if n == 2 else {1: 0.0, 2: DOUBLED}
        found = [(letter * c, charge + extra) for letter in letters for c, extra in copies.items()]
        return found if char.isalpha() else [*found, ("", DROPPED)]

    def decode(self, disguised: str) -> tuple[str, float]:
        """The cheapest reading of one disguised word, and its cost in bits."""
        # For each context of the next letter, the cheapest way to get there.
        paths = {b" ": (0.0, "")}
        for run in re.finditer(r"(.)\1*", disguised):
            readings = self.readings(run[1], len(run[0]))
            further: dict[bytes, tuple[float, str]] = {}
            for before, (spent, text) in paths.items():
                for reading, cost in readings:
                    after, total = before, spent + cost
                    for letter in reading.encode():
                        total += self._letter_bits(after, letter)
                        after = (after + bytes([letter]))[-MAX_ORDER:]
                    if total < further.get(after, (math.inf,))[0]:
                        further[after] = total, text + reading
            paths = further
        cost, text = min((spent + self._letter_bits(before, 32), text) for before, (spent, text) in paths.items())
        return text, cost

    def words(self, token: str) -> list[str]:
        """The words in a token (text without white space), restored where they are disguised."""
        token, found = token.lower(), []
        if self._is_plain(bare := token.strip(_PUNCTUATION)):
            return [bare]  # most tokens: nothing is disguised
        while (bare := _EDGES.sub("", token)) != token:
            token = bare
        parts = [part for part in _INNER.split(token) if part]
        if len(parts) > 2 and all(len(part) == 1 for part in parts):
            parts = ["".join(parts)]
        for part in parts:
            if self._is_plain(part):
                found.append(part)
            elif any(map(str.isalpha, part)):
                found.append(self.decode(part)[0])
        return found

    def spaced_words(self, text: bytes) -> list[str]:
        """Words whose letters stand apart, where reading them as one word is cheaper."""
        found = []
        for match in _SPACED.finditer(text):
            for readable, run in groupby(match[0].decode().lower().split(),
                                         lambda char: char.isalpha() or char in LOOKALIKES):
                letters = list(run)
                if readable and len(letters) > 2:
                    word, bits = self.decode("".join(letters))
                    if bits < sum(self.decode(letter)[1] for letter in letters):
                        found.append(word)
        return found


def _features(words: list[str]) -> set[str]:
    """A word as a whole, and its beginnings, which inflected and compound forms share."""
    return {f"{word}$" for word in words} | {word[:n] for word in words for n in PREFIXES if len(word) >= n}


def learn_terms(labelled: DataFrame, model: LanguageModel) -> tuple[dict[str, float], float]:
    """Find the terms that tell toxic documents (``toxic`` = 1) from others.

    A term counts if it occurs in toxic documents so much more often than in all that chance
    doesn't explain it for any of the terms compared. Returns the share of toxic documents
    among those with the term, and a low value for documents without any such term.
    """
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer, seen, remembered = Restorer(shared.value), (Counter(), Counter()), {}
        for rows, texts in text_blocks(batches):
            for toxic, text in zip(rows.column(0).to_pylist(), texts):
                low = text.lower()
                tokens = set(low.split())
                for token in tokens.difference(remembered):
                    remembered[token] = _features(restorer.words(token.decode()))
                seen[toxic].update(set(chain(_features(restorer.spaced_words(low)),
                                             *map(remembered.__getitem__, tokens))))
                seen[toxic][""] += 1
                if len(remembered) > REMEMBERED // 4:
                    remembered.clear()
            if sum(map(len, seen)) > 4 * REMEMBERED:
                yield from totals(seen)
                seen = Counter(), Counter()
        yield from totals(seen)

    def totals(seen: tuple[Counter, Counter]) -> Iterator[pa.RecordBatch]:
        for toxic in (0, 1):
            n = pa.array(seen[toxic].values(), pa.int64())
            none = pa.array(np.zeros(len(n), np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(seen[toxic].keys(), pa.string()),
                                              *((none, n) if toxic else (n, none))], ["term", "clean", "toxic"])

    counts = labelled.select("toxic", "text").mapInArrow(counted, "term string, clean long, toxic long").groupBy(
        "term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("clean + toxic > 2").persist()
    whole = counts.where("term = ''").first()
    if not whole or not whole["toxic"] or not whole["clean"]:
        counts.unpersist()
        return {}, float(bool(whole and whole["toxic"]))
    base = whole["toxic"] / (whole["toxic"] + whole["clean"])
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    surprise = F.col("toxic") * F.log(share / base) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log((1 - share) / (1 - base))).otherwise(0.0)
    found = counts.where((F.col("toxic") > 0) & (share > base) & (F.col("term") != "")).where(
        surprise > math.log(counts.count()) + 3).collect()
    counts.unpersist()
    # A beginning that stands for little more than one word would only hit other words.
    of_one_word = Counter()
    for row in found:
        if row["term"].endswith("$"):
            for n in PREFIXES:
                start = row["term"][:-1][:n]
                of_one_word[start] = max(of_one_word[start], row["toxic"])
    return {row["term"]: (row["toxic"] + 0.5) / (row["toxic"] + row["clean"] + 1) for row in found
            if row["toxic"] > 1.5 * of_one_word[row["term"]]}, base / 10


def calibrated(scores: list[tuple[float, int, int]]) -> dict[float, float]:
    """Turn raw scores into probabilities that never fall as the score rises.

    ``scores`` lists each score with its numbers of clean and toxic documents. Neighbours
    whose shares are in the wrong order are pooled until all are in order.
    """
    pools: list[list] = []
    for value, clean, toxic in sorted(scores):
        pools.append([[value], clean, toxic])
        while len(pools) > 1 and pools[-2][2] * pools[-1][1] >= pools[-1][2] * pools[-2][1]:
            values, clean, toxic = pools.pop()
            pools[-1] = [pools[-1][0] + values, pools[-1][1] + clean, pools[-1][2] + toxic]
    return {value: (toxic + 0.5) / (clean + toxic + 1) for values, clean, toxic in pools for value in values}


def learn(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> tuple:
    """Learn the character model from all ``docs`` and toxic terms from ``labels``.

    ``labels`` (``doc_id``, ``toxic``) that are null or name no document are passed over. Of
    more than ``max_labelled``, those with the smallest hashes are taken, which bounds the
    table that is broadcast. Equal texts with equal labels count once. Returns what
    :func:`score` takes after the documents.
    """
    model = train(docs.select("text", F.lit("all").alias("lang")))
    chosen = labels.where("toxic is not null and doc_id is not null").select(
        "doc_id", (F.col("toxic") > 0).cast("int").alias("toxic")).orderBy(
        F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_labelled)
    labelled = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").withColumn(
        "text_hash", F.xxhash64("text")).dropDuplicates(["text_hash", "toxic"]), "labelled")
    terms, otherwise = learn_terms(labelled, model)
    # Copies of a toxic text make its innocent words look toxic, so terms alone claim too much.
    seen = score(labelled, model, terms, otherwise).groupBy("score").agg(
        F.sum(1 - F.col("toxic")).alias("clean"), F.sum("toxic").alias("toxic")).collect()
    chances = calibrated([tuple(row) for row in seen])
    return model, {term: chances.get(share, 0.0) for term, share in terms.items()}, chances.get(otherwise, otherwise)


def score(docs: DataFrame, model: LanguageModel, terms: dict[str, float], otherwise: float) -> DataFrame:
    """Add ``score``: how likely the whole ``text`` of a row is toxic, by its most toxic term.

    All columns stay; one named ``score`` is replaced. Texts without a known term, null and
    empty ones included, score ``otherwise``.
    """
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast((model, terms))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, terms = shared.value
        restorer, remembered = Restorer(model), {}

        def worst(words: list[str]) -> float:
            return max((terms.get(term, otherwise) for term in _features(words)), default=otherwise)

        for rows, texts in text_blocks(batches):
            found = []
            for low in map(bytes.lower, texts):
                tokens = set(low.split())
                if len(remembered) > REMEMBERED:
                    remembered.clear()
                for token in tokens.difference(remembered):
                    remembered[token] = worst(restorer.words(token.decode()))
                found.append(max(worst(restorer.spaced_words(low)),
                                 max(map(remembered.__getitem__, tokens), default=otherwise)))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(found, pa.float64())],
                                             [*rows.schema.names, "score"])

    return docs.mapInArrow(scored, schema_with(docs, "score double"))
