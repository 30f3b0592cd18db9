"""Language identification by prediction by partial matching (PPM).

For every language a tree of byte contexts, up to ``MAX_ORDER`` bytes long, holds how often
each byte followed. A text's code length under a language is what an arithmetic coder with
those frozen counts would spend: a byte seen after the longest known context costs its
share there; an unseen one costs the escape of that context and is tried after the next
shorter one, down to no context and at last to one of 256 equal bytes. The language with
the shortest code wins.

Letters A-Z count as a-z, other ASCII characters separate words, and a context never
reaches back past the space before a word. The code length of a text is then the sum over
its words, so a task codes each distinct word once.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import schema_with, text_blocks

#: Longest context in bytes.
MAX_ORDER = 4
#: Share of a language's bytes that a context with its next byte must reach to be kept.
#: At most (MAX_ORDER + 1) / MIN_SHARE entries per language can reach it, so the model that
#: every task holds has a bound that does not grow with the corpus.
MIN_SHARE = 1e-5
#: Distinct words whose code lengths a task remembers before it starts anew.
REMEMBERED_WORDS = 200_000
UNDETERMINED = "und"

#: Byte by byte, what a text is read as before it is split into words.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
_ORDER_MASKS = [np.uint64((1 << 8 * (k + 1)) - 1) for k in range(MAX_ORDER + 1)]


def _codes(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the words, and the space after each, packed with the context before it.

    The byte is the lowest of the code, the nearest context byte the next. Also returns the
    index of the word that each code belongs to.
    """
    text = np.frombuffer(b" " * MAX_ORDER + b" ".join(words) + b" ", np.uint8).astype(np.uint64)
    codes = text[MAX_ORDER:].copy()
    reaches = np.ones(len(codes), bool)
    for back in range(1, MAX_ORDER + 1):
        before = text[MAX_ORDER - back:len(text) - back]
        codes |= np.where(reaches, before, np.uint64(0)) << np.uint64(8 * back)
        reaches &= before != 32
    return codes, np.repeat(np.arange(len(words)), [len(w) + 1 for w in words])


def context_counts(docs: DataFrame) -> DataFrame:
    """Count, per ``lang``, every byte (``code``) with its contexts of all lengths: ``n``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter] = defaultdict(Counter)
        for rows, texts in text_blocks(batches):
            for lang, text in zip(rows.column(0).to_pylist(), texts):
                words[lang].update(text.translate(LETTERS).split())
            for lang in [x for x, seen in words.items() if len(seen) > REMEMBERED_WORDS]:
                yield rows_of(lang, words.pop(lang))
        for lang, seen in words.items():
            yield rows_of(lang, seen)

    def rows_of(lang: str, seen: Counter) -> pa.RecordBatch:
        codes, word = _codes(list(seen)) if seen else (np.zeros(0, np.uint64), np.zeros(0, int))
        distinct, at = np.unique(codes, return_inverse=True)
        n = np.bincount(at, np.fromiter(seen.values(), np.int64, len(seen))[word], len(distinct))
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(distinct), pa.string()), pa.array(distinct.view(np.int64)),
             pa.array(n.astype(np.int64))], ["lang", "code", "n"])

    return with_shorter_contexts(docs.where("lang is not null").select("lang", "text").mapInArrow(
        counted, "lang string, code long, n long"))


def with_shorter_contexts(longest: DataFrame) -> DataFrame:
    """Sum ``n`` by ``lang`` and ``code``, and count each code for all its shorter contexts too."""
    longest = longest.groupBy("lang", "code").agg(F.sum("n").alias("n"))
    orders = F.array(*(F.when(F.lit(k == 0) | (F.shiftright("code", 8 * k) > 0),
                              F.col("code").bitwiseAND((1 << 8 * (k + 1)) - 1)) for k in range(MAX_ORDER + 1)))
    return (longest.select("lang", "n", F.explode(orders).alias("code")).where("code is not null")
            .groupBy("lang", "code").agg(F.sum("n").alias("n")))


@dataclass
class LanguageModel:
    """Frozen code lengths in bits; a column for each of ``languages``."""

    languages: list[str]
    codes: np.ndarray
    bits: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray

    def word_bits(self, words: list[bytes]) -> np.ndarray:
        """Code length of each word, with the space after it, under every language."""
        codes, word = _codes(words)
        spent = self.code_bits(codes)
        total = np.zeros((len(words), len(self.languages)))
        starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]]) if len(word) else []
        if len(words):
            total = np.add.reduceat(spent, starts, axis=0)
        return total

    def code_bits(self, codes: np.ndarray) -> np.ndarray:
        """Code length of each byte after its context, under every language."""
        spent = np.zeros((len(codes), len(self.languages)))
        todo = np.arange(len(codes))
        for order in range(MAX_ORDER, -1, -1):
            now = codes[todo] & _ORDER_MASKS[order]
            reaches = (now >> np.uint64(8 * order) > 0) | (order == 0)
            at, known = _find(self.codes, now)
            known &= reaches
            spent[todo[known]] += self.bits[at[known]]
            context, seen = _find(self.contexts, now >> np.uint64(8))
            escaped = ~known & reaches & seen
            spent[todo[escaped]] += self.escapes[context[escaped]]
            todo = todo[~known]
        spent[todo] += 8
        return spent


def _find(table: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, wanted), max(0, len(table) - 1))
    return at, table[at] == wanted if len(table) else np.zeros(len(wanted), bool)


def train(docs: DataFrame) -> LanguageModel:
    """Learn the model from ``text`` and ``lang`` of all rows that have a language.

    The counting covers every row; only contexts that reach :data:`MIN_SHARE` of their
    language come to the driver.
    """
    counts = context_counts(docs)
    totals = counts.where("code < 256").groupBy("lang").agg(F.sum("n").alias("total"))
    kept = counts.join(totals, "lang").where(F.col("n") >= F.col("total") * MIN_SHARE)
    table = kept.select("lang", "code", "n").toArrow()
    languages = sorted(set(table["lang"].to_pylist()))
    lang = np.searchsorted(languages, table["lang"].to_numpy()) if languages else np.zeros(0, int)
    code, n = table["code"].to_numpy().view(np.uint64), table["n"].to_numpy().astype(float)

    codes, at = np.unique(code, return_inverse=True)
    contexts, context = np.unique(codes >> np.uint64(8), return_inverse=True)
    count = np.zeros((len(codes), len(languages)))
    count[at, lang] = n
    total, kinds = np.zeros((2, len(contexts), len(languages)))
    np.add.at(total, context, count)
    np.add.at(kinds, context, count > 0)
    with np.errstate(divide="ignore", invalid="ignore"):
        escapes = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0)
        bits = np.where(count > 0, -np.log2(count / (total + kinds)[context]), np.nan)
    return frozen(languages, codes, bits, contexts, escapes)


def frozen(languages: list[str], codes: np.ndarray, bits: np.ndarray, contexts: np.ndarray,
           escapes: np.ndarray) -> LanguageModel:
    """Make a model, with NaN ``bits`` filled in: the escape, then the cost after a shorter context."""
    context = np.searchsorted(contexts, codes >> np.uint64(8))
    shorter = np.full(bits.shape, 8.0)
    for order in range(MAX_ORDER + 1):
        own = (codes <= _ORDER_MASKS[order]) & ((codes >> np.uint64(8 * order) > 0) | (order == 0))
        if order:
            shorter[own] = bits[np.searchsorted(codes, codes[own] & _ORDER_MASKS[order - 1])]
        bits[own] = np.where(np.isnan(bits[own]), escapes[context[own]] + shorter[own], bits[own])
    return LanguageModel(languages, codes, bits, contexts, escapes)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, from its whole ``text`` alone.

    All columns of ``docs`` stay, apart from any with those two names. ``score`` is the probability of the language among those learned, all equally likely
    beforehand. Null texts, texts without a letter, and all texts under a model that knows
    no language are ``und`` with score 0. Of equally short codes the first language in
    alphabetical order wins.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        place: dict[bytes, int] = {}
        bits = np.zeros((0, len(model.languages)))
        for rows, texts in text_blocks(batches):
            words = [text.translate(LETTERS).split() if _has_letter(text) else [] for text in texts]
            new = list(set(chain.from_iterable(words)).difference(place))
            if len(place) + len(new) > REMEMBERED_WORDS:
                place, bits = {}, bits[:0]
                new = list(set(chain.from_iterable(words)))
            place.update(zip(new, range(len(place), len(place) + len(new))))
            bits = np.concatenate([bits, model.word_bits(new)])
            found = [_best(model, bits[np.fromiter(map(place.__getitem__, ws), np.int64, len(ws))])
                     for ws in words]
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64())], [*rows.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(coded, schema_with(docs, "lang_pred string, score double"))


def _has_letter(text: bytes) -> bool:
    return bool(re.search(rb"[A-Za-z]", text)) or any(map(str.isalpha, text.decode("utf-8", "replace")))


def _best(model: LanguageModel, bits: np.ndarray) -> tuple[str, float]:
    if not len(bits) or not model.languages:
        return UNDETERMINED, 0.0
    total = bits.sum(axis=0)
    best = int(total.argmin())
    return model.languages[best], float(1 / np.exp2(np.minimum(0, total[best] - total)).sum())
