"""Text quality by perplexity under an interpolated modified Kneser-Ney model.

The model writes text byte by byte, each after up to four others, which may lie in the word
before: the order of words and their repetition count. It learns from trusted documents only. Its counts, continuation counts and discounts are
DataFrames keyed by language and n-gram, so every step of the estimate is a join or a sum
that Spark spreads by key. A document whose perplexity lies above a high quantile of the
trusted documents of its language and length is unlike them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.language_id import MAX_ORDER, MIN_SHARE, LanguageModel, frozen, with_shorter_contexts
from tessera.llm.splits import held_out
from tessera.llm.storage import broadcast_if_small, stored, text_blocks

#: Quantile of the trusted documents' perplexity up to which a document is kept.
KEPT_QUANTILE = 0.995
#: Trusted documents that a length class needs for a threshold of its own.
LEAST_TRUSTED = 20
#: Distinct n-grams of a language that a task counts before it passes them on.
REMEMBERED_CODES = 2_000_000
#: A task remembers the code lengths of up to two to this power n-grams.
SLOT_BITS = 20
#: Digits count as one, everything else as itself: case and symbols tell clean text from junk.
ALPHABET = bytes(48 if 48 <= c <= 57 else 32 if c == 0 else c for c in range(256))


def _codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts, packed with up to ``MAX_ORDER`` bytes before it, the nearest lowest.

    A text starts after a space, and no context reaches into the text before. Also returns
    where the codes of each text start.
    """
    gap = bytes(MAX_ORDER - 1) + b" "
    text = np.frombuffer(gap + gap.join(texts), np.uint8).astype(np.uint64)
    codes = text.copy()
    for back in range(1, MAX_ORDER + 1):
        codes[back:] |= text[:-back] << np.uint64(8 * back)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.cumsum(sizes) - sizes
    own = np.arange(sizes.sum()) + np.repeat(np.arange(1, len(texts) + 1) * MAX_ORDER, sizes)
    return codes[own], starts


def _read(text: bytes) -> bytes:
    """The text as the model sees it: words, and one space after each."""
    return b"".join(word + b" " for word in text.translate(ALPHABET).split())


def ngram_counts(docs: DataFrame) -> DataFrame:
    """Count, per ``lang``, every byte (``code``) with its contexts of all lengths: ``n``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for rows, texts in text_blocks(batches):
            of_lang = defaultdict(list)
            for lang, text in zip(rows.column(0).to_pylist(), map(_read, texts)):
                if text:
                    of_lang[lang].append(text)
            for lang, own in of_lang.items():
                codes, n = np.unique(_codes(own)[0], return_counts=True)
                if lang in seen:
                    before, times = seen[lang]
                    codes, at = np.unique(np.concatenate([before, codes]), return_inverse=True)
                    n = np.bincount(at, np.concatenate([times, n])).astype(np.int64)
                seen[lang] = codes, n
                if len(codes) > REMEMBERED_CODES:
                    yield rows_of(lang, *seen.pop(lang))
        for lang, found in seen.items():
            yield rows_of(lang, *found)

    def rows_of(lang: str, codes: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(codes), pa.string()), pa.array(codes.view(np.int64)),
                                           pa.array(n)], ["lang", "code", "n"])

    return with_shorter_contexts(docs.where("lang is not null").select("lang", "text").mapInArrow(
        counted, "lang string, code long, n long"))


def kneser_ney(counts: DataFrame) -> DataFrame:
    """Estimate a model from n-gram counts (see :func:`ngram_counts`).

    Returns, for each ``lang`` and ``code``, its count ``n``, ``probability``, and ``left``:
    the probability that its context leaves to shorter ones.
    """
    key = ["lang", "code"]
    length = F.expr("cast(ceil(length(bin(code)) / 8) as int)")
    counts = stored(counts.withColumn("length", length), "ngrams")
    suffix = F.expr("code & (shiftleft(1L, 8 * (length - 1)) - 1)")
    before = counts.where("length > 1").groupBy("lang", suffix.alias("code")).agg(F.count("*").alias("continues"))
    # An n-gram with nothing before it occurs at the start of texts only, which counts as one kind of place.
    weighed = counts.join(before, key, "left").withColumn("c", F.when(
        F.col("length") > MAX_ORDER, F.col("n")).otherwise(F.coalesce("continues", F.lit(1))))

    def having(c: int):
        return F.count(F.when(F.col("c") == c, 1))

    seen = weighed.groupBy("lang", "length").agg(*(having(c).alias(f"n{c}") for c in (1, 2, 3, 4)))
    ratio = F.col("n1") / F.greatest(F.lit(1), F.col("n1") + 2 * F.col("n2"))
    discounts = seen.select("lang", "length", *(F.greatest(F.lit(0.1), F.least(F.lit(c - 0.1), c - (c + 1) * ratio * F.col(
        f"n{c + 1}") / F.greatest(F.lit(1), F.col(f"n{c}")))).alias(f"d{c}") for c in (1, 2, 3)))
    taken = F.when(F.col("c") == 1, F.col("d1")).when(F.col("c") == 2, F.col("d2")).otherwise(F.col("d3"))
    weighed = weighed.join(discounts, ["lang", "length"]).select(
        *key, "n", "length", "c", taken.alias("taken"), F.shiftright("code", 8).alias("context"))
    contexts = weighed.groupBy("lang", "length", "context").agg(F.sum("c").alias("total"), F.sum("taken").alias("given"))
    own = stored(weighed.join(contexts, ["lang", "length", "context"]).select(
        *key, "n", "length", ((F.col("c") - F.col("taken")) / F.col("total")).alias("own"),
        (F.col("given") / F.col("total")).alias("left"), suffix.alias("shorter")), "discounted")
    levels = [own.where("length = 1").select(*key, "n", "left", (F.col("own") + F.col("left") / 256).alias("probability"))]
    for n in range(2, MAX_ORDER + 2):
        shorter = levels[-1].select("lang", F.col("code").alias("shorter"), F.col("probability").alias("rest"))
        levels.append(own.where(F.col("length") == n).join(shorter, ["lang", "shorter"]).select(
            *key, "n", "left", (F.col("own") + F.col("left") * F.col("rest")).alias("probability")))
    whole = levels[0]
    for level in levels[1:]:
        whole = whole.union(level)
    return whole


def train(trusted: DataFrame) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of trusted documents; rows without a language are left out.

    The estimate covers every n-gram. N-grams below a fixed share of their language don't
    come to the driver; shorter contexts stand in for them.
    """
    counts = stored(ngram_counts(trusted), "context_counts")
    totals = counts.where("code < 256").groupBy("lang").agg(F.sum("n").alias("whole"))
    table = kneser_ney(counts).join(totals, "lang").where(F.col("n") >= F.col("whole") * MIN_SHARE).select(
        "lang", "code", "probability", "left").toArrow()
    languages = sorted(set(table["lang"].to_pylist()))
    lang = np.searchsorted(languages, table["lang"].to_numpy()) if languages else np.zeros(0, int)
    codes, at = np.unique(table["code"].to_numpy().view(np.uint64), return_inverse=True)
    contexts, context = np.unique(codes >> np.uint64(8), return_inverse=True)
    bits = np.full((len(codes), len(languages)), np.nan)
    bits[at, lang] = -np.log2(table["probability"].to_numpy())
    escapes = np.zeros((len(contexts), len(languages)))
    escapes[context[at], lang] = -np.log2(table["left"].to_numpy())
    return frozen(languages, codes, bits, contexts, escapes)


class _Costs:
    """Code lengths under a model; those used last are remembered, one for each slot of a table."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.codes = np.zeros(1 << SLOT_BITS, np.uint64)
        self.bits = np.zeros((len(self.codes), len(model.languages)), np.float32)

    def of(self, codes: np.ndarray, language: int) -> np.ndarray:
        """Code length of each byte after its context, under one language."""
        slots = _slots(codes)
        spent = self.bits[slots, language]
        missed = np.flatnonzero(self.codes[slots] != codes)
        if len(missed):
            new, at = np.unique(codes[missed], return_inverse=True)
            bits = self.model.code_bits(new)
            spent[missed] = bits[at, language]
            slots, first = np.unique(_slots(new), return_index=True)
            self.codes[slots], self.bits[slots] = new[first], bits[first]
        return spent


def _slots(codes: np.ndarray) -> np.ndarray:
    return (codes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOT_BITS)).view(np.int64)


def perplexity(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang``, ``size`` and the ``perplexity`` per byte of every row's whole ``text``.

    ``size`` counts the bytes that the model writes: words, and a space after each.
    A language that is null or unknown to the model is replaced by the known one that fits
    the text best. Null texts, and texts of white space only, have no perplexity (null).
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        costs, languages = _Costs(shared.value), shared.value.languages
        for rows, texts in text_blocks(batches):
            texts, langs = list(map(_read, texts)), rows.column(1).to_pylist()
            total = np.full((len(texts), len(languages)), np.inf)
            for i, language in enumerate(languages):
                own = [at for at, text in enumerate(texts) if text and (langs[at] == language or langs[at] not in languages)]
                if own:
                    codes, starts = _codes([texts[at] for at in own])
                    total[own, i] = np.add.reduceat(costs.of(codes, i), starts, dtype=float)
            found = [float(2 ** (bits.min() / len(text))) if text and languages else None for bits, text in zip(total, texts)]
            langs = [lang if value is None else languages[int(bits.argmin())]
                     for lang, value, bits in zip(langs, found, total)]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(langs, pa.string()), pa.array(map(len, texts), pa.int64()),
                 pa.array(found, pa.float64())], ["doc_id", "lang", "size", "perplexity"])

    return docs.select(F.col("doc_id").cast("long"), "lang", "text").mapInArrow(
        scored, "doc_id long, lang string, size long, perplexity double")


def thresholds(trusted: DataFrame, kept_quantile: float) -> DataFrame:
    """The quantile of ``perplexity`` for each ``lang``, as ``limits`` by ``length_class``.

    Short texts vary far more than long ones, so each length class has its own. The limit
    without a class covers all lengths; it serves languages where every class has too few texts.
    """
    classes = F.explode(F.array(_length_class(), F.lit(None).cast("int")))
    return trusted.where("perplexity is not null").select("lang", "perplexity", classes.alias("length_class")).groupBy(
        "lang", "length_class").agg(
        F.percentile_approx("perplexity", F.lit(kept_quantile), F.lit(100_000)).alias("threshold"),
        F.count("*").alias("texts")).where(F.col("length_class").isNull() | (F.col("texts") >= LEAST_TRUSTED)).groupBy(
        "lang").agg(F.collect_list(F.struct("length_class", "threshold")).alias("limits"))


def _length_class() -> Column:
    """Texts of one class differ in ``size`` by less than a factor of four."""
    return F.floor(F.log2("size") / 2).cast("int")


def _nearest_limit() -> Column:
    """The threshold of the class nearest to the text's own, of two the shorter one's."""
    return F.array_min(F.transform("limits", lambda limit: F.struct(
        F.coalesce(F.abs(limit["length_class"] - _length_class()), F.lit(99)).alias("distance"),
        limit["length_class"].alias("length_class"), limit["threshold"].alias("threshold"))))["threshold"]


def classify(docs: DataFrame, trusted_ids: DataFrame, kept_quantile: float = KEPT_QUANTILE) -> DataFrame:
    """Judge documents (``doc_id``, ``text``, ``lang``) by those in ``trusted_ids`` (``doc_id``).

    Returns a row for each row of ``docs``: ``doc_id``, ``lang``, ``perplexity``, the
    ``threshold`` for its language and length, and ``keep``: whether the perplexity is at most that. Texts
    without a perplexity aren't kept. A language without trusted documents has no threshold
    of its own (see :func:`perplexity`); without any trusted document nothing is kept.
    """
    trusted_ids = stored(trusted_ids.select("doc_id").where("doc_id is not null").distinct(), "trusted")
    trusted_ids = broadcast_if_small(trusted_ids)  # else all texts would be shuffled to find the trusted ones
    trusted = docs.select("doc_id", "text", "lang").join(trusted_ids, "doc_id", "left_semi")
    scores = stored(perplexity(docs, train(trusted)), "perplexities")
    # A model knows the texts it learned from too well, so texts new to a second one set the limits.
    second = train(trusted.where(~held_out()))
    unseen = trusted.where(held_out() & (F.col("lang").isNull() | F.col("lang").isin(second.languages)))
    limits = stored(thresholds(perplexity(unseen, second), kept_quantile), "limits")
    # Languages with too few trusted documents for that are left with those the model learned from.
    limits = limits.union(thresholds(scores.join(trusted_ids, "doc_id", "left_semi"), kept_quantile).join(
        F.broadcast(limits), "lang", "left_anti"))
    return scores.join(F.broadcast(limits), "lang", "left").withColumn("threshold", _nearest_limit()).select(
        "doc_id", "lang", "perplexity", "threshold",
        F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False)).alias("keep"))
