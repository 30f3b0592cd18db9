"""Secrets in text: fixed formats, and values in a credential context that are hard to guess.

A value that follows a word such as "password" may be a secret or just another word. Its
guess cost decides: the least number of guesses, as a power of ten, over all ways to cut the
value into words, dates, repeats, keyboard walks and stretches that only brute force finds.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.decontamination import words
from tessera.llm.storage import schema_with, stored, text_blocks

#: Kinds of spans, in the order that equal starts are listed in. The first three are formats.
KINDS = ("assign", "access", "hex", "guess")
SPAN_TYPE = "array<struct<kind: string, start: int, end: int, value_start: int, guesses_log10: double>>"

#: Least guess cost, as a power of ten, of a value that only its context gives away. Trying
#: ten billion guesses takes minutes offline, but is out of reach for online guessing.
HARD_TO_GUESS = 10.0
#: Share of all words of a corpus that a word must reach to count as known. At most
#: 1 / MIN_WORD_SHARE words can reach it, which bounds the table that every task holds.
MIN_WORD_SHARE = 1e-5
LONGEST_WORD = 24

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_NAMED = (
    r"""(?:password|passwd|passphrase|passcode|pwd|secret|token|credentials?"""
    r"""|(?:secret[_\x20-]?)?(?:api|access|private|secret)[_\x20-]?key|passwort|kennwort|contraseña|mot\x20de\x20passe)["']?\x20*(?:[:=]|=>|\bis\b)\x20*["'`]?""")
_VALUE = r"""([^\s"'`<>]{6,})"""
#: Names may have a prefix that ends in an underscore, as in DB_PASSWORD.
_CONTEXT = re.compile(r"(?<![^\W_])" + _NAMED + _VALUE, re.IGNORECASE)
#: One of these stands in every text, lower-cased, that the two patterns above match.
_CONTEXT_MARKS = (b"pass", b"pwd", b"secret", b"token", b"credential", b"key", b"kennwort", b"contrase")

#: Words that people choose for passwords, besides those that the corpus itself teaches.
COMMON_CHOICES = """password passwort secret admin administrator root user guest login welcome letmein master
dragon monkey shadow sunshine princess football baseball superman batman iloveyou love hello freedom whatever
trustno test testing changeme default example sample dummy placeholder token null none true false undefined""".split()
KEYBOARD_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")

_DATE = re.compile(r"(?:19|20)\d\d(?:[-/._]?(?:0[1-9]|1[0-2])(?:[-/._]?(?:0[1-9]|[12]\d|3[01]))?)?"
                   r"|(?:0[1-9]|[12]\d|3[01])[-/._]?(?:0[1-9]|1[0-2])[-/._]?(?:19|20)\d\d")
_YEAR = re.compile(r"(?:19|20)\d\d")
_YEARS, _DAYS = math.log10(120), math.log10(120 * 365)


def _neighbour_keys() -> set[str]:
    """Pairs of keys side by side, or one above the other, on a common keyboard."""
    pairs = {a + b for row in KEYBOARD_ROWS for a, b in zip(row, row[1:])}
    for upper, lower in zip(KEYBOARD_ROWS, KEYBOARD_ROWS[1:]):
        pairs |= {a + b for a, b in zip(upper, lower)} | {a + b for a, b in zip(upper[1:], lower)}
    return pairs | {pair[::-1] for pair in pairs}


_WALKS = _neighbour_keys()
_KEYS = math.log10(sum(map(len, KEYBOARD_ROWS)))
#: A choice among the five kinds of segments, paid for each segment.
_SEGMENT = math.log10(5)


def _alphabet(char: str) -> float:
    """Cost of one brute-forced character: the size of the class it comes from."""
    return math.log10(10 if char.isdigit() else 26 if char.isalpha() else 33)


def guess_cost(value: str, word_costs: dict[str, float]) -> float:
    """Least number of guesses for ``value``, as a power of ten.

    ``word_costs`` gives the cost of a known word, the logarithm of its rank. Capital
    letters in a word double its guesses. Takes time linear in the length of the value.
    """
    low, n = value.lower(), len(value)
    if len(low) != n:
        low = value
    best = [0.0] + [math.inf] * n
    forced = math.inf  # least cost so far that ends in a stretch found by brute force
    for at in range(n):
        here = best[at]

        def reach(end: int, cost: float) -> None:
            best[end] = min(best[end], here + _SEGMENT + cost)

        for end in range(at + 2, min(n, at + LONGEST_WORD) + 1):
            if (cost := word_costs.get(low[at:end])) is not None:
                reach(end, cost + (math.log10(2) if low[at:end] != value[at:end] else 0))
        if low[at].isdigit():
            for date in (_DATE.match(low, at), _YEAR.match(low, at)):
                if date:
                    reach(date.end(), _YEARS if date.end() - at == 4 else _DAYS)
        if at == 0 or low[at - 1:at + 1] not in _WALKS:  # a walk starts here
            end = at + 1
            while end < n and low[end - 1:end + 1] in _WALKS:
                end += 1
                if end - at >= 3:
                    reach(end, _KEYS + math.log10(end - at) + math.log10(2))
        for unit in (1, 2, 3, 4):
            if at >= unit and low[at - unit:at] == low[at:at + unit] and (
                    at < 2 * unit or low[at - 2 * unit:at - unit] != low[at - unit:at]):
                end = at  # the unit before this place is repeated from here
                while end + unit <= n and low[end:end + unit] == low[at:at + unit]:
                    end += unit
                reach(end, math.log10(1 + (end - at) // unit))
        forced = min(forced, here + _SEGMENT) + _alphabet(value[at])
        best[at + 1] = min(best[at + 1], forced)
    return best[n]


def find_secrets(text: str, word_costs: dict[str, float], hard: float = HARD_TO_GUESS) -> list[tuple]:
    """Spans of one text: kind, start, end, start of the value, and its guess cost or None.

    Positions are code points and ends are exclusive. A span of a fixed format covers the
    whole match. Matches of one kind don't overlap. A ``guess`` span is a value, with its
    context, that costs at least ``hard`` and doesn't lie within a span of another kind.
    """
    low = text.lower().encode()
    found = []
    in_context = any(mark in low for mark in _CONTEXT_MARKS)
    if in_context:
        found += [("assign", *m.span(), m.start(2), guess_cost(m[2], word_costs))
                  for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span(), m.start(), None) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span(), m.start(), None) for m in _HEX.finditer(text)]
    if in_context:
        formats = [span[1:3] for span in found]
        for m in _CONTEXT.finditer(text):
            value = m[1].rstrip(".,;:!?)]}")
            start, end = m.start(1), m.start(1) + len(value)
            if any(a < end and start < b for a, b in formats):
                continue
            if (cost := guess_cost(value, word_costs)) >= hard:
                found.append(("guess", m.start(), end, start, cost))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def learn_word_costs(docs: DataFrame, min_share: float = MIN_WORD_SHARE) -> dict[str, float]:
    """Rank the words of a corpus by how often they occur, over all documents.

    Returns the logarithm of each rank. Only words with at least ``min_share`` of all
    occurrences come to the driver. Values in a credential context, and runs that mix letters
    and digits, teach no words: a secret that many documents share stays hard to guess.
    """
    low = F.lower("text")
    in_context = reduce(or_, (F.contains(low, F.lit(mark.decode())) for mark in _CONTEXT_MARKS))
    prose = F.when(in_context, F.regexp_replace("text", f"(?iU)({_NAMED}){_VALUE}", "$1 ")).otherwise(F.col("text"))
    counts = stored(docs.select(F.explode(words(prose)).alias("word")).groupBy("word").agg(
        F.count("*").alias("n")), "word_counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    known = counts.where((F.col("n") >= total * min_share) & F.length("word").between(2, LONGEST_WORD)
                         & ~(F.col("word").rlike(r"\p{L}") & F.col("word").rlike(r"\p{N}")))
    ranked = sorted(known.collect(), key=lambda row: (-row["n"], row["word"]))
    costs = {row["word"]: math.log10(len(COMMON_CHOICES) + rank) for rank, row in enumerate(ranked, 1)}
    return costs | {word: math.log10(rank) for rank, word in enumerate(COMMON_CHOICES, 1)}


def scan(docs: DataFrame, word_costs: dict[str, float], hard: float = HARD_TO_GUESS) -> DataFrame:
    """Add ``spans`` (see :func:`find_secrets`) of each whole ``text``.

    All columns of ``docs`` stay; one named ``spans`` is replaced. Null and empty texts have
    none.
    """
    return _each_text(docs.drop("spans"), word_costs, hard, keep_text=True)


def redact(docs: DataFrame, word_costs: dict[str, float], hard: float = HARD_TO_GUESS) -> DataFrame:
    """Replace the value of every span in ``text`` by ``[secret]`` and add ``spans``.

    Everything else stays, null texts included. ``spans`` gives places in the text as it was.
    """
    return _each_text(docs.drop("spans"), word_costs, hard, keep_text=False)


def without_values(text: str, spans: list[tuple]) -> str:
    """The text with the values of ``spans`` replaced; values that overlap are replaced as one."""
    parts, at, last = [], 0, -1
    for start, end in sorted((span[3], span[2]) for span in spans):
        if start >= last:
            parts += [text[at:start], "[secret]"]
        last = at = max(last, end)
    return "".join([*parts, text[at:]])


def _each_text(docs: DataFrame, word_costs: dict[str, float], hard: float, keep_text: bool) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(word_costs)
    names = ("kind", "start", "end", "value_start", "guesses_log10")
    arrow_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                     ("value_start", pa.int32()), ("guesses_log10", pa.float64())]))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            texts = [text.decode() for text in texts]
            spans = [find_secrets(text, shared.value, hard) for text in texts]
            columns = [*rows.columns, pa.array([[dict(zip(names, s)) for s in x] for x in spans], arrow_type)]
            if not keep_text:
                at = rows.schema.get_field_index("text")
                columns[at] = pa.array([without_values(text, found) if old.is_valid else None for text, found, old
                                        in zip(texts, spans, rows.column(at))], pa.string())
            yield pa.RecordBatch.from_arrays(columns, [*rows.schema.names, "spans"])

    return docs.mapInArrow(scanned, schema_with(docs, f"spans {SPAN_TYPE}"))
