"""Packed token ids, frequent phrases and periodic runs against plain versions."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import collocations, packing, periodic_runs


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


# ---------------------------------------------------------------- packing

def test_pieces_hold_every_id_once(spark, odd_docs, definition):
    docs = odd_docs.repartition(3)
    pieces = packing.pack(docs, definition, length=64)
    assert set(pieces.columns) >= {"doc_id", "lang", "score", "ids", "sequence_id"} and "text" not in pieces.columns
    pieces = pieces.cache()
    tokenizer = Tokenizer.from_str(definition)
    want = Counter((r["doc_id"], *tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 1)
                   for r in odd_docs.collect())
    place, got, current = 0, Counter(), []
    for r in pieces.orderBy("sequence_id", "offset").collect():
        assert (r["sequence_id"], r["offset"]) == divmod(place, 64) and r["length"] == len(r["ids"]) > 0
        assert r["start"] == len(current) and r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        place, current = place + r["length"], current + r["ids"]
        if len(current) == r["doc_tokens"]:
            got[r["doc_id"], *current] += 1
            current = []
    assert got == want and not current
    packed = packing.sequences(pieces, 64).orderBy("sequence_id").collect()
    assert [len(r["ids"]) for r in packed[:-1]] == [64] * (place // 64)
    assert sum(len(r["borders"]) for r in packed) == pieces.count()
    assert packing.pack(odd_docs.limit(0), definition).count() == 0


def test_words_are_encoded_as_whole_texts_are(definition):
    # Made-up text: marks, special tokens, other kinds of white space, accents that combine.
    texts = ["It's  a\ttest,\x0b3rd\x0c\x1ctry\x85!!   x", "<|endoftext|>a <|start", "é ́ΑΣ Σ 日本語 🎉", "\r\n", "",
             "ÉTÉ!! don't. DOGS'. 3.5%) é... ×.. …! (a)-b-- x.'s", "<|ENDOFTEXT|>. x<|endoftext|>!?", "ß. ſ, K! İ. ª; º:"]
    ids, sizes = packing.WordIds(definition, [1]).encode([text.encode() for text in texts])
    plain = Tokenizer.from_str(definition)
    for text, found in zip(texts, np.split(ids, np.cumsum(sizes))):
        assert found.tolist() == [*plain.encode(text, add_special_tokens=False).ids, 1], text


def test_short_last_sequence_is_filled_up(spark, make_docs, definition):
    for words, size in ((7, 8), (9, 16), (0, 1)):  # with the end id 8, 10 and 1 ids
        pieces = packing.pack(make_docs([(1, "a " * words, "en")]), definition, length=16)
        assert packing.sequences(pieces, 16).select(F.size("ids")).first()[0] == size


# ---------------------------------------------------------------- collocations

def plain_collocations(docs, least, longest, top):
    counts, totals = Counter(), Counter()
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\n\v\f\r]", "".join(c.lower() if c.isascii() else c for c in text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = {key: a for key, a in counts.items() if len(key) > 2 and a >= least}
    rows = []
    for (lang, *words), a in found.items():
        if any(len(other) > len(words) + 1 and other[0] == lang and b >= a and any(
                list(other[i:i + len(words)]) == words for i in range(1, len(other))) for other, b in found.items()):
            continue
        sides = [(k, counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((1000 * a * totals[lang] // (l * r), k, l, r) for k, l, r in sides)
        rows.append((lang, " ".join(words), a, l, r, totals[lang], score))
    rows.sort(key=lambda row: (row[0], -row[6], -row[2], row[1].encode()))
    ranks = Counter()
    return [(row[0], ranks[row[0]], *row[1:]) for row in rows if not ranks.update([row[0]]) and ranks[row[0]] <= top]


@pytest.mark.parametrize("at_once", [250_000, 7])
def test_collocations_match_counting_by_hand(spark, make_docs, monkeypatch, at_once):
    monkeypatch.setattr(collocations, "PHRASES_AT_ONCE", at_once)
    random = np.random.default_rng(3)
    words = ["New", "york", "city", "of", "the", "é", "É", "a\tb", "x.y", "stop!", "\u0085", "\n"]
    docs = [(["en", "de", None, "und"][i % 4], " ".join(random.choice(words, 60, p=np.arange(12, 0, -1) / 78)))
            for i in range(60)] + [("en", None), ("fr", ""), ("en", "a a a a a a. " * 9), ("en", "in the middle of it " * 9)]
    table = make_docs([(i, text, lang) for i, (lang, text) in enumerate(docs)])
    got = collocations.collocations(table, 8, 5, 40).orderBy("lang", "rank").collect()
    assert [tuple(r) for r in got] == plain_collocations(docs, 8, 5, 40)


def test_collocations_of_odd_tables(spark, odd_docs):
    found = collocations.collocations(odd_docs).orderBy("a").collect()
    assert [(r["phrase"], r["a"]) for r in found] == [(" ".join(["wort"] * k), 60_001 - k) for k in (5, 4, 3, 2)]
    assert collocations.collocations(odd_docs.limit(0)).count() == 0


@given(st.lists(st.lists(st.sampled_from([b"%d" % i for i in range(400)]), min_size=3, max_size=3), min_size=1, max_size=300))
@settings(max_examples=40, deadline=None)
def test_trie_accepts_its_phrases_only(phrases):
    phrases = [list(p) for p in {tuple(p) for p in phrases}]
    trie = collocations.PhraseTrie(phrases)
    for i, phrase in enumerate(phrases):
        for tried in (phrase, phrase[::-1]):
            state = np.array([trie.root])
            for word in tried:
                _, state = trie.walk(state, np.array([trie.numbers.get(word, -1)] * len(state), int))
            assert trie.base[state].tolist() == ([phrases.index(tried)] if tried in phrases else [])


# ---------------------------------------------------------------- periodic runs

def plain_runs(words):
    """All stretches by definition: each period, each maximal stretch, smallest period only."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - start >= max(6, 4 * q):
                found.setdefault((start, end), q)
            start = max(start + 1, end - q + 1)
    return sorted((start, end - start, q) for (start, end), q in found.items())


def plain_collapsed(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs))


def test_runs_match_search_by_hand(spark, make_docs):
    random = np.random.default_rng(5)
    texts = [None, "", " \n", "a " * 5, "a " * 6, "a b " * 4, "a b a b a b a", "x " + "a b c " * 5 + "a y y y y y y y", "b " * 40_000]
    for _ in range(300):
        words = random.choice(list("abcd"), random.integers(1, 30)).tolist()
        p = random.integers(1, len(words) + 1)
        texts.append(" ".join(words + words[-p:] * random.integers(0, 6) + random.choice(list("ab"), 9).tolist()))
    found = periodic_runs.repeated_runs(make_docs(list(zip(range(len(texts)), texts, ["en"] * len(texts)))))
    for r in found.collect():
        words = (texts[r["doc_id"]] or "").split()
        runs = [tuple(run) for run in r["runs"]]
        assert runs == (plain_runs(words) if len(words) < 1000 else [(0, 40_000, 1)]), words
        assert r["collapsed"] == plain_collapsed(words[:1000], runs) and r["score"] == "x"


def test_run_summaries(spark, make_docs, odd_docs):
    found = periodic_runs.run_summary(periodic_runs.repeated_runs(make_docs(
        [(1, "a b " * 4 + "c d " * 4 + "e " * 6, "en"), (2, None, "en")]))).orderBy("doc_id").collect()
    assert tuple(found[0])[1:6] == (3, 0, 8, 2, 4000) and tuple(found[1])[1:6] == (0, None, None, None, None)
    assert found[1]["runs_sha256"] == found[1]["collapsed_sha256"]
    assert periodic_runs.repeated_runs(odd_docs).count() == odd_docs.count()
    assert periodic_runs.repeated_runs(odd_docs.limit(0)).count() == 0
