"""Near-duplicate groups and weighted fingerprints against plain versions."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
import xxhash

from tessera.llm import components, simhash, weighted_sampling


def plain_fingerprint(text: str) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text).split()
    runs = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(keys, linked):
    """Label of each key: the smallest position reachable through linked pairs."""
    labels = list(range(len(keys)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(keys):
            for j, b in enumerate(keys[:i]):
                if labels[i] != labels[j] and linked(a, b):
                    labels[i] = labels[j] = min(labels[i], labels[j])
                    changed = True
    return labels


def test_fingerprint_matches_definition():
    for text in ("", "one", "one two THREE", "a b c d e f a b c d", "Été à la plage été à la plage"):
        assert simhash.fingerprint(text.encode()) == plain_fingerprint(text)


@pytest.mark.parametrize("max_bits", [2, 3, 4])
def test_links_join_what_all_pairs_join(spark, max_bits, monkeypatch):
    monkeypatch.setattr(simhash, "VARIANTS_AT_ONCE", 3000)  # so that groups are split
    random = np.random.default_rng(7)
    prints = [int(x) for x in random.integers(0, 1 << 63, 12)]
    for _ in range(60):  # chains: each a few bits from an earlier one
        near = prints[random.integers(len(prints))]
        for bit in random.choice(64, random.integers(1, 7), replace=False):
            near ^= 1 << int(bit)
        prints.append(near)
    prints = sorted({x - (1 << 64) if x >> 63 else x for x in prints})
    table = spark.createDataFrame([(x,) for x in prints], "fingerprint long")
    found = {r["node"]: r["component"] for r in components.connected_components(
        simhash.near_duplicate_links(table, max_bits)).collect()}
    labels = plain_groups(prints, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits)
    assert [found.get(x, x) for x in prints] == [prints[label] for label in labels]


def test_odd_limit_keeps_chains_whole(spark):
    table = spark.createDataFrame([(16,), (39,), (48,), (55,)], "fingerprint long")
    found = components.connected_components(simhash.near_duplicate_links(table, 3)).collect()
    assert {(r["node"], r["component"]) for r in found} == {(x, 16) for x in (16, 39, 48, 55)}


def test_components_of_odd_graphs(spark):
    edges = [(1, 1), (5, 2), (2, 5), (2, 9), (None, 3), (7, 8)] + [(i, i + 1) for i in range(100, 140)]
    found = {r["node"]: r["component"] for r in components.connected_components(
        spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {2: 2, 5: 2, 9: 2, 7: 7, 8: 7} | {i: 100 for i in range(100, 141)}


def test_groups_of_odd_rows(odd_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    empty = {r["component_id"] for r in rows if r["doc_id"] in (2, 3, 4)}
    assert empty == {2}
    kept = simhash.keep_one_per_group(odd_docs)
    assert kept.columns == odd_docs.columns
    assert Counter(r["doc_id"] for r in kept.collect()) == {1: 2, 2: 1, 5: 1, None: 1, 6: 1, 7: 1, 8: 1, 9: 1}
    assert simhash.near_duplicates(odd_docs.limit(0)).count() == 0


def test_sampling_estimates_weighted_jaccard():
    sampler, random, errors = weighted_sampling.Sampler(), np.random.default_rng(3), []
    for i in range(150):  # with new words each time, since a word always draws alike
        a, b = (b" ".join(b"%d-%d" % (i, x) for x in random.zipf(1.4, 200) % 400) for _ in range(2))
        b = a[:len(a) // 2] + b" " + b[:len(b) // 2]
        left, right = Counter(a.split()), Counter(b.split())
        true = (left & right).total() / (left | right).total()
        prints = [np.frombuffer(sampler.fingerprint(x), "<u2") for x in (a, b)]
        errors.append((prints[0] == prints[1]).mean() - true)
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.09


def test_fingerprints_of_odd_rows(odd_docs):
    found = weighted_sampling.fingerprints(odd_docs)
    rows = found.select("doc_id", "text", "fingerprint", weighted_sampling.likeness(
        "fingerprint", "fingerprint").alias("same")).collect()
    by_text = {}
    for r in rows:
        assert by_text.setdefault((r["text"] or "").strip(), r["fingerprint"]) == r["fingerprint"] and r["same"] == 1
    assert len(set(by_text.values())) == len(by_text)
