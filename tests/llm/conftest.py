"""Small document tables for the corpus jobs."""

from __future__ import annotations

import pytest

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "score string, ids string, row string, term string, fingerprint string, spans string, block string")


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text, lang), with extra columns named as the jobs' own."""
    def made(rows):
        return spark.createDataFrame([(i, text, lang, "s", len(text or ""), *["x"] * 7) for i, text, lang in rows], SCHEMA)

    return made


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    """Null ids, texts and languages, no words, repeated rows and ids, one long text."""
    return make_docs([
        (1, "a quick brown fox jumps over the lazy dog today", "en"),
        (1, "a quick brown fox jumps over the lazy dog today", "en"),
        (1, "another text under the same number", "en"), (2, None, "en"), (3, "", None), (4, " \n\t ", "de"),
        (5, "12 34 !!", None), (None, "a text without a number", "en"), (None, None, None),
        (6, "der schnelle braune Fuchs springt über den faulen Hund", "de"), (7, "wort " * 60_000, "de"),
        (8, "x" * 200_000, None), (9, "日本語 🎉 ñandú", None)])
