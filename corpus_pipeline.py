"""Prepare a document table for training: five stages, each run on what the last one kept.

``run(spark, folder)`` reads ``documents`` from the folder and returns token ids. Each stage
is a function of the session, the documents so far and the folder; its result is written to
the shared working area and read again, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, decontamination, language_id, secret_scan, simhash
from tessera.llm.queries import tokenizer_ranks
from tessera.llm.splits import held_out
from tessera.llm.storage import stored
from tessera.sources.tables import read_table


def with_text_apart(docs: DataFrame) -> DataFrame:
    """``text``, and all columns but it in ``others``, where no result can take the place of one."""
    return docs.select("text", F.struct(*(docs[c] for c in docs.columns if c != "text")).alias("others"))


def as_before(rows: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """Undo :func:`with_text_apart`: the columns of ``docs``, apart from those in ``changed``."""
    columns = {c: F.col("others")[c] for c in docs.columns} | {"text": F.col("text")} | changed
    return rows.select(*(value.alias(c) for c, value in columns.items()))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language (null text, or no letters); name missing languages.

    Repeated rows are judged alike, so all of them stay or go.
    """
    found = language_id.identify(with_text_apart(docs), language_id.train(docs.where(~held_out())))
    return as_before(found.where(F.col("lang_pred") != language_id.UNDETERMINED), docs,
                     lang=F.coalesce("others.lang", "lang_pred"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints are linked.

    Repeated rows are such a group, and so are all texts without a word, null ones included.
    """
    return simhash.keep_one_per_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a window of a benchmark item.

    Rows that share an id go together; a row without an id stays.
    """
    found = decontamination.contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(found.where("contaminated").select("doc_id").distinct(), "doc_id", "left_anti").select(
        docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts and keep every document, repeated rows and null texts included."""
    redacted = secret_scan.redact(with_text_apart(docs), secret_scan.learn_word_costs(docs))
    return as_before(redacted, docs, n_chars=F.char_length("text").cast(docs.schema["n_chars"].dataType))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts; returns ``doc_id``, ``lang``, ``source``, ``ids`` and ``n_tokens``.

    Every row is encoded by itself, repeated ones too. Null and empty texts have no ids.
    """
    return bpe.encode(docs, tokenizer_ranks()).select(
        "doc_id", "lang", "source", "ids", F.size("ids").cast("long").alias("n_tokens"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_passages),
    ("secret_scan", redact_secrets),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
