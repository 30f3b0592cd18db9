"""Corpus jobs over a folder of tables, each a function of the session and the folder.

Every job runs its operator over whole tables and whole texts and returns a row for each
document or page. Long results (spans, token ids, decoded text) are returned as digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (bpe, collocations, decontamination, language_id, packing, quality, secret_scan, simhash, toxicity,
                         url_filter, warc_zip)
from tessera.llm.splits import held_out
from tessera.session import fresh_dir
from tessera.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"


def tokenizer_ranks(folder: str | None = None) -> dict[bytes, int]:
    """The 50k-token vocabulary in ``folder``, by default the one named by TOKENIZER_DIR."""
    return bpe.load_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the fixed formats, a digest, and all spans.

    ``guesses_log10`` holds a number for each span: what its value costs to guess, as a power
    of ten, or null for formats that no one would guess.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = secret_scan.scan(docs, secret_scan.learn_word_costs(docs)).drop("text")
    formats = secret_scan.KINDS[:3]

    def of_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(
            ":", span["kind"], span["start"], span["end"])), ",")

    return found.select(
        "doc_id", *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in formats),
        F.sha2(listed(of_kind(*formats)).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"), F.col("spans.guesses_log10").alias("guesses_log10"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document to token ids and decode them again; digests of both."""
    ranks = tokenizer_ranks(tokenizer_dir)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode(docs, ranks).drop("text")
    return bpe.decode(encoded, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document stand in windows of benchmark items, and of which."""
    found = decontamination.contamination(read_table(spark, data_dir, "documents"),
                                          read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
                        "contaminated")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, learning from the rows that aren't held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.train(docs.where(~held_out()))
    return language_id.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to ZIP-packed web archives and read all records back."""
    pages = warc_zip.with_first_copies(read_table(spark, data_dir, "pages"))
    archives = warc_zip.write_archives(pages, fresh_dir(spark, "web_archives"))
    return warc_zip.read_records(warc_zip.record_places(archives)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.judge(read_table(spark, data_dir, "pages"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, learning from the labels that aren't held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    learned = toxicity.learn(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    return toxicity.score(docs, *learned).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep or drop every document by its perplexity; documents labelled good are trusted."""
    trusted = read_table(spark, data_dir, "labels").where("quality = 1")
    return quality.classify(read_table(spark, data_dir, "documents"), trusted)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the token ids of all documents into sequences of 2048; the place of every piece."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER), encoding="utf-8") as file:
        pieces = packing.pack(read_table(spark, data_dir, "documents").select("doc_id", "text"), file.read())
    return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of every language by their cohesion."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))
