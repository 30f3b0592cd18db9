"""Benchmark passages in a corpus, found with a positional inverted index.

The index holds a posting (row, position, term) for every place where a word of the
benchmark stands in a document. A phrase is looked up from its rarest word: that word's
postings, moved back by its offset in the phrase, are the only places where the phrase can
start. There the postings of its other words must follow at their offsets.

Everything here is DataFrame work, so it runs inside Spark's generated code.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.storage import broadcast_if_small, stored

#: Length of the windows that benchmark items are cut into, in words.
WINDOW_WORDS = 10
#: Term of the posting that ends every document; its position is the number of words.
END = -1


def words(text: Column) -> Column:
    """Words of a text: runs of digits, letters and non-ASCII characters, with A-Z as a-z."""
    lowered = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def phrases(items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Cut items (``item_id``, ``text``) into windows: ``phrase`` (its words) and ``item_id``.

    An item of fewer words is one window; one without words gives none.
    """
    listed = items.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - window_words + 1))
    return (listed.select("item_id", "words", F.explode(starts).alias("start"))
            .select("item_id", F.slice("words", F.col("start"), window_words).alias("phrase")).distinct())


def build_index(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Store the postings of the words in ``vocabulary`` (``word``, ``term``).

    Returns ``row`` (a number for each row of ``docs``), ``doc_id``, ``position`` and
    ``term``. Each file is a segment with its postings in order of the term. Every document
    also has an :data:`END` posting.
    """
    known = vocabulary.union(docs.sparkSession.range(1).select(F.lit(""), F.lit(END).cast("long")))
    listed = F.coalesce(words(F.col("text")), F.array().cast("array<string>"))
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    placed = numbered.select("row", "doc_id", F.posexplode(F.array_append(listed, "")).alias("position", "word"))
    return stored(placed.join(broadcast_if_small(known, vocabulary), "word")
                  .select("row", "doc_id", "position", "term")
                  .sortWithinPartitions("term", "row", "position"), "postings")


class PhraseSearch:
    """Looks a table of phrases up in the whole texts of a corpus.

    ``wanted`` has the column ``phrase``, an array of words as :func:`words` gives them;
    ``phrases`` numbers the distinct ones (``phrase_id``).
    """

    def __init__(self, docs: DataFrame, wanted: DataFrame):
        self.phrases = stored(wanted.select("phrase").where(F.size("phrase") > 0).distinct().select(
            F.monotonically_increasing_id().alias("phrase_id"), "phrase"), "phrases")
        placed = self.phrases.select("phrase_id", F.size("phrase").alias("length"),
                                     F.posexplode("phrase").alias("offset", "word"))
        vocabulary = stored(placed.select("word").distinct().select(
            "word", F.monotonically_increasing_id().alias("term")), "vocabulary")
        self.index = build_index(docs, vocabulary)
        counts = self.index.groupBy("term").agg(F.count("*").alias("postings"))
        self.terms = stored(placed.join(vocabulary, "word").join(counts, "term", "left").select(
            "phrase_id", "length", "offset", "term", F.coalesce("postings", F.lit(0)).alias("postings")),
            "phrase_terms")
        rarest = stored(self.terms.groupBy("phrase_id", "length").agg(
            F.min(F.struct("postings", "offset", "term")).alias("rarest"))
            .select("phrase_id", "length", "rarest.offset", "rarest.term"), "rarest_terms")
        self.candidates = stored(self.index.join(broadcast_if_small(rarest), "term").select(
            "row", "phrase_id", "length", "offset", "position"), "candidates")
        rows = stored(self.candidates.select("row").distinct(), "candidate_rows")
        self.postings = self.index.join(broadcast_if_small(rows), "row", "left_semi").select("row", "position", "term")

    def exact(self) -> DataFrame:
        """Every occurrence of every phrase: ``row``, ``phrase_id``, ``start`` and ``length``."""
        starts = self.candidates.where("position >= offset").select(
            "row", "phrase_id", (F.col("position") - F.col("offset")).alias("start"))
        due = starts.join(self.terms, "phrase_id").select(
            "row", "phrase_id", "start", "length", "term", (F.col("start") + F.col("offset")).alias("position"))
        return (due.join(self.postings, ["row", "position", "term"])
                .groupBy("row", "phrase_id", "start", "length").agg(F.count("*").alias("present"))
                .where("present = length").drop("present"))

    def near(self, within: int) -> DataFrame:
        """Places where all words of a phrase stand, in any order, near its rarest word.

        Returns ``row``, ``phrase_id`` and ``position`` (of the rarest word) wherever each
        other word stands at most ``within`` words away. Positions are matched by stretches
        of that length, so that a frequent word in a long text isn't paired with all others.
        """
        span = max(1, within)
        others = self.terms.select("phrase_id", "term").distinct()
        count = others.groupBy("phrase_id").agg(F.count("*").alias("distinct_terms"))
        stretch = F.floor(F.col("position") / span)
        due = (self.candidates.select("row", "phrase_id", F.col("position").alias("at")).distinct()
               .join(others, "phrase_id")
               .withColumn("stretch", F.explode(F.array(*(F.floor(F.col("at") / span) + i for i in (-1, 0, 1))))))
        return (due.join(self.postings.withColumn("stretch", stretch), ["row", "term", "stretch"])
                .where(F.abs(F.col("position") - F.col("at")) <= within)
                .groupBy("row", "phrase_id", "at").agg(F.count_distinct("term").alias("present"))
                .join(count, "phrase_id").where("present = distinct_terms")
                .select("row", "phrase_id", F.col("at").alias("position")))


def contamination(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """How much of each document stands in benchmark items.

    Returns a row for each row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside
    any occurrence of a window of an item), ``item_ids`` (items with such windows, sorted as
    strings) and ``contaminated`` (``n_hit`` above 0). A null text has no words. An item
    without an id is searched like others but has no entry in ``item_ids``; items that share
    an id count as one.
    """
    windows = phrases(items, window_words)
    search = PhraseSearch(docs, windows)
    found = stored(search.exact(), "occurrences")
    before = Window.partitionBy("row").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    hits = (found.select("row", "start", "length").distinct()
            .withColumn("covered_to", F.coalesce(F.max(end).over(before), F.lit(0)))
            .groupBy("row").agg(F.sum(F.greatest(F.lit(0), end - F.greatest("start", "covered_to"))).alias("n_hit")))
    owners = search.phrases.join(windows, "phrase").select("phrase_id", F.col("item_id").cast("string"))
    listed = (found.select("row", "phrase_id").distinct().join(owners, "phrase_id")
              .groupBy("row").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids")))
    lengths = search.index.where(F.col("term") == END).select("row", "doc_id", F.col("position").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return lengths.join(hits.join(listed, "row", "left"), "row", "left").select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        (n_hit > 0).alias("contaminated"))
