"""Packing documents into training sequences: join all token ids end to end and cut every so many.

Two passes give each document its place in the joined stream without a sort or a shuffle of
tokens. The first stores the ids and counts them within each partition; a running sum over the
partitions' totals then says where each partition begins. The second pass cuts at fixed
places of the stream, so that only the last sequence can be short.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tessera.llm.storage import stored, text_blocks

#: Distinct words whose ids a worker remembers before it starts anew.
REMEMBERED = 500_000
#: Where a letter or digit ends and marks begin.
_BEFORE_MARKS = re.compile(rb"(?<=[a-z0-9])(?=[.,;:!?#%&*)])")
_PLACE = "part long, tokens_before long, doc_tokens long, ids array<int>"
_PIECE = "start long, length long, ids array<int>, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class WordIds:
    """Token ids of texts, found word by word.

    For tokenizers that ignore case and white space and let no token reach across white space,
    or from a letter to a mark, so that each distinct word is encoded once. ``definition`` is
    the text of the tokenizer's JSON file. Every text is followed by ``end``.
    """

    def __init__(self, definition: str, end: list[int]):
        self.tokenizer, self.end = Tokenizer.from_str(definition), np.array(end, np.int32)
        self.model = self.tokenizer.model
        self._forget()

    def _forget(self) -> None:
        """Start with one known word, a line end, which stands for the end ids."""
        self.known, self.ids, self.sizes = {b"\n": 0}, self.end, np.array([len(self.end)])

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all UTF-8 texts in a row, and how many each text has."""
        words = [[*_spaced(text).split(), b"\n"] for text in texts]
        last = np.cumsum([len(own) for own in words]) - 1
        coded = pa.array([word for own in words for word in own], pa.binary()).dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        self._learn(distinct)
        word = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        size = self.sizes[word]
        ends = np.cumsum(size)
        begins = np.cumsum(self.sizes) - self.sizes
        places = np.arange(ends[-1]) + np.repeat(begins[word] - ends + size, size)
        return self.ids[places], np.diff(ends[last], prepend=0)

    def _learn(self, words: list[bytes]) -> None:
        if len(self.known) >= REMEMBERED:
            self._forget()
        new = [word for word in words if word not in self.known]
        # Plain letters need neither cutting nor normalising, which take longer than the merges.
        new.sort(key=bytes.isalpha)
        plain = next((i for i, word in enumerate(new) if word.isalpha()), len(new))
        found = [x.ids for at in range(0, plain, 4096) for x in self.tokenizer.encode_batch_fast(
            [word.decode() for word in new[at:min(at + 4096, plain)]], add_special_tokens=False)]
        found += [[token.id for token in self.model.tokenize(word.decode().lower())] for word in new[plain:]]
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.sizes = np.append(self.sizes, np.array([len(ids) for ids in found], np.int64))
        self.ids = np.append(self.ids, np.array([i for ids in found for i in ids], np.int32))


@lru_cache(1)
def _word_ids(definition: str, end_id: int) -> WordIds:
    """One encoder for all tasks of a worker."""
    return WordIds(definition, [end_id])


def _spaced(text: bytes) -> bytes:
    """The text in lower case with marks apart from words, unless it may hold a special token."""
    return text if b"<|" in text else _BEFORE_MARKS.sub(b" ", text.lower())


def _columns_beside(docs: DataFrame, added: str) -> list[str]:
    """Columns of ``docs`` to pass on: all but the text and those named like an added one."""
    taken = {"text", *T.StructType.fromDDL(added).names}
    return [name for name in docs.columns if name.lower() not in taken]


def _tokenize(docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    """The ids of every document, its partition, and the ids before it in that partition."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    keep = _columns_beside(docs, f"{_PLACE}, {_PIECE}")
    schema = T.StructType([*docs.select(keep).schema.fields, *T.StructType.fromDDL(_PLACE).fields])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(shared.value, end_id)
        part, before = TaskContext.get().partitionId(), 0
        for rows, texts in text_blocks(batches, max_bytes=2 << 20):
            ids, sizes = words.encode(texts)
            ends = np.append(0, np.cumsum(sizes))
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(rows.schema.get_field_index(name)) for name in keep),
                 pa.array(np.full(len(sizes), part)), pa.array(before + ends[:-1]), pa.array(sizes),
                 pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))], schema.names)
            before += int(ends[-1])

    return docs.select(*keep, "text").mapInArrow(encoded, schema)


def pack(docs: DataFrame, definition: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack the texts' token ids, each text closed by ``end_id``, into sequences of ``length``.

    ``definition`` is the text of a tokenizer's JSON file (see :class:`WordIds`). Returns a row
    for every piece of a document: its columns but for the text, ``start`` (ids of the document
    before the piece), ``length``, ``ids``, ``ids_crc32`` (of the ids as little-endian 32-bit
    numbers), ``doc_tokens``, and its place: ``sequence_id`` and ``offset``. Sequences are full
    except the last. A null or empty text is the end id alone; repeated rows are packed each
    time; an empty table has no pieces. Columns named like a result column are replaced.
    """
    tokens = stored(_tokenize(docs, definition, end_id), "tokens")
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    # One row of two numbers for each partition, however many documents there are.
    begins = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("begin"))
    placed = tokens.join(F.broadcast(begins), "part").withColumn(
        "first", F.col("begin") + F.col("tokens_before")).drop("part", "tokens_before", "begin", "doc_tokens")
    keep = [name for name in placed.columns if name not in ("ids", "first")]
    schema = T.StructType([*placed.select(keep).schema.fields, *T.StructType.fromDDL(_PIECE).fields])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, first = (batch.column(batch.schema.get_field_index(name)) for name in ("ids", "first"))
            ends, first = ids.offsets.to_numpy().astype(np.int64), first.to_numpy()
            size = np.diff(ends)
            pieces = (first + size - 1) // length - first // length + 1
            doc = np.repeat(np.arange(len(batch)), pieces)
            nth = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            sequence = first[doc] // length + nth
            start = np.maximum(sequence * length - first[doc], 0)
            stop = np.minimum((sequence + 1) * length - first[doc], size[doc])
            borders = np.append(ends[doc] + start, ends[-1])
            values = ids.values.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(borders[:-1], borders[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(batch.schema.get_field_index(name)).take(pa.array(doc)) for name in keep),
                 pa.array(start), pa.array(stop - start),
                 pa.ListArray.from_arrays(pa.array(borders.astype(np.int32)), ids.values),
                 pa.array(sums, pa.int64()), pa.array(size[doc]), pa.array(sequence),
                 pa.array(first[doc] + start - sequence * length)], schema.names)

    return placed.mapInArrow(cut, schema)


def sequences(pieces: DataFrame, length: int = 2048, pad_id: int = 0) -> DataFrame:
    """Put the pieces of :func:`pack` together: ``sequence_id``, ``ids`` and ``borders``.

    ``borders`` lists where in the sequence each piece begins, for attention that stays within
    a document. A sequence is filled up with ``pad_id``, unless its length is a power of two.
    No group is larger than one sequence.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = pieces.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.offset").alias("borders"))
    size = F.size("ids")
    missing = F.when(F.bit_count(size) == 1, 0).otherwise(F.lit(length) - size)
    return joined.withColumn("ids", F.concat("ids", F.array_repeat(F.lit(pad_id), missing)))
