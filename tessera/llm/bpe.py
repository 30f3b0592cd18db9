"""Byte-level BPE: encode whole texts to token ids and decode ids to bytes.

A text is cut by the vocabulary's split pattern. Each piece is encoded in linear time,
without carrying out merges: an Aho-Corasick automaton (over bytes, given as Latin-1
characters) finds the longest token at every place; the encoder takes these from left to
right and steps back to shorter ones where a token can't follow the one before it. Two
tokens can stand side by side if merging their joined bytes gives the same two tokens; a
row of tokens of which this holds for all neighbours is exactly what the merges give.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tessera.llm.storage import schema_with, text_blocks

#: The split pattern that belongs to the 50k-token rank files.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Distinct pieces, and pairs of tokens, that an encoder remembers before it starts anew.
REMEMBERED = 500_000


def load_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary file: on each line a token in Base64 and its id, which is its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class _Memo(dict):
    """Results of ``compute`` by argument; emptied when it holds :data:`REMEMBERED`."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[key] = self.compute(key)
        return value


class Encoder:
    """Encodes and decodes with one vocabulary, in which every byte must be a token."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        # White space by its Unicode property; "\s" would include four control characters.
        self.pieces = regex.compile(pattern.replace(r"\s", r"\p{White_Space}").replace(
            r"\S", r"\P{White_Space}")).findall
        self.shorter = {token: next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in ranks), None)
                        for token in ranks}
        self.automaton = ahocorasick.Automaton()
        for token in ranks:
            self.automaton.add_word(token.decode("latin-1"), token)
        self.automaton.make_automaton()
        self.edges = _Memo(self._edges)
        self.neighbours = _Memo(lambda pair: self._can_stand(*pair))
        self.encoded = _Memo(lambda piece: array(
            "i", map(self.ranks.__getitem__, self.split(piece.encode()))).tobytes())

    def _halves(self, token: bytes) -> list[bytes]:
        """The two tokens whose merge gives this one: merge bytes by rank until two are left."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            _, at = min((self.ranks.get(a + b, len(self.ranks) + 1), i)
                        for i, (a, b) in enumerate(zip(parts, parts[1:])))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edges(self, token: bytes) -> tuple[list, list]:
        """What stands at the token's first and last byte while its merges are carried out.

        Each list starts with the single byte and ends with the token; with every part comes
        the rank of the merge that takes it in.
        """
        edges = []
        for side in (0, -1):
            part, taken = token, float("inf")
            seen = [(part, taken)]
            while len(part) > 1:
                part, taken = self._halves(part)[side], self.ranks[part]
                seen.append((part, taken))
            edges.append(seen[::-1])
        return edges[0], edges[1]

    def _can_stand(self, left: bytes, right: bytes) -> bool:
        """Whether no merge joins the two tokens' bytes before each of them is complete.

        Merges go by rank, then from the left, so the parts on both sides of the border join
        if their rank comes before the merge that takes in either of them.
        """
        ends, starts = iter(self.edges[left][1]), iter(self.edges[right][0])
        (a, a_taken), (b, b_taken) = next(ends), next(starts)
        while True:
            rank = self.ranks.get(a + b)
            if rank is not None and rank < a_taken and rank <= b_taken:
                return False
            if a_taken == b_taken == float("inf"):
                return True
            if a_taken <= b_taken:
                a, a_taken = next(ends)
            else:
                b, b_taken = next(starts)

    def split(self, piece: bytes) -> list[bytes]:
        """The tokens of one piece."""
        if piece in self.ranks:
            return [piece]
        longest: list[bytes | None] = [None] * (len(piece) + 1)
        for end, token in self.automaton.iter(piece.decode("latin-1")):
            longest[end + 1 - len(token)] = token  # the last to end at each start is the longest
        open_ends = bytearray(b"\1") * (len(piece) + 1)
        found: list[bytes] = []
        at, token = 0, longest[0]
        while at < len(piece):
            if token is None:  # nothing fits here, whatever led here
                open_ends[at] = 0
                token = found.pop()
                at -= len(token)
            elif open_ends[at + len(token)] and (not found or self.neighbours[found[-1], token]):
                found.append(token)
                at += len(token)
                token = longest[at]
                continue
            token = self.shorter[token]
        return found

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text (int32)."""
        return np.frombuffer(b"".join(map(self.encoded.__getitem__, self.pieces(text))), np.int32)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class _Shared:
    """A vocabulary sent to the workers, each of which builds its encoder once."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self.made, self.args = None, (ranks, pattern)

    def encoder(self) -> Encoder:
        self.made = self.made or Encoder(*self.args)
        return self.made


def encode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``ids`` (array of int) with the tokens of each whole ``text``.

    All columns of ``docs`` stay; one named ``ids`` is replaced. A null text counts as empty
    and has no tokens. Text that looks like a special token is encoded as ordinary text.
    """
    docs = docs.drop("ids")
    shared = docs.sparkSession.sparkContext.broadcast(_Shared(ranks, pattern))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value.encoder()
        for rows, texts in text_blocks(batches):
            found = [encoder.encode(text.decode()) for text in texts]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
            yield pa.RecordBatch.from_arrays([*rows.columns, ids], [*rows.schema.names, "ids"])

    return docs.mapInArrow(encoded, schema_with(docs, "ids array<int>"))


def decode(tokens: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded`` (binary) with the bytes that the tokens in ``ids`` stand for.

    All columns stay; one named ``decoded`` is replaced. Null ``ids`` give empty bytes, as do
    no tokens. An id outside the vocabulary is an error.
    """
    tokens = tokens.drop("decoded")
    vocabulary = [token for token, _ in sorted(ranks.items(), key=lambda item: item[1])]
    shared = tokens.sparkSession.sparkContext.broadcast(
        dict(zip(sorted(ranks.values()), vocabulary)))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for batch in batches:
            for rows in (batch.slice(i, 64) for i in range(0, len(batch), 64)):
                ids = rows.column(rows.schema.get_field_index("ids"))
                texts = [b"".join(map(token, x.values.to_numpy(zero_copy_only=False).tolist()))
                         if x.is_valid else b"" for x in ids]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.binary())],
                                                 [*rows.schema.names, "decoded"])

    return tokens.mapInArrow(decoded, schema_with(tokens, "decoded binary"))
