"""Byte-level BPE encoding and decoding by a table of merge ranks.

A text is cut into words by the split pattern.  Each distinct word is encoded
once, by folding the ranked merges over its bytes; a text's ids are those of
its words.  Decoding concatenates the pieces that the ids stand for.  Nothing
is shuffled or collected.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KNOWN = 400_000  # distinct words that a worker remembers, about 60 MB; it starts anew beyond that


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: per line a piece in base64 and its rank, which is its id."""
    with open(path, "rb") as f:
        return {base64.b64decode(piece): int(rank) for piece, rank in (line.split() for line in f if line.strip())}


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word: the adjacent pair with the lowest rank is merged until no pair has one."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    ends, before = list(range(1, size + 1)), list(range(-1, size))  # of the part that starts at a byte; 0 ends none
    pairs = [(rank, i, i + 2) for i in range(size - 1) if (rank := ranks.get(word[i:i + 2])) is not None]
    heapify(pairs)
    while pairs:
        _, at, end = heappop(pairs)
        middle = ends[at]
        if not middle or middle >= size or ends[middle] != end:
            continue  # one of the two parts was merged with another
        ends[at], ends[middle], before[end] = end, 0, at
        if end < size and (rank := ranks.get(word[at:ends[end]])) is not None:
            heappush(pairs, (rank, at, ends[end]))
        if at and (rank := ranks.get(word[before[at]:end])) is not None:
            heappush(pairs, (rank, before[at], end))
    return [ranks[word[i:end]] for i, end in enumerate(ends) if end]


class Encoder(dict):
    """Ranks and split pattern; maps the words met so far to their ids as 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        super().__init__()
        self.ranks, self.pattern = ranks, pattern

    def __reduce__(self):
        return Encoder, (self.ranks, self.pattern)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KNOWN:
            self.clear()
        self[word] = ids = np.array(merge_word(word.encode(), self.ranks), "<i4").tobytes()
        return ids

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, regex.findall(self.pattern, text or "")))


def encode(docs: DataFrame, encoder: Encoder, text: str = "text", to: str = "token_ids") -> DataFrame:
    """``docs`` with the ids of each whole text in ``to``; a column of that name is replaced.

    NULL counts as empty, and an empty text has no ids.  There are no special
    tokens: their strings are ordinary text."""
    shared = docs.sparkSession.sparkContext.broadcast(encoder)

    @F.arrow_udf(ArrayType(IntegerType()))
    def ids(texts: pa.Array) -> pa.Array:
        known = shared.value
        found = [known.encode(t.as_py()) for t in texts]
        ends = np.cumsum([0, *map(len, found)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))
    return docs.withColumn(to, ids(F.col(text)))


class Decoder:
    """The bytes behind ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.pieces = {i: piece for piece, i in ranks.items()}

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids))
