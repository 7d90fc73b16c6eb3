"""Packing documents into training sequences of equal length, balanced by cost.

The cost of a piece of n tokens is its linear work and its attention, which grows
with the square: n + n^2 / (6 * width) in units of one token's linear work.
Documents are taken in descending length; each goes whole to the sequence with
the lowest cost so far that has room for it.  Only documents longer than a
sequence, and those that no sequence has room for at the end, are cut.

Each task packs its own documents in blocks, so nothing is shuffled.  What is
left of a block goes into the next one.  What is left of a task fills sequences
whose lengths are powers of two, so there is no padding at all.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

BLOCK = 1 << 20   # tokens packed together: 4 MB, 256 sequences of 4096
DOCS = 128        # documents encoded together
WORDS = 100       # words that the library gets in one text
KNOWN = 600_000   # words that a worker remembers; it starts anew beyond that
LONGEST = 64      # characters of a word that is remembered

_WORD = regex.compile(r"\n|'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# Bytes as characters: printable ones stand for themselves, the others for those from 256 on.
_BYTES = np.arange(256, dtype="<u2")
_OTHERS = [*range(33), 127, *range(128, 161), 173]
_BYTES[_OTHERS] = range(256, 256 + len(_OTHERS))
_BYTES[[10, 32]] = 10, 32  # they stand between words


class WordEncoder:
    """Ids of a lower-casing BPE vocabulary with word ends, without special tokens.

    ``spec`` is the text of a file of the tokenizers library, which merges the
    words; what stood between two spaces before is looked up.  White space has no ids."""

    def __init__(self, spec: str):
        self.spec, self.bpe = spec, Tokenizer(Tokenizer.from_str(spec).model)
        self.bpe.pre_tokenizer = WhitespaceSplit()
        self.ends_word = np.zeros(self.bpe.get_vocab_size(), bool)
        self.ends_word[[i for token, i in self.bpe.get_vocab().items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}

    def __reduce__(self):
        return _kept, (self.spec,)

    def _learn(self, parts: list[str]) -> None:
        text = unicodedata.normalize("NFC", "\n".join(parts))
        # The library lower-cases each character by itself, without a special sigma at the end of words.
        words = _WORD.findall(text.replace("Σ", "σ").lower())
        some = (" ".join(words[i:i + WORDS]).encode("utf-8", "replace") for i in range(0, len(words), WORDS))
        spelled = [_BYTES[np.frombuffer(x, np.uint8)].tobytes().decode("utf-16-le") for x in some]
        ids = np.concatenate([np.array(x.ids, "<u4") for x in self.bpe.encode_batch_fast(spelled, add_special_tokens=False)] or [np.zeros(0, "<u4")])
        ends = np.append(0, np.flatnonzero(self.ends_word[ids]) + 1)  # after so many words come so many ids
        breaks = np.flatnonzero(np.fromiter((w == "\n" for w in words), bool, len(words)))
        at = (4 * ends[[0, *(breaks - np.arange(len(breaks))), -1]]).tolist()
        data = ids.tobytes()
        self.known.update((part, data[a:b]) for part, a, b in zip(parts, at, at[1:]))

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Per text its ids as little-endian 32-bit integers; NULL has none."""
        if len(self.known) > KNOWN:
            self.known = {}
        parts = [(t or "").replace("\n", " ").split(" ") for t in texts]
        if fresh := list(set().union(*parts).difference(self.known)):
            self._learn(fresh)
        found = [b"".join(map(self.known.__getitem__, text)) for text in parts]
        for long in (x for x in fresh if len(x) > LONGEST):
            del self.known[long]
        return found


@lru_cache(1)
def _kept(spec: str) -> WordEncoder:
    """One encoder per Python worker, which keeps its words from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return WordEncoder(spec)


# A part of a document: (document, first token, length).  A piece: (*part, sequence, offset).
Part = tuple[int, int, int]


def balance(parts: list[Part], rooms: np.ndarray, width: int) -> tuple[list[tuple], list[Part]]:
    """Fills sequences with room for ``rooms`` tokens; gives their pieces and the parts left over.

    If the parts have at least as many tokens as there is room, every sequence is full."""
    rooms, cost = rooms.copy(), np.zeros(len(rooms))
    filled = np.zeros(len(rooms), np.int64)
    pieces, left = [], []

    def put(part: Part, length: int, at: int) -> Part:
        doc, start, size = part
        pieces.append((doc, start, length, at, int(filled[at])))
        filled[at] += length
        rooms[at] -= length
        cost[at] += length + length * length / (6 * width)
        return doc, start + length, size - length

    for part in sorted(parts, key=lambda p: (-p[2], p)):
        at = int(np.where(rooms >= part[2], cost, np.inf).argmin()) if len(rooms) else 0
        if len(rooms) and rooms[at] >= part[2]:
            put(part, part[2], at)
        else:
            left.append(part)
    left.reverse()
    for at in np.argsort(cost, kind="stable"):
        while rooms[at] and left:
            rest = put(left[-1], min(left[-1][2], int(rooms[at])), int(at))
            left[-1:] = [rest] if rest[2] else []
    return pieces, left


def pack_block(parts: list[Part], size: int, width: int, last: bool) -> tuple[list[tuple], list[Part], int]:
    """Pieces in full sequences of ``size`` tokens, the parts left over, and the number of sequences.

    With ``last``, the rest fills sequences whose lengths are powers of two."""
    pieces, rest, n = [], [], 0
    for doc, start, length in parts:
        whole = length // size
        pieces += [(doc, start + i * size, size, n + i, 0) for i in range(whole)]
        n += whole
        if length % size:
            rest.append((doc, start + whole * size, length % size))
    total = sum(p[2] for p in rest)
    rooms = [size] * (total // size)
    if last:
        rooms += [1 << b for b in range(size.bit_length(), -1, -1) if total % size >> b & 1]
    more, left = balance(rest, np.array(rooms, np.int64), width)
    return pieces + [(*p[:3], p[3] + n, p[4]) for p in more], left, n + len(rooms)


def pack(docs: DataFrame, encoder: WordEncoder, end: int, size: int = 4096, width: int = 1024, id_col: str = "doc_id",
         text: str = "text") -> DataFrame:
    """One row per piece of a document, for all documents.

    Columns: ``id_col``, ``start`` (the document's tokens before the piece),
    ``length``, ``ids`` (little-endian 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (where the piece lies in the sequence).  Each
    document ends with the token ``end``; a NULL or empty text is that token
    alone.  ``width`` is the model's, for the cost.  Rows with equal or NULL ids
    are documents of their own; other columns are left out; an empty table gives
    no rows.  Sequences are numbered within tasks, so if ``docs`` comes out of a
    shuffle, store it first: a task that is repeated must find the same rows."""
    shared = docs.sparkSession.sparkContext.broadcast(encoder)
    stop = np.array([end], "<u4").tobytes()
    numbers = ["start", "length", "doc_tokens", "sequence_id", "offset"]
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("ids", T.BinaryType()),
                           *(T.StructField(c, T.LongType()) for c in numbers)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        first = TaskContext.get().partitionId() << 33
        names, tokens, parts = [], [], []  # of the documents that are not packed yet

        def flush(last: bool) -> pa.RecordBatch:
            nonlocal first, names, tokens, parts
            pieces, parts, n = pack_block(parts, size, width, last)
            rows = [(s, k, len(tokens[d]) // 4, first + at, o) for d, s, k, at, o in pieces]
            out = [pa.array([names[p[0]] for p in pieces], batch_type), pa.array([tokens[d][4 * s:4 * (s + k)] for d, s, k, _, _ in pieces], pa.binary()),
                   *(pa.array([r[i] for r in rows], pa.int64()) for i in range(5))]
            first += n
            open_docs = {d: i for i, d in enumerate(sorted({p[0] for p in parts}))}
            names, tokens = [names[d] for d in open_docs], [tokens[d] for d in open_docs]
            parts = [(open_docs[d], s, k) for d, s, k in parts]
            return pa.RecordBatch.from_arrays(out, ["id", "ids", *numbers])

        waiting, batch_type = 0, None
        for batch in batches:
            batch_type = batch.schema.field(0).type
            ids, texts = batch.column(0), batch.column(1)
            for at in range(0, batch.num_rows, DOCS):
                for name, found in zip(ids[at:at + DOCS].to_pylist(), encoder.encode(texts[at:at + DOCS].to_pylist())):
                    names.append(name)
                    tokens.append(found + stop)
                    parts.append((len(names) - 1, 0, len(tokens[-1]) // 4))
                    waiting += parts[-1][2]
                if waiting >= BLOCK:
                    yield flush(last=False)
                    waiting = sum(p[2] for p in parts)
        if parts:
            yield flush(last=True)
    packed = docs.select(F.col(id_col).alias("id"), F.col(text).cast("string")).mapInArrow(run, schema)
    return packed.select(F.col("id").alias(id_col), "start", "length", "ids", "doc_tokens", "sequence_id", "offset")


def read_encoder(path: str) -> WordEncoder:
    """The encoder of a file of the tokenizers library."""
    with open(path, encoding="utf-8") as f:
        return WordEncoder(f.read())
