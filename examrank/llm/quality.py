"""Quality classifier: labelled neighbours vote in a latent-semantic space.

The terms of a text are its words, hashed, and beside them its shape: runs of
three characters, where letters and digits stand for their kind and other ASCII
characters for themselves, and words that repeat the word before.  Both halves
weigh the same.  A truncated singular value decomposition of labelled
texts gives the latent space.  All labelled vectors are broadcast; each text's
cosines with them are computed exactly, in blocks, and the nearest ones vote
with their similarity.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examrank.llm.words import text_bytes, word_hashes
from examrank.session import stored

SHAPES, WORDS = 4096, 4096
TERMS = SHAPES + WORDS
ROWS = 128  # texts whose term counts are held at once
NO_VOTE = 0.5

_KIND = np.arange(256)
_KIND[:32] = 32
_KIND[[9, 10, 13]] = 10
_KIND[48:58], _KIND[65:91], _KIND[97:123], _KIND[128:] = 48, 65, 97, 97


def term_vectors(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Square roots of term frequencies, one row per text: shapes, then words, each half of equal length (or 0)."""
    rows = len(starts) - 1
    kind = _KIND[data]
    code = np.zeros(len(data), np.int64)
    if len(data) > 2:
        code[2:] = (kind[:-2] * 16129 + kind[1:-1] * 127 + kind[2:]) * 2654435761 % (1 << 32) >> 20
        first = starts[:-1]
        for at in (first, first + 1):  # runs that would begin in the text before
            code[at[at < len(data)]] = 0
    row = np.repeat(np.arange(rows), np.diff(starts))
    counts = np.bincount(row * SHAPES + code, minlength=rows * SHAPES).reshape(rows, SHAPES).astype(np.float32)
    words, sizes = word_hashes(data, starts)
    text = np.repeat(np.arange(rows), sizes)
    again = np.append(False, words[1:] == words[:-1])[:len(words)]
    ends = np.cumsum(sizes)
    first = (ends - sizes)[sizes > 0]
    again[first] = False
    counts[:, 0] = 6.0 * np.bincount(text, again, rows)  # a word has about six characters
    used = np.bincount(text * WORDS + (words >> np.uint64(52)).astype(np.int64), minlength=rows * WORDS).reshape(rows, WORDS).astype(np.float32)
    return _unit(np.concatenate([_unit(np.sqrt(counts)), _unit(np.sqrt(used))], 1))


class NeighbourVote:
    """Labelled latent vectors, and the projection that takes texts there."""

    def __init__(self, terms: np.ndarray, labels: np.ndarray, dims: int, neighbours: int):
        self.neighbours = neighbours
        self.labels = labels.astype(np.float32)
        dims = min(dims, *terms.shape) if len(labels) else 0
        rng = np.random.Generator(np.random.PCG64(3))
        side = rng.standard_normal((terms.shape[1], min(dims + 16, *terms.shape))).astype(np.float32) if dims else None
        for _ in range(4 if dims else 0):  # subspace iteration
            side = np.linalg.qr(terms.T @ (terms @ side))[0]
        if dims:
            _, _, v = np.linalg.svd(terms @ side, full_matrices=False)
            self.axes = (side @ v.T)[:, :dims].astype(np.float32)
            self.vectors = _unit(terms @ self.axes)

    def scores(self, terms: np.ndarray) -> np.ndarray:
        """Share of label 1 among the votes; `NO_VOTE` where no neighbour has one."""
        if not len(self.labels):
            return np.full(len(terms), NO_VOTE)
        near = _unit(terms @ self.axes) @ self.vectors.T
        k = min(self.neighbours, near.shape[1])
        best = np.argpartition(-near, k - 1, 1)[:, :k]
        weight = np.maximum(np.take_along_axis(near, best, 1), 0).astype(float) ** 8
        total = weight.sum(1)
        return np.where(total > 0, (weight * self.labels[best]).sum(1) / np.maximum(total, 1e-300), NO_VOTE)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _blocks(texts: pa.Array):
    for _, data, starts in text_bytes(texts):
        for at in range(0, len(starts) - 1, ROWS):
            part = starts[at:at + ROWS + 1]
            yield term_vectors(data[part[0]:part[-1]], part - part[0])


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text", label: str = "quality",
                per_label: int = 1000, dims: int = 48, neighbours: int = 15) -> NeighbourVote:
    """Learns from up to ``per_label`` pseudo-randomly chosen rows of each label (0 and 1).

    The labels are balanced: each votes with the same number of rows as far as
    there are enough.  Rows without a text or label teach nothing."""
    order = Window.partitionBy(label).orderBy(F.xxhash64(id_col), id_col)
    some = labels.where(F.col(label).isin(0, 1) & F.col(id_col).isNotNull()).select(id_col, label)
    some = stored(some.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= per_label))

    @F.arrow_udf("binary")
    def terms(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for block in _blocks(texts) for row in block.astype(np.float16)], pa.binary())
    rows = docs.where(F.col(text).isNotNull()).select(id_col, text).join(some, id_col)
    rows = stored(rows.select(id_col, label, terms(F.col(text)).alias("terms"))).orderBy(id_col, label).toArrow()
    matrix = np.empty((rows.num_rows, TERMS), np.float32)
    for i, row in enumerate(rows["terms"]):
        matrix[i] = np.frombuffer(row.as_buffer(), np.float16)
    return NeighbourVote(matrix, rows[label].to_numpy(), dims, neighbours)


def add_quality(docs: DataFrame, model: NeighbourVote, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: label 1 is likelier); a column of that name is replaced.

    NULL and empty texts have no neighbours and get `NO_VOTE`, at every table size."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([*(shared.value.scores(x) for x in _blocks(texts)), np.zeros(0)]), pa.float64())
    return docs.withColumn("score", score(F.col(text)))
