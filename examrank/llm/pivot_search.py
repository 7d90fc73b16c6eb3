"""Exact top-k search by inner product, with a pivot table.

Each vector gets one more component so that all have the same length; then the
highest inner product is the smallest distance.  Distances to a few pivots are
computed once for every vector.  By the triangle inequality, the largest
difference of a query's and a candidate's distances to a pivot is a lower bound
of the distance between them.  A query's candidates are evaluated in the order
of that bound, until the bound shows that no later one can still get in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examrank.session import stored

QUERIES, CANDIDATES = 4096, 32768  # mean rows of a block
STEP = 512                         # candidates evaluated between two looks at the bound


def quantise(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) per component, x as double; NULL for vectors with NULL or non-finite components."""
    x = F.transform(vector, lambda v: v.cast("double"))
    fine = F.forall(x, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    return F.when(fine, F.transform(x, lambda v: F.floor(v * scale)))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten(), dtype=float).reshape(len(column), -1)


def _distance_tables(pivots: np.ndarray, length: float):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch["vector"])
                rest = np.sqrt(np.maximum(length - (x * x).sum(1), 0))
                raised = np.column_stack([x, rest])
                far = np.sqrt(np.maximum(2 * length - 2 * raised @ pivots.T, 0))
                yield batch.append_column("far", pa.FixedSizeListArray.from_arrays(pa.array(far.ravel()), len(pivots)).cast(pa.list_(pa.float64())))
    return add


def _best(k: int, length: float, pivots: np.ndarray):
    def search(key, queries: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        if queries.num_rows and rows.num_rows:
            ids = rows["id"].to_numpy()
            order = np.argsort(ids, kind="stable")  # ties go to the smaller id
            ids, x, table = ids[order], _matrix(rows["vector"])[order], _matrix(rows["far"])[order].T.copy()
            q = _matrix(queries["vector"])
            lengths = (q * q).sum(1)  # a query's own added component is 0
            far = np.sqrt(np.maximum(lengths[:, None] + length - 2 * q @ pivots[:, :-1].T, 0))
            for i, own in enumerate(queries["id"].to_numpy()):
                bound = np.zeros(len(ids))
                for pivot, d in zip(table, far[i]):
                    np.maximum(bound, np.abs(pivot - d), out=bound)
                most = (lengths[i] + length - bound * bound) / 2 + 1e-6 * (1 + length)  # |q - x|^2 = |q|^2 + length - 2 q.x
                near = np.argsort(-most, kind="stable")
                seen, scores = np.zeros(0, np.int64), np.zeros(0)
                for at in range(0, len(near), STEP):
                    if len(scores) == k and most[near[at]] < scores[-1]:
                        break
                    some = near[at:at + STEP]
                    some = some[ids[some] != own]
                    seen, scores = np.append(seen, ids[some]), np.append(scores, x[some] @ q[i])
                    top = np.lexsort((seen, -scores))[:k]
                    seen, scores = seen[top], scores[top]
                out.append((np.full(len(seen), own), seen, scores.astype(np.int64)))
        cols = [np.concatenate([*(o[j] for o in out), np.zeros(0, np.int64)]).astype(np.int64) for j in range(3)]
        return pa.table(dict(zip(("query_id", "id", "score"), cols)))
    return search


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector: str = "embedding",
          scale: int = 256, n_pivots: int = 24) -> DataFrame:
    """(query_id, rank, id, score): each query's ``k`` highest integer inner products.

    A query is not its own candidate; ties go to the smaller id.  Rows with a
    NULL id, or a vector that is NULL, holds NULL or non-finite components, or
    has another length than most, take no part; of rows with equal ids and
    vectors one does.  Queries and candidates meet in blocks of bounded size.
    Scores are exact up to 2^53, and must stay below 2^63."""
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), quantise(F.col(vector), scale).alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("query")).where("id is not null and vector is not null")
    rows = stored(rows.distinct())
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if size is None or not size[0]:
        return rows.selectExpr("id as query_id", "1 as rank", "id", "0L as score").where("false")
    rows = rows.where(F.size("vector") == size[0])
    norm = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    length, total, asked = rows.agg(F.max(norm), F.count("*"), F.count_if("query")).first()
    sample = np.array([r[0] for r in rows.orderBy(F.xxhash64("id"), "id").limit(16 * n_pivots).select("vector").collect()], float)
    pivots = _spread(np.column_stack([sample, np.sqrt(np.maximum(length - (sample ** 2).sum(1), 0))]), n_pivots)
    table = stored(rows.mapInArrow(_distance_tables(pivots, float(length)), "id long, vector array<bigint>, query boolean, far array<double>"))
    wide, high = -(-asked // QUERIES), -(-total // CANDIDATES)
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(max(1, n))).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(max(1, n) - 1)))
    q = table.where("query").select(block(wide).alias("q"), every(high).alias("c"), "id", "vector")
    c = table.select(every(wide).alias("q"), block(high).alias("c"), "id", "vector", "far")
    found = q.groupBy("q", "c").cogroup(c.groupBy("q", "c")).applyInArrow(_best(k, float(length), pivots), "query_id long, id long, score long")
    ranked = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("low"), "id"))), 1, k)
    return found.groupBy("query_id").agg(ranked.alias("best")).select("query_id", F.posexplode("best").alias("rank", "hit")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), F.col("hit.id").alias("id"), (-F.col("hit.low")).alias("score"))


def _spread(points: np.ndarray, n: int) -> np.ndarray:
    """``n`` points far from each other: each is the farthest from those before."""
    chosen = [0]
    gap = ((points - points[0]) ** 2).sum(1)
    while len(chosen) < min(n, len(points)):
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, ((points - points[chosen[-1]]) ** 2).sum(1))
    return points[chosen]
