"""Ranks computed in buckets equal one window over the whole exam."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from examrank.operators.ranking import greater_counts, ordered_number

SCHEMA = T.StructType([T.StructField("exam_id", T.LongType()), T.StructField("user_id", T.LongType()),
                       T.StructField("total", T.DoubleType())])


def _rows(seed):
    rnd = random.Random(seed)
    out = []
    # exam 1: one heavily tied total (a third of the rows), NULLs and negatives
    for u in range(3000):
        pick = rnd.random()
        total = 0.0 if pick < 0.35 else (None if pick < 0.40 else round(rnd.uniform(-50, 500), 1))
        out.append((1, u, total))
    # exam 2: few rows, repeated users and totals
    for u in range(40):
        out.append((2, u % 13, float(rnd.choice([1, 2, 2, 3]))))
    out.append((3, 7, None))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_bucketed_numbers_equal_one_window(spark, seed):
    df = spark.createDataFrame(_rows(seed), SCHEMA)
    w = Window.partitionBy("exam_id").orderBy(F.col("total").desc_nulls_last(), "user_id")
    want = {(r.exam_id, r.rank): (r.total, r.user_id) for r in df.withColumn("rank", F.row_number().over(w)).collect()}
    got_rows = ordered_number(df, "rank", buckets=8).collect()
    got = {(r.exam_id, r.rank): (r.total, r.user_id) for r in got_rows}
    assert len(got_rows) == len(want) and got == want


def test_greater_counts(spark):
    data = _rows(3)
    df = spark.createDataFrame(data, SCHEMA)
    got = {(r.exam_id, r.total): (r.n_greater, r.n_equal) for r in greater_counts(df).collect()}
    for (e, t), counts in got.items():
        others = [t2 for e2, _, t2 in data if e2 == e]
        assert counts == (sum(t2 is not None and (t is None or t2 > t) for t2 in others), others.count(t))
    assert len(got) == len({(e, t) for e, _, t in data})
