"""Numbering the rows of a whole table in order, without one task that sees them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examrank.session import stored


def in_order(rows: DataFrame, *keys: str | Column, to: str = "at") -> DataFrame:
    """``rows``, stored, with their number (from 0) in the order of ``keys`` in column ``to``.

    Rows are dealt to tasks by ranges of the keys and numbered there; the sizes
    of the ranges before are added.  Rows with equal keys stand in any order."""
    rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    rows = stored(rows.withColumn(to, F.monotonically_increasing_id()))  # range number * 2^33 + row
    part = F.shiftright(to, 33)
    sizes = rows.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))  # a row per range
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    numbered = rows.join(F.broadcast(starts), part == F.col("_part"))
    return numbered.withColumn(to, F.col("_start") + F.col(to).bitwiseAND((1 << 33) - 1)).drop("_part", "_start")
