"""Profiles, ranks and leaderboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examrank.session import checkpoint_dir, spread, stored

PAIR = ("exam_id", "user_id")
RANKING_YEAR = 2026
STANDINGS_COLUMNS = ("user_id", "username", "track", "total", "institution",
                     "province_id", "rank", "exam_id", "year")
LEADERBOARD_COLUMNS = ("exam_id", "position", "user_id", "username", "track", "total",
                       "institution", "province_id", "rank", "province_name", "image")


def one_profile(profiles: DataFrame) -> DataFrame:
    """One profile per user: the least by institution, then province, in
    binary order with NULLs last, so several profiles never multiply rows.

    The least text can't be found by hashing, so Spark sorts the profiles.  They are
    shuffled first, as a split of a Parquet file can hold many times its size."""
    key = F.struct(
        F.col("institution").isNull().alias("no_institution"), F.col("institution"),
        F.col("province_id").isNull().alias("no_province"), F.col("province_id"),
    )
    return spread(profiles, "user_id").groupBy("user_id").agg(F.min(key).alias("p")).select(
        "user_id", F.col("p.institution").alias("institution"),
        F.col("p.province_id").alias("province_id"))


def attach_profile(scores: DataFrame, users: DataFrame, profiles: DataFrame) -> DataFrame:
    """Scores with name, institution and province; unknown users drop."""
    out = (scores.join(users.select("user_id", "username"), "user_id")
           .join(one_profile(profiles), "user_id", "left"))
    return out.select("exam_id", "user_id", "username", "track", "total", "institution", "province_id")


def attach_profile_single(scores: DataFrame, users: DataFrame, profiles: DataFrame) -> DataFrame:
    """Single-candidate rules: NULL name becomes '', institution '' and
    province 0 become NULL."""
    out = (scores.join(users.select("user_id", "username"), "user_id")
           .join(one_profile(profiles), "user_id", "left"))
    return out.select(
        "request_id", "exam_id", "user_id",
        F.coalesce("username", F.lit("")).alias("username"),
        "track", "total",
        F.nullif(F.col("institution"), F.lit("")).alias("institution"),
        F.nullif(F.col("province_id"), F.lit(0).cast("bigint")).alias("province_id"),
    )


# Score buckets per exam when numbering rows: a large exam is ranked in up to
# this many window partitions (plus more for heavily tied totals).
RANK_BUCKETS = 64
QUANTILE_ACCURACY = 10000


def ordered_number(rows: DataFrame, out: str = "rank", part: str = "exam_id", value: str = "total",
                   tie: str = "user_id", buckets: int = RANK_BUCKETS, materialize: bool = True) -> DataFrame:
    """``row_number()`` over ``part`` ordered by ``value`` descending (NULLs
    last), then ``tie`` ascending, without ranking a whole ``part`` in one task.

    Each part is cut into buckets of value at approximate quantiles, so equal
    values always share a bucket.  A value that fills more than one quantile
    step (a heavy tie), and NULL, are cut again at quantiles of ``tie``.  Rows are
    numbered inside each (part, bucket, sub-bucket) and shifted by the rows
    of the buckets before it, counted in a table of a few rows per part.
    The numbers equal one window over the whole part.

    The rows are read four times, so unless ``materialize`` is off (for a
    plain table scan) they are first checkpointed: one narrow row per
    candidate, written once instead of recomputed.  The cut points are always
    stored: approximate quantiles can differ between two runs of a plan, and
    all steps must cut alike."""
    if materialize:
        checkpoint_dir(rows.sparkSession)
        rows = rows.checkpoint()
    probs = [i / buckets for i in range(1, buckets)]
    v, t = F.col(value), F.col(tie)
    bounds = rows.where(v.isNotNull()).groupBy(part).agg(
        F.percentile_approx(value, probs, QUANTILE_ACCURACY).alias("_q"))
    bounds = bounds.select(
        part, F.array_distinct("_q").alias("_b"),
        F.array_distinct(F.filter("_q", lambda x: F.size(F.filter("_q", lambda y: y == x)) > 1)).alias("_heavy"))
    r = rows.join(stored(bounds), part, "left").withColumn(
        "_vb", F.when(v.isNull(), F.lit(buckets + 1)).otherwise(F.size(F.filter("_b", lambda b: b > v))))
    r = r.withColumn("_h", v.isNull() | F.coalesce(F.array_contains("_heavy", v), F.lit(False))).drop("_b", "_heavy")

    heavy = stored(r.where("_h").groupBy(F.col(part).alias("_part"), v.alias("_value"))
                   .agg(F.percentile_approx(tie, probs, QUANTILE_ACCURACY).alias("_ub")))
    r = r.join(heavy, (r[part] == heavy["_part"]) & r[value].eqNullSafe(heavy["_value"]), "left").withColumn(
        "_sub", F.when(F.col("_h"), F.size(F.filter(F.array_distinct("_ub"), lambda u: u < t))).otherwise(-1)
    ).drop("_ub", "_h", "_part", "_value")

    counts = r.groupBy(part, "_vb", "_sub").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(part).orderBy("_vb", "_sub").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(part, "_vb", "_sub", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy(part, "_vb", "_sub").orderBy(v.desc_nulls_last(), t)
    return (r.join(offsets, [part, "_vb", "_sub"])
            .withColumn(out, (F.col("_off") + F.row_number().over(inside)).cast("int"))
            .drop("_vb", "_sub", "_off"))


def rank_exam(rows: DataFrame, year: int = RANKING_YEAR) -> DataFrame:
    """Number each exam's rows 1..n by total (highest first, NULLs last),
    ties broken by user id, across all tracks; stamp the year."""
    return ordered_number(rows, "rank").withColumn("year", F.lit(year))


def rank_users(pairs: DataFrame, standings: DataFrame) -> DataFrame:
    """Competition rank of ``pairs`` (exam_id, user_id) against the standings
    of their exams: 1 + rows with a strictly greater total."""
    pairs = pairs.select(*PAIR).where(F.col("exam_id").isNotNull() & F.col("user_id").isNotNull()).distinct()
    own = standings.join(pairs, list(PAIR), "left_semi").groupBy(*PAIR).agg(F.max("total").alias("total"))
    exams = pairs.select("exam_id").distinct()
    return own.join(greater_counts(standings.join(exams, "exam_id", "left_semi")),
                    ["exam_id", "total"], "left").select(
        *PAIR, "total",
        F.when(F.col("total").isNull(), F.lit(1))
        .otherwise(1 + F.coalesce("n_greater", F.lit(0))).cast("int").alias("rank"),
    )


def greater_counts(standings: DataFrame) -> DataFrame:
    """Per (exam, total): the number of rows with a greater total, and with this one.
    A NULL total is less than every number.

    Nothing is numbered row by row: rows are counted per total, and totals are
    summed per whole point, so each window orders either an exam's points or the
    totals within one point."""
    totals = standings.groupBy("exam_id", "total").agg(F.count("*").alias("n_equal")).withColumn("_point", F.floor("total"))
    higher = Window.partitionBy("exam_id").orderBy(F.col("_point").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    points = totals.groupBy("exam_id", "_point").agg(F.sum("n_equal").alias("_n")).select(
        F.col("exam_id").alias("_exam"), F.col("_point").alias("_at"), F.coalesce(F.sum("_n").over(higher), F.lit(0)).alias("_above"))
    inside = Window.partitionBy("exam_id", "_point").orderBy(F.col("total").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return totals.join(points, (F.col("exam_id") == F.col("_exam")) & F.col("_point").eqNullSafe(F.col("_at"))).select(
        "exam_id", "total", (F.col("_above") + F.coalesce(F.sum("n_equal").over(inside), F.lit(0))).alias("n_greater"), "n_equal")


def leaderboard_rows(rows: DataFrame, users: DataFrame, provinces: DataFrame,
                     position=None, materialize: bool = False) -> DataFrame:
    """Leaderboard rules over ranking rows: current name and avatar (unknown
    users drop), total 0 when NULL, institution '-' when NULL, province 0 when
    NULL, and the province name looked up by the stored province id.

    Positions are numbered on the ranking rows of known users before the
    names and provinces are joined, so the numbering reads only those rows."""
    known = rows.drop("username").join(users.select("user_id"), "user_id", "left_semi")
    if position is None:
        known = ordered_number(known, "_position", materialize=materialize)
        position = F.col("_position")
    out = known.join(users.select("user_id", "username", "image"), "user_id").join(provinces, "province_id", "left")
    return out.select(
        "exam_id", position.alias("position"), "user_id", "username", "track",
        F.coalesce("total", F.lit(0.0)).alias("total"),
        F.coalesce("institution", F.lit("-")).alias("institution"),
        F.coalesce("province_id", F.lit(0).cast("bigint")).alias("province_id"),
        "rank", "province_name", "image",
    )


def leaderboard(standings: DataFrame, users: DataFrame, provinces: DataFrame,
                exam_ids=None) -> DataFrame:
    """Published ranking list per exam from stored standings."""
    if exam_ids is not None:
        standings = standings.where(F.col("exam_id").isin([int(e) for e in exam_ids]))
    return leaderboard_rows(standings, users, provinces)


# DuckDB statements of the same results, over tables registered by name.
PROFILE_SQL = """
SELECT user_id, arg_min(institution, {'a': institution IS NULL, 'b': institution,
                                      'c': province_id IS NULL, 'd': province_id}) AS institution,
       arg_min(province_id, {'a': institution IS NULL, 'b': institution,
                             'c': province_id IS NULL, 'd': province_id}) AS province_id
FROM profiles GROUP BY user_id
"""

RANK_USERS_SQL = """
WITH p AS (SELECT DISTINCT exam_id, user_id FROM refresh_requests
           WHERE exam_id IS NOT NULL AND user_id IS NOT NULL),
o AS (SELECT s.exam_id, s.user_id, max(s.total) AS total FROM standings s
      JOIN p USING (exam_id, user_id) GROUP BY ALL)
SELECT o.exam_id, o.user_id, o.total,
  CAST(CASE WHEN o.total IS NULL THEN 1
       ELSE 1 + (SELECT count(*) FROM standings s2 WHERE s2.exam_id = o.exam_id AND s2.total > o.total)
       END AS INTEGER) AS rank
FROM o
"""

LEADERBOARD_SQL = """
SELECT s.exam_id,
  CAST(row_number() OVER (PARTITION BY s.exam_id ORDER BY s.total DESC NULLS LAST, s.user_id) AS INTEGER) AS position,
  s.user_id, u.username, s.track, coalesce(s.total, 0.0) AS total, coalesce(s.institution, '-') AS institution,
  coalesce(s.province_id, 0) AS province_id, s.rank, pv.province_name, u.image
FROM standings s JOIN users u USING (user_id) LEFT JOIN provinces pv ON pv.province_id = s.province_id
"""
