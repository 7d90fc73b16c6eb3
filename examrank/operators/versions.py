"""Current versions: the highest id per key wins.

Ids grow with submission or write time and are unique, so the row with the
highest id of a key is its current version.  ``row_number() == 1`` over the
key lets Catalyst plan a ``WindowGroupLimit`` that keeps one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examrank.session import spread

SHEET_KEY = ("user_id", "exam_id", "subject_id")
# Answers sorted by this key are in order for every step per candidate and subject, too.
ANSWER_KEY = ("exam_id", "user_id", "subject_id", "item_no")


def latest_by_id(df: DataFrame, key, id_col: str = "id") -> DataFrame:
    w = Window.partitionBy(*key).orderBy(F.col(id_col).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def latest_sheets(sheets: DataFrame) -> DataFrame:
    """Newest submission per (user, exam, subject), all columns unchanged.
    Payload validity plays no part: a broken newest sheet hides older ones.

    Only ids and keys are sorted.  The sheets then stream past the newest ids, so that a
    task's memory doesn't grow with the payloads."""
    newest = latest_by_id(sheets.select("id", *SHEET_KEY).repartition(*SHEET_KEY), SHEET_KEY).select("id")
    return sheets.join(newest.hint("shuffle_hash"), "id", "left_semi").select(*sheets.columns)


def latest_answers(answers: DataFrame) -> DataFrame:
    """Newest stored answer per (user, exam, subject, item), unchanged.

    Like sheets, answers are shuffled before they are sorted."""
    return latest_by_id(spread(answers, *ANSWER_KEY), ANSWER_KEY)


def latest_by_candidate(answers: DataFrame) -> DataFrame:
    """:func:`latest_answers` with all answers of a candidate in an exam in one
    partition and in order, so that steps per candidate that follow need no other
    shuffle and no other sort."""
    return latest_by_id(spread(answers, "exam_id", "user_id"), ANSWER_KEY)


def is_latest_flag(sheets: DataFrame) -> DataFrame:
    """Every sheet row with ``is_latest`` set for the newest of its key."""
    w = Window.partitionBy(*SHEET_KEY)
    return sheets.withColumn("is_latest", F.col("id") == F.max("id").over(w))


# DuckDB statements of the same results, over tables registered by name.
LATEST_SHEETS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, exam_id, subject_id ORDER BY id DESC) AS rn
  FROM sheets) WHERE rn = 1
"""

LATEST_ANSWERS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, exam_id, subject_id, item_no ORDER BY id DESC) AS rn
  FROM answer_rows) WHERE rn = 1
"""

LATEST_REVIEW_ANSWERS_SQL = LATEST_ANSWERS_SQL.replace("FROM answer_rows", "FROM review_answers")
