"""Atomic publication: readers see all of an exam's new tables or all old ones.

A store changes by versions.  `ingest_and_process` makes one version of all its
writes, and a reader stays with the version it opened, however many follow.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examrank.plans.batch import ingest_and_process
from examrank.sources.store import ExamStore

PUBLISHED_TABLES = ("answer_rows", "questions", "standings", "review_answers", "review_sheets")


def open_reader(store: ExamStore) -> ExamStore:
    """The store as it is now; later publications don't show in it."""
    return store.at(store.version())


def publish_exam_atomically(store: ExamStore, exams: DataFrame) -> DataFrame:
    """Ingest and process the exams, and publish the result as one version.

    Returns the row count of each exam and table as a new reader sees them, with
    the version; a table without rows of an exam has none here."""
    ingest_and_process(store, exams)
    reader = open_reader(store)
    counts = [reader[name].join(exams.select("exam_id"), "exam_id", "left_semi").groupBy("exam_id").agg(F.count("*").alias("rows"))
              .select("exam_id", F.lit(str(reader.version())).alias("version"), F.lit(name).alias("table_name"), "rows") for name in PUBLISHED_TABLES]
    return reduce(DataFrame.unionByName, counts)
