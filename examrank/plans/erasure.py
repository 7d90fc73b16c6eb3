"""Erasing candidates who asked for it from everything a store holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examrank import schemas
from examrank.sources.store import ExamStore

PERSONAL_TABLES = ("users", "profiles", "sheets", "sheet_arrivals", "answer_rows", "review_answers", "standings", "refresh_requests")


def erase_candidates(store: ExamStore, user_ids: DataFrame, successor: ExamStore) -> DataFrame:
    """Fill ``successor``, a new and empty store, with all of ``store`` but the rows of ``user_ids``.

    Versions of a store are never changed, so old ones would keep what is erased.
    The successor therefore starts without a history and without a source folder:
    none of its versions holds a row of these candidates.  Retire the old
    store and its source folder once readers have moved.

    ``user_ids`` has a column ``user_id``; NULL and repeated ids do no harm.  Rows
    without a candidate stay.  Returns the rows removed and kept of each table of
    :data:`PERSONAL_TABLES`; published review sheets and refresh results are cleared as well."""
    if successor.source is not None or successor.version():
        raise ValueError("the successor must be a new store without a source")
    gone = user_ids.select("user_id").where("user_id is not null").distinct().checkpoint()
    with successor.together():
        for name, schema in schemas.TABLES.items():
            rows = store[name]
            successor.overwrite(name, rows.join(gone, "user_id", "left_anti") if "user_id" in schema.fieldNames() else rows)
    report = []
    for name in PERSONAL_TABLES:
        kept = successor[name].count()
        report.append((name, store[name].count() - kept, kept))
    return store.spark.createDataFrame(report, "table_name string, n_removed long, n_kept long")
