"""Table updates: answer rows, review copies and the question bank.

Each function computes the new rows with DataFrame operations and hands them
to :class:`~examrank.sources.store.ExamStore`, which replaces whole partitions.  New ids are derived from the data (sheet id and
array position, or the source row id) plus the table's current maximum, so
a retried task or a rerun produces the same ids.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examrank.operators.flatten import explode_answers_single, flatten_sheets
from examrank.operators.versions import SHEET_KEY, latest_answers, latest_by_id, latest_sheets
from examrank.session import stored
from examrank.sources.store import ExamStore, Staged, keys_of

ANSWER_COLUMNS = ("id", "user_id", "exam_id", "subject_id", "item_no", "status", "answer", "track")
PAIR = ("exam_id", "user_id")


def exam_id_list(exams: DataFrame) -> list[int]:
    """The (small) list of exam ids of an exams table."""
    return sorted({int(r[0]) for r in exams.select("exam_id").distinct().collect() if r[0] is not None})


ID_LIMIT = 2 ** 63 - 1


def number_flat_rows(flat: DataFrame, store: ExamStore, table: str) -> DataFrame:
    """Give flattened answers fresh ids of ``table``: ``first + (sheet - min
    sheet) * stride + position``, unique and increasing with sheet id then
    position.  The id range is reserved in the store before it is used.

    ``flat`` should be checkpointed, since it is read twice."""
    lo, hi_sheet, hi = flat.agg(F.min("sheet_id"), F.max("sheet_id"), F.max("position")).first()
    if lo is None:
        return flat.select(F.lit(None).cast("bigint").alias("id"), *ANSWER_COLUMNS[1:])
    stride = int(hi) + 1
    span = (int(hi_sheet) - int(lo)) * stride + stride
    first_id = store.reserve_ids(table, span)
    if first_id + span > ID_LIMIT:
        raise OverflowError(f"{table}: {span} new ids do not fit after {first_id}")
    new_id = (F.lit(first_id) + (F.col("sheet_id") - F.lit(int(lo))) * F.lit(stride)
              + F.col("position")).cast("bigint")
    return flat.select(new_id.alias("id"), *ANSWER_COLUMNS[1:])


def renumber(rows: DataFrame, store: ExamStore, table: str, source: DataFrame | None = None) -> DataFrame:
    """Copies of answer rows with fresh ids of ``table``: ``first + (id - min id)``.

    The ids' range may come from the ``source`` of the rows, if that is cheaper to read."""
    lo, hi = (rows if source is None else source).agg(F.min("id"), F.max("id")).first()
    if lo is None:
        return rows
    first_id = store.reserve_ids(table, int(hi) - int(lo) + 1)
    return rows.withColumn("id", (F.lit(first_id) + F.col("id") - F.lit(int(lo))).cast("bigint"))


# --- answer rows ---------------------------------------------------------------

def flattened_exam_answers(sheets: DataFrame, exam_ids: list[int]) -> DataFrame:
    """Cleaned answer rows of the latest valid sheets of ``exam_ids``."""
    sel = sheets.where(F.col("exam_id").isin(exam_ids) if exam_ids else F.lit(False))
    return flatten_sheets(latest_sheets(sel))


def replace_exam(store: ExamStore, exam_ids: Iterable[int]) -> None:
    """Swap each exam's stored answer rows for its freshly flattened latest
    valid sheets (no audit: an exam without usable answers ends with none)."""
    exam_ids = sorted({int(e) for e in exam_ids})
    flat = stored(flattened_exam_answers(store["sheets"], exam_ids))
    replace_answers(store, flat, exam_ids)


def replace_answers(store: ExamStore, flat: DataFrame, exam_ids: list[int]) -> None:
    """Swap the exams' answer rows for the flattened answers ``flat``, which should be stored.

    They are gathered in all partitions, as merged ones would make a task sort many times the rows it has to."""
    rows = number_flat_rows(flat, store, "answer_rows")
    store.replace_exams("answer_rows", store.gathered(rows), exam_ids)


def single_answer_rows(sheets: DataFrame, keys: DataFrame) -> DataFrame:
    """Single-candidate parsed answers of each key's latest sheets."""
    return explode_answers_single(latest_sheets(sheets.join(keys.select(*PAIR), list(PAIR), "left_semi")))


def stage_upsert(store: ExamStore, name: str, keys: DataFrame, new_rows: DataFrame) -> Staged:
    """Stage table ``name`` with every row of the (exam, user) ``keys``
    replaced by ``new_rows``; other pairs keep their rows, which are
    neither read nor written."""
    return store.stage_changes(name, new_rows, keys)


def replace_users(store: ExamStore, keys: DataFrame) -> None:
    """Upsert answer rows for (exam, user) keys from their parsed sheets."""
    keys = keys.select(*PAIR).where(F.col("exam_id").isNotNull() & F.col("user_id").isNotNull()).distinct()
    flat = single_answer_rows(store.read_for_users("sheets", keys), keys).checkpoint()
    rows = number_flat_rows(flat, store, "answer_rows")
    stage_upsert(store, "answer_rows", keys, rows).commit()


# --- review copies -------------------------------------------------------------

def review_answer_rows(answers: DataFrame, exam_ids: list[int], store: ExamStore,
                       latest: bool = False) -> DataFrame:
    """Latest answer per item of each exam, with fresh review ids
    (``latest=True`` when ``answers`` are already the latest versions)."""
    sel = answers.where(F.col("exam_id").isin(exam_ids) if exam_ids else F.lit(False))
    return renumber(sel if latest else latest_answers(sel), store, "review_answers")


def publish_review_answers(store: ExamStore, exam_ids: Iterable[int]) -> None:
    exam_ids = sorted({int(e) for e in exam_ids})
    rows = review_answer_rows(store["answer_rows"], exam_ids, store)
    store.replace_exams("review_answers", rows, exam_ids)


def stage_review_sheets(store: ExamStore, exam_ids: list[int]) -> Staged:
    """Stage the latest sheets of the exams, every column as stored, as their review sheets.

    The payloads are shuffled and sorted once, for finding the latest and for writing."""
    sheets = store["sheets"].where(F.col("exam_id").isin(exam_ids) if exam_ids else F.lit(False))
    latest = latest_by_id(store.gathered(sheets), dict.fromkeys([*keys_of("sheets"), *SHEET_KEY]))
    return store.stage("review_sheets", latest, exam_ids)


def publish_review_sheets(store: ExamStore, exam_ids: Iterable[int]) -> None:
    stage_review_sheets(store, sorted({int(e) for e in exam_ids})).commit()


def append_review_answers(store: ExamStore, exam_ids: Iterable[int]) -> None:
    """Copy every stored answer version of the exams into the review table,
    deleting nothing; a second call adds the copies again."""
    exam_ids = sorted({int(e) for e in exam_ids})
    sel = store["answer_rows"].where(F.col("exam_id").isin(exam_ids) if exam_ids else F.lit(False))
    store.append("review_answers", renumber(sel, store, "review_answers"))


def delete_review_answers(store: ExamStore, exam_ids: Iterable[int]) -> None:
    """Remove the exams' review answers; review sheets stay."""
    exam_ids = sorted({int(e) for e in exam_ids})
    empty = store["review_answers"].where(F.lit(False))
    store.replace_exams("review_answers", empty, exam_ids)


# --- sheets ---------------------------------------------------------------------

def new_arrivals(sheets: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Arriving sheets whose id is not stored yet, one row per id.

    Equal ids carry equal rows, so any copy serves; the least row is kept to
    stay deterministic."""
    first = arrivals.groupBy("id").agg(F.min(F.struct(*[c for c in arrivals.columns if c != "id"])).alias("r"))
    dedup = first.select("id", "r.*")
    return dedup.join(sheets.select("id"), "id", "left_anti")


def merge_sheet_arrivals(store: ExamStore, arrivals: DataFrame) -> None:
    """Upsert arriving sheets by id: replays and repeats add nothing, late
    older versions are kept.  Merging again changes nothing."""
    store.append("sheets", new_arrivals(store["sheets"], arrivals))


# DuckDB statements of the same results, over tables registered by name.
MERGE_SHEET_ARRIVALS_SQL = """
SELECT * FROM sheets
UNION ALL
SELECT * FROM (SELECT DISTINCT ON (id) * FROM sheet_arrivals ORDER BY id)
WHERE id NOT IN (SELECT id FROM sheets)
"""

PUBLISH_REVIEW_SHEETS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, exam_id, subject_id ORDER BY id DESC) AS rn
  FROM sheets WHERE exam_id IN (SELECT exam_id FROM exams)) WHERE rn = 1
"""
