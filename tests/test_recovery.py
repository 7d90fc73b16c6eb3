"""Writes that stop half-way, and reads that must not mix versions."""

import re
import uuid

import pytest
from pyspark.sql import functions as F

from examrank.functions import payload
from examrank.operators.ranking import ordered_number
from examrank.session import checkpoint_dir
from examrank.sources.store import ExamStore


class Stop(Exception):
    pass


def rows(spark, version, exams):
    return spark.range(0, 60).selectExpr(
        "id", "id as user_id", "id % 3 as exam_id", "1L as subject_id", "cast(null as int) as item_no",
        f"'{version}' as status", "'A' as answer", "'' as track").where(F.col("exam_id").isin(exams))


def seen(store):
    """Per exam and version of the rows, how many answer and review rows the store has."""
    return [{(r.exam_id, r.status): r["count"] for r in store[name].groupBy("exam_id", "status").count().collect()}
            for name in ("answer_rows", "review_answers")]


OLD = {(e, "old"): 20 for e in range(3)}
NEW = {(0, "new"): 20, (2, "old"): 20}  # exam 1 ends empty


def fresh_store(spark):
    store = ExamStore(spark, f"{checkpoint_dir(spark)}/store-{uuid.uuid4().hex}", user_buckets=2)
    for name in ("answer_rows", "review_answers"):
        store.overwrite(name, rows(spark, "old", [0, 1, 2]))
    return store


def replace_two_tables(spark, store):
    with store.together():
        for name in ("answer_rows", "review_answers"):
            store.replace_exams(name, rows(spark, "new", [0, 2]), [0, 1])  # rows of exam 2 are ignored
            assert store[name].where("exam_id = 0 and status = 'new'").count() == 20  # the writer sees its own rows


def each_step(monkeypatch, act):
    """Calls ``act`` before and after every write of the store."""
    for step in ("_write_rows", "_write_text"):
        def watched(self, *args, real=getattr(ExamStore, step)):
            act()
            result = real(self, *args)
            act()
            return result
        monkeypatch.setattr(ExamStore, step, watched)


def test_a_store_can_be_opened_and_read_during_a_write(spark, monkeypatch):
    store = fresh_store(spark)
    first, found = store.at(store.version()), []
    with monkeypatch.context() as patch:
        each_step(patch, lambda: found.append(seen(ExamStore(spark, store.root, user_buckets=2))))
        replace_two_tables(spark, store)
    assert found == [[OLD, OLD]] * 5 + [[NEW, NEW]]
    assert seen(store) == [NEW, NEW] and seen(first) == [OLD, OLD]


@pytest.mark.parametrize("stop_at", range(1, 7))
def test_a_stopped_write_changes_all_tables_or_none(spark, monkeypatch, stop_at):
    store, steps = fresh_store(spark), []

    def stop():
        steps.append(1)
        if len(steps) == stop_at:
            raise Stop
    with monkeypatch.context() as patch:
        each_step(patch, stop)
        with pytest.raises(Stop):
            replace_two_tables(spark, store)
    assert seen(store) == ([NEW, NEW] if stop_at == 6 else [OLD, OLD])
    replace_two_tables(spark, store)
    assert seen(store) == [NEW, NEW]


def test_a_second_writer_is_turned_away(spark):
    store = fresh_store(spark)
    other = ExamStore(spark, store.root, user_buckets=2)
    with pytest.raises(RuntimeError, match="another job"):
        with store.together():
            store.replace_exams("answer_rows", rows(spark, "lost", [0]), [0])
            other.replace_exams("answer_rows", rows(spark, "new", [0]), [0, 1])
    assert seen(store) == [NEW, OLD]


def test_many_layers_are_merged(spark, monkeypatch):
    monkeypatch.setattr("examrank.sources.store.MOST_LAYERS", 2)
    store = fresh_store(spark)
    for status, exam in (("a", 0), ("b", 1), ("c", 0), ("d", 2)):
        store.replace_exams("answer_rows", rows(spark, status, [exam]), [exam])
    assert seen(store)[0] == {(0, "c"): 20, (1, "b"): 20, (2, "d"): 20}
    assert len(store._tables()["answer_rows"]["layers"]) <= 2


@pytest.mark.parametrize("most", [24, 2])
def test_changes_of_candidates_write_only_their_rows(spark, monkeypatch, most):
    """Upserts, additions and replaced exams in any order, with and without merging."""
    monkeypatch.setattr("examrank.sources.store.MOST_LAYERS", most)
    store = fresh_store(spark)
    want = {(r.exam_id, r.user_id, r.status) for r in store["answer_rows"].collect()}

    def upsert(status, exam, users):
        keys = spark.createDataFrame([(exam, u) for u in users], "exam_id long, user_id long")
        new = rows(spark, status, [exam]).where(F.col("user_id").isin(users))
        staged = store.stage_changes("answer_rows", new, keys)
        assert spark.read.parquet(f"{store.root}/changes/answer_rows/layer={staged.layer}").count() == new.count()
        staged.commit()
        return {r for r in want if r[0] != exam or r[1] not in users} | {(exam, r.user_id, status) for r in new.collect()}

    want = upsert("a", 0, [3, 6, 10**6])
    want = upsert("b", 0, [3, 9])
    store.replace_exams("answer_rows", rows(spark, "c", [1]), [1])
    want = {r for r in want if r[0] != 1} | {(1, r.user_id, "c") for r in rows(spark, "c", [1]).collect()}
    want = upsert("d", 1, [4])
    store.append("answer_rows", rows(spark, "e", [0]).where("user_id = 3"))
    want |= {(0, 3, "e")}
    assert {(r.exam_id, r.user_id, r.status) for r in store["answer_rows"].collect()} == want
    store.replace_exams("answer_rows", rows(spark, "f", [0]), [0])
    want = {r for r in want if r[0] != 0} | {(0, r.user_id, "f") for r in rows(spark, "f", [0]).collect()}
    assert {(r.exam_id, r.user_id, r.status) for r in store["answer_rows"].collect()} == want


def test_reads_for_candidates_skip_other_folders(spark):
    """The executed plan filters exams and user buckets in every scan of the store."""
    store = fresh_store(spark)
    store.replace_exams("answer_rows", rows(spark, "new", [0]), [0])
    keys = spark.createDataFrame([(0, 3), (0, 9)], "exam_id long, user_id long")
    found = store.read_for_users("answer_rows", keys)
    assert {3, 9} <= {r.user_id for r in found.collect()}
    plan = found._jdf.queryExecution().executedPlan().toString()
    scans = [line.split("PartitionFilters: [")[1].split("], PushedFilters")[0] for line in plan.splitlines() if "FileScan" in line and "status" in line]
    assert scans and all(re.search(r"exam_id#\d+L? (= 0|IN )", s) and re.search(r"user_bucket#\d+ (= \d|IN )", s) for s in scans), scans


@pytest.mark.parametrize("total", ["cast(null as double)", "5D", "case when user_id % 3 = 0 then null else user_id % 50 end"])
def test_large_exams_are_numbered_like_one_window(spark, total):
    df = spark.range(0, 15000, 1, 7).selectExpr("1L as exam_id", "id * 7919 % 15000 as user_id").withColumn("total", F.expr(total))
    want = {r.user_id: i for i, r in enumerate(sorted(
        df.collect(), key=lambda r: (r.total is None, -(r.total or 0), r.user_id)), 1)}
    assert {r.user_id: r["rank"] for r in ordered_number(df).collect()} == want


def test_payload_limits_and_item_numbers(spark):
    """Made-up payloads beyond the parser's default limits, and near-numbers."""
    df = spark.createDataFrame([("[" + "1" * 1200 + "]",), ("[1] x",)], "p string")
    assert [r.s for r in df.select(payload.state(F.col("p")).alias("s")).collect()] == ["array", "invalid"]
    items = spark.createDataFrame([('["3\\n", 2.0000000000000000001, 2.0, "4", 3, 1e1, 1.5]',)], "p string")
    got = items.select(F.explode(payload.elements(F.col("p"))).alias("e")).select(payload.integral(F.col("e")).alias("n")).collect()
    assert [r.n for r in got] == [None, None, 2, 4, 3, 10, None]
