"""Physical plans: no Python, no cartesian products, no unpartitioned
windows, filters and column pruning reach the scans; results do not depend
on row order or partitioning."""

import re

import pytest
from pyspark.sql import functions as F

from examrank import jobs, schemas
from examrank.operators import scoring as SC
from examrank.operators.ranking import one_profile
from examrank.operators.versions import latest_answers, latest_by_candidate, latest_by_id, latest_sheets
from examrank.plans.publish import replace_answers
from examrank.sources.tables import TableFolder, scan_exam
from tests.compare import rows, same_rows
from tests.conftest import data_dir

PURE_QUERIES = ["latest_sheets", "explode_answers", "explode_answers_single", "validate_sheets",
                "audit_sheets", "score_exams", "item_weights", "exam_rankings", "leaderboard",
                "civil_service_leaders", "rank_users", "score_users_single", "restrict_to_track"]


def _plan(df) -> str:
    df.count()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PURE_QUERIES)
def test_plan_is_jvm_only_and_partitioned(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            specs = re.findall(r"\], \[([^\]]*)\]", line)
            assert specs and specs[0].strip(), line


@pytest.mark.parametrize("name", ["score_weighted", "score_subject_mean", "score_flat", "score_negative_marking"])
def test_answers_are_shuffled_once_to_score_them(spark, name):
    scores = getattr(jobs, name)(spark, data_dir("sf0.01"))
    scores.collect()
    plan = scores._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    by_candidate = [line for line in plan.splitlines() if re.search(r"Exchange hashpartitioning\([^)]*user_id", line)]
    assert len(by_candidate) == 1, by_candidate


def test_answers_are_sorted_once_to_score_them(spark):
    """Later steps per candidate use the order in which the latest answers were found."""
    scores = jobs.score_weighted(spark, data_dir("sf0.01"))
    scores.collect()
    plan = scores._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    sorts = [line for line in plan.splitlines() if re.search(r"\bSort \[", line)]
    assert len(sorts) == 1, sorts


def test_answers_meet_new_weights_without_a_shuffle(spark):
    rankings = jobs.exam_rankings(spark, data_dir("sf0.01"))
    plan = rankings._jdf.queryExecution().analyzed().toString() + rankings._jdf.queryExecution().executedPlan().toString()
    assert "correct" not in plan and "attempts" not in plan


def test_exam_filter_and_pruning_reach_the_scan(spark):
    sheets = TableFolder(spark, data_dir("sf0.001"))["sheets"]
    plan = _plan(scan_exam(sheets, [500]).select("id"))
    scan = [l for l in plan.splitlines() if "FileScan" in l][0]
    assert "exam_id" in scan and "In(exam_id" in scan.replace(" ", "") or "EqualTo(exam_id,500)" in scan
    assert "answers_json" not in scan


def test_counter_scores_never_read_the_payload(spark):
    t = TableFolder(spark, data_dir("sf0.001"))
    plan = _plan(SC.score_civil_service(t["exams"], t["sheets"]))
    assert all("answers_json" not in l for l in plan.splitlines() if "FileScan" in l)


@pytest.mark.parametrize("partitions", [1, 7])
def test_results_ignore_row_order_and_partitioning(spark, partitions):
    t = TableFolder(spark, data_dir("odd"))
    base = SC.score_exams(t["exams"], t["sheets"], t["answer_rows"], t["questions"], t["subjects"]).toPandas()

    def shuffled(df):
        return df.repartition(partitions, F.rand(seed=partitions)).sortWithinPartitions(F.rand(seed=3))

    other = SC.score_exams(t["exams"], shuffled(t["sheets"]), shuffled(t["answer_rows"]),
                           shuffled(t["questions"]), t["subjects"]).toPandas()
    assert same_rows(rows(other, other.columns), rows(base, base.columns)) is None
    a = latest_sheets(shuffled(t["sheets"])).toPandas()
    b = latest_sheets(t["sheets"]).toPandas()
    assert same_rows(rows(a, a.columns), rows(b, b.columns)) is None


def test_scan_exam_lists(spark):
    sheets = TableFolder(spark, data_dir("odd"))["sheets"]
    assert scan_exam(sheets, []).count() == 0
    assert scan_exam(sheets, [None]).count() == 0
    some_user = sheets.where("exam_id = 500").select("user_id").first()[0]
    got = scan_exam(sheets, [500], [some_user, None]).toPandas()
    assert len(got) > 0 and set(got.exam_id) == {500} and set(got.user_id) == {some_user}
    assert scan_exam(sheets, [500], []).count() == 0
    assert scan_exam(sheets, [500]).count() == sheets.where("exam_id = 500").count()


SHEETS = [(i, 10 + i % 3, 1 + i % 2, 5, "[]", None, 0, 0, i) for i in range(1, 20)]  # made up for the tests below


def test_payloads_are_not_sorted_where_they_are_read(spark):
    """A split of a Parquet file can hold many times its size in payloads."""
    latest = latest_sheets(spark.createDataFrame(SHEETS, schemas.SHEETS))
    above, below = latest._jdf.queryExecution().sparkPlan().toString().rsplit("hashpartitioning", 1) if "hashpartitioning" in \
        latest._jdf.queryExecution().sparkPlan().toString() else ("", latest._jdf.queryExecution().executedPlan().toString())
    assert "Window" in above and "Window" not in below


def test_payloads_stream_past_the_newest_ids(spark):
    """Payloads are in no sort, so a task needs no memory for them."""
    plan = _plan(jobs.latest_sheets(spark, data_dir("sf0.01"))).split("== Initial Plan ==")[0]
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert len(scans) == 2 and sum("answers_json" in line for line in scans) <= 1
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_latest_rows_are_written_from_their_one_shuffle(spark):
    store = jobs.open_store(spark, None)
    sheets = spark.createDataFrame(SHEETS, schemas.SHEETS)
    latest = latest_by_id(store.gathered(sheets), ["exam_id", "user_bucket", "user_id", "subject_id"])
    assert latest._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    written = store.stage("review_sheets", latest, exam_ids=[1, 2])
    assert sorted(written.rows().collect()) == sorted(latest_sheets(sheets).collect())


@pytest.mark.parametrize("latest", [latest_answers, latest_by_candidate])
def test_answers_are_sorted_in_all_partitions(spark, latest):
    """Merged partitions would make a task sort many times the rows it has to."""
    plan = latest(TableFolder(spark, data_dir("sf0.001"))["answer_rows"])._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan and "REPARTITION_BY_COL" not in plan


def test_sheets_are_gathered_in_all_partitions(spark):
    """Gathered sheets are sorted with their payloads."""
    gathered = jobs.open_store(spark, None).gathered(spark.createDataFrame(SHEETS, schemas.SHEETS))
    assert "REPARTITION_BY_NUM" in gathered._jdf.queryExecution().executedPlan().toString()


def _planned(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_new_answers_are_written_from_all_partitions(spark, monkeypatch):
    store, written = jobs.open_store(spark, None), []
    monkeypatch.setattr(store, "replace_exams", lambda name, rows, exam_ids: written.append(rows))
    replace_answers(store, spark.createDataFrame([(1, 0, 10, 1, 5, 1, "benar", "A", "")], schemas.FLAT_ANSWERS), [1])
    assert "REPARTITION_BY_NUM" in _planned(written[0])


def test_profiles_are_shuffled_before_they_are_sorted(spark):
    plan = _planned(one_profile(TableFolder(spark, data_dir("sf0.001"))["profiles"]))
    assert "Sort [" not in plan.split("REPARTITION_BY_NUM")[1]


def test_latest_answers_are_summed_per_track_before_they_are_sorted(spark):
    t = TableFolder(spark, data_dir("sf0.001"))
    exams = SC.exams_with_scheme(t["exams"], "weighted")
    plan = _planned(SC._score_answer_level(exams, t["answer_rows"], t["questions"], latest=True))
    assert "Sort [exam_id" in plan.split("REPARTITION_BY_NUM")[0] and "Sort [exam_id" not in plan.split("REPARTITION_BY_NUM")[1].split("BroadcastExchange")[0]
