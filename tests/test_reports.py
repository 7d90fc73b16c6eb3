"""Reports: rows worked out by hand, and laws that hold on the dirty tables."""

import math

import pandas as pd
import pytest

from examrank import jobs, schemas
from examrank.plans import reports
from tests import brute
from tests.compare import rows, same_rows
from tests.conftest import data_dir


def test_counters_are_held_against_the_answers(spark):
    # Made-up sheets: the second answer to item 1 counts, case does not, and subject 69 holds points.
    twice = '[{"no_soal":1,"status":"salah"},{"no_soal":1,"status":"Benar"},{"no_soal":2,"status":"kosong"}]'
    rows = [(1, 1, 5, 7, twice, "", 1, 0, 1), (2, 2, 5, 7, twice, "", 1, 1, 0), (3, 3, 5, 69, twice, "", 1, 0, 90),
            (4, 4, 5, 7, "[", "", None, 0, None), (5, 5, 5, 7, None, "", 0, 2, 0)]
    sheets = spark.createDataFrame(rows, "id long, user_id long, exam_id long, subject_id long, answers_json string, track string, "
                                         "n_blank int, n_wrong int, n_correct int").select(*schemas.TABLES["sheets"].fieldNames())
    got = {r.sheet_id: (r.found_correct, r.found_wrong, r.found_blank) for r in reports.reconcile_sheet_counters(sheets).collect()}
    assert got == {2: (1, 0, 1), 5: (0, 0, 0)}


def test_points_of_subjects_add_up_to_the_total(spark):
    out = jobs.score_reports(spark, data_dir("odd")).toPandas()
    assert len(out)
    for _, rows in out.groupby(["exam_id", "user_id"]):
        total, points = rows.total.iloc[0], rows.points.sum()
        assert math.isclose(total, points, rel_tol=1e-9, abs_tol=1e-9) or total == min(1000, max(0, points))


def test_marking_again_spares_schemes_that_ignore_the_status(spark):
    out = jobs.remark_impact(spark, data_dir("odd")).toPandas().merge(jobs.resolve_scheme(spark, data_dir("odd")).toPandas(), on="exam_id")
    same = out[out.scheme.isin(["civil_service", "clamped", "negative_marking"])]
    assert len(same) and (same.total == same.new_total).all() and (same["rank"] == same.new_rank).all()
    assert len(out) == jobs.exam_rankings(spark, data_dir("odd")).count()


def test_schools_are_means_of_their_candidates(spark):
    d = data_dir("odd")
    got = jobs.institution_reports(spark, d).toPandas()
    points = jobs.score_reports(spark, d).toPandas().merge(jobs.exam_rankings(spark, d).toPandas()[["exam_id", "user_id", "institution"]])
    points["institution"] = points.institution.str.upper()
    want = points[points.institution.fillna("") != ""].groupby(["exam_id", "institution", "subject_id"]).agg(
        subject_name=("subject_name", "first"), n_candidates=("points", "size"), mean_points=("points", "mean"), subject_average=("subject_average", "first")).reset_index()
    assert len(got) and same_rows(rows(got, got.columns), rows(want, got.columns)) is None


def test_progress_follows_first_submissions(spark):
    d = data_dir("odd")
    got = jobs.candidate_progress(spark, d).toPandas()
    ranked = jobs.exam_rankings(spark, d).toPandas()[["user_id", "exam_id", "total"]]
    started = pd.read_parquet(f"{d}/sheets.parquet").groupby(["user_id", "exam_id"]).id.min().to_dict()
    want = []
    for user, own in ranked.groupby("user_id"):
        before = None
        exams = sorted(own.itertuples(), key=lambda r: (started.get((user, r.exam_id), math.inf), r.exam_id))
        for number, r in enumerate(exams, 1):
            totals = ranked[ranked.exam_id == r.exam_id].total.fillna(-math.inf)
            total = -math.inf if math.isnan(r.total) else r.total
            percentile = 100 * ((totals < total).sum() + (totals == total).sum() / 2) / len(totals)
            want.append((user, r.exam_id, number, None if math.isnan(r.total) else r.total, len(totals), percentile, before))
            before = percentile
    assert same_rows(rows(got, got.columns), want) is None
    assert all(math.isclose(p, 50) for p in got.groupby("exam_id").percentile.mean())


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_resubmissions_against_a_plain_reading(spark, folder):
    got = jobs.resubmission_changes(spark, data_dir(folder)).toPandas()
    last, want = {}, []
    for s in pd.read_parquet(f"{data_dir(folder)}/sheets.parquet").sort_values("id").itertuples():
        marks = {r[5]: ((r[6] or "").replace('"', "").lower() == "benar", (r[7] or "").replace('"', "").upper())
                 for r in brute.explode(s.id, s.user_id, s.exam_id, s.subject_id, s.answers_json if isinstance(s.answers_json, str) else None)}
        key = (s.user_id, s.exam_id, s.subject_id)
        if marks and key in last:
            before, old = last[key]
            both = [(marks.get(i, (False, "")), old.get(i, (False, ""))) for i in marks.keys() | old.keys()]
            want.append((s.id, before, *key, sum(n[0] and not o[0] for n, o in both), sum(o[0] and not n[0] for n, o in both),
                         sum(n[1] != o[1] for n, o in both)))
        if marks:
            last[key] = (s.id, marks)
    assert len(want) and same_rows(rows(got, got.columns), want) is None
