"""Each query against its DuckDB statement, on the dirty and the sf0.01 tables."""

import pytest

from examrank import jobs
from examrank.operators import ranking, scoring, versions, weighting
from examrank.plans import batch, publish, reports
from tests.compare import duck, rows, same_rows
from tests.conftest import data_dir

CASES = {
    "latest_sheets": (jobs.latest_sheets, versions.LATEST_SHEETS_SQL),
    "latest_answers": (jobs.latest_answers, versions.LATEST_ANSWERS_SQL),
    "latest_review_answers": (jobs.latest_review_answers, versions.LATEST_REVIEW_ANSWERS_SQL),
    "resolve_scheme": (jobs.resolve_scheme, scoring.RESOLVE_SCHEME_SQL),
    "score_weighted": (jobs.score_weighted, scoring.SCORE_WEIGHTED_SQL),
    "score_subject_mean": (jobs.score_subject_mean, scoring.SCORE_SUBJECT_MEAN_SQL),
    "score_flat": (jobs.score_flat, scoring.SCORE_FLAT_SQL),
    "score_negative_marking": (jobs.score_negative_marking, scoring.SCORE_NEGATIVE_MARKING_SQL),
    "score_civil_service": (jobs.score_civil_service, scoring.SCORE_CIVIL_SERVICE_SQL),
    "score_clamped": (jobs.score_clamped, scoring.SCORE_CLAMPED_SQL),
    "score_exams": (jobs.score_exams, scoring.SCORE_EXAMS_SQL),
    "attach_items": (jobs.attach_items, scoring.ATTACH_ITEMS_SQL),
    "resolve_track": (jobs.resolve_track, scoring.RESOLVE_TRACK_SQL),
    "restrict_to_track": (jobs.restrict_to_track, scoring.RESTRICT_TO_TRACK_SQL),
    "items_per_subject": (jobs.items_per_subject, weighting.ITEMS_PER_SUBJECT_SQL),
    "weighting_plan": (jobs.weighting_plan, weighting.WEIGHTING_PLAN_SQL),
    "item_stats": (jobs.item_stats, weighting.ITEM_STATS_SQL),
    "subject_difficulty": (jobs.subject_difficulty, weighting.SUBJECT_DIFFICULTY_SQL),
    "item_weights": (jobs.item_weights, weighting.ITEM_WEIGHTS_SQL),
    "apply_item_weights": (jobs.apply_item_weights, weighting.APPLY_ITEM_WEIGHTS_SQL),
    "rank_users": (jobs.rank_users, ranking.RANK_USERS_SQL),
    "attach_profile": (jobs.attach_profile, batch.ATTACH_PROFILE_SQL),
    "rank_exam": (jobs.rank_exam, batch.RANK_EXAM_SQL),
    "exam_rankings": (jobs.exam_rankings, batch.EXAM_RANKINGS_SQL),
    "civil_service_leaders": (jobs.civil_service_leaders, batch.CIVIL_SERVICE_LEADERS_SQL),
    "merge_sheet_arrivals": (jobs.merge_sheet_arrivals, publish.MERGE_SHEET_ARRIVALS_SQL),
    "publish_review_sheets": (jobs.publish_review_sheets, publish.PUBLISH_REVIEW_SHEETS_SQL),
    "stale_standings": (jobs.stale_standings, reports.STALE_STANDINGS_SQL),
    "exam_score_distribution": (jobs.exam_score_distribution, reports.EXAM_SCORE_DISTRIBUTION_SQL),
    "item_analysis": (jobs.item_analysis, reports.ITEM_ANALYSIS_SQL),
}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    d = data_dir(folder)
    got = job(spark, d).toPandas()
    want = duck(sql, d)
    assert list(got.columns) == list(want.columns)
    msg = same_rows(rows(got, got.columns), rows(want, want.columns))
    assert msg is None, msg


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_leaderboard_matches_sql(spark, folder):
    """Rows of one user with equal totals may swap positions, so positions
    are compared as a bag per (exam, user, total)."""
    d = data_dir(folder)
    got = jobs.leaderboard(spark, d).toPandas()
    want = duck(ranking.LEADERBOARD_SQL, d)
    cols = [c for c in got.columns if c != "position"]
    assert same_rows(rows(got, cols), rows(want, cols)) is None
    pos = ["exam_id", "user_id", "total", "position"]
    assert same_rows(rows(got, pos), rows(want, pos)) is None
