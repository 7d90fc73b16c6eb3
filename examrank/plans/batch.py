"""Whole-exam jobs: ingest answer sheets, publish rankings and review tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from examrank.operators.flatten import audit_counts, cleaned, read_payloads
from examrank.operators.ranking import (STANDINGS_COLUMNS, RANKING_YEAR, attach_profile,
                                        leaderboard_rows, rank_exam)
from examrank.operators.scoring import exams_with_scheme, score_civil_service, score_exams
from examrank.operators.versions import ANSWER_KEY, latest_by_id, latest_sheets
from examrank.operators.weighting import (REWEIGHT, apply_item_weights, item_weights,
                                          weighting_plan)
from examrank.plans.publish import exam_id_list, renumber, replace_answers, stage_review_sheets
from examrank.session import stored
from examrank.sources.store import ExamStore, Staged, keys_of

INGEST_REPORT = T.StructType([
    T.StructField("exam_id", T.LongType()), T.StructField("verdict", T.StringType()),
    T.StructField("source_rows", T.LongType()), T.StructField("valid_json_rows", T.LongType()),
    T.StructField("inserted", T.LongType()),
])
PROCESS_REPORT = T.StructType([
    T.StructField("exam_id", T.LongType()), T.StructField("scheme", T.StringType()),
    T.StructField("subjects_processed", T.LongType()), T.StructField("items_updated", T.LongType()),
    T.StructField("skip_reason", T.StringType()),
])


def ingest_exam(store: ExamStore, exams: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """Rebuild the answer rows of every exam whose audit is 'ok' from its
    latest valid sheets; other exams keep theirs.  Returns one report row
    per exam: verdict, latest sheets, valid payloads and rows inserted.

    ``latest`` are the exams' latest sheets, if they are known already."""
    if latest is None:
        latest = latest_sheets(store["sheets"].join(exams.select("exam_id"), "exam_id", "left_semi"))
    # One pass over the payloads yields both the audit's counts and the answers.
    read = stored(read_payloads(latest))
    audit = audit_counts(read.where("coalesce(position, 0) = 0"), exams).collect()
    ok = sorted(int(r.exam_id) for r in audit if r.verdict == "ok")
    inserted: dict[int, int] = {}
    if ok:
        flat = cleaned(read.where(F.col("item_no").isNotNull() & F.col("exam_id").isin(ok)))
        replace_answers(store, flat, ok)
        inserted = {int(r[0]): int(r[1]) for r in flat.groupBy("exam_id").count().collect()}
    report = [(int(r.exam_id), r.verdict, int(r.n_latest), int(r.n_valid),
               inserted.get(int(r.exam_id), 0) if r.verdict == "ok" else 0) for r in audit]
    return store.spark.createDataFrame(report, INGEST_REPORT)


def weights_after_process(questions: DataFrame, answers: DataFrame, exams: DataFrame,
                          latest: bool = False) -> DataFrame:
    """The question bank as a whole-exam run leaves it: reweighted exams get
    new weights, the rest keep theirs."""
    return apply_item_weights(questions, item_weights(questions, answers, exams, latest=latest), exams)


def exam_rankings(exams: DataFrame, sheets: DataFrame, answers: DataFrame, questions: DataFrame,
                  subjects: DataFrame, users: DataFrame, profiles: DataFrame,
                  year: int = RANKING_YEAR, reweight: bool = True, latest: bool = False) -> DataFrame:
    """The rankings rows a whole-exam run publishes, in standings columns.

    With ``latest=True`` the sheets and answers are already latest versions."""
    # Once stored, the question bank has a known size, and the answers need no shuffle to meet it.
    q = stored(weights_after_process(questions, answers, exams, latest)) if reweight else questions
    scores = score_exams(exams, sheets, answers, q, subjects, latest=latest)
    return rank_exam(attach_profile(scores, users, profiles), year).select(*STANDINGS_COLUMNS)


def civil_service_leaders(exams, sheets, users, profiles, provinces, year: int = RANKING_YEAR) -> DataFrame:
    """Leaderboards of civil-service exams straight from the sheet counters:
    no JSON and no weights are read."""
    ranked = rank_exam(attach_profile(score_civil_service(exams, sheets), users, profiles), year)
    return leaderboard_rows(ranked, users, provinces, position=F.col("rank"))


def process_exam(store: ExamStore, exams: DataFrame, year: int = RANKING_YEAR,
                 after_write: Callable[[str], None] | None = None, review_sheets: Staged | None = None) -> DataFrame:
    """Whole-exam publication for every exam in ``exams``.

    Reweights the questions of exams that are due, scores each exam under its
    scheme, and replaces the exams' standings, review answers and review
    sheets.  All four tables change at once at the end, so a run that stops
    before leaves them as they were; ``after_write`` is called when a table's new
    rows are written.  Answers are used as stored (no ingest).  ``review_sheets`` may be
    staged already."""
    spark = store.spark
    exams = exams.select("exam_id", "exam_type").checkpoint()
    ids = exam_id_list(exams)
    questions = store["questions"]
    # Latest sheets and answers of the listed exams are the review tables, and feed the
    # weights and every scheme; each is shuffled and written once.
    listed = F.col("exam_id").isin(ids) if ids else F.lit(False)
    staged = []

    def written(change: Staged) -> DataFrame:
        staged.append(change)
        if after_write is not None:
            after_write(change.name)
        return change.rows()
    sheets = written(review_sheets or stage_review_sheets(store, ids))
    stored_answers = store["answer_rows"].where(listed)
    latest = latest_by_id(store.gathered(stored_answers), dict.fromkeys([*keys_of("answer_rows"), *ANSWER_KEY]))
    answers = written(store.stage("review_answers", renumber(latest, store, "review_answers", stored_answers), ids))

    plan = weighting_plan(questions, exams).join(exams_with_scheme(exams), "exam_id")
    subjects_per_exam = questions.groupBy("exam_id").agg(F.countDistinct("subject_id").alias("n_subjects"))
    report = plan.join(subjects_per_exam, "exam_id", "left").select(
        "exam_id", "scheme",
        F.when(F.col("action") == REWEIGHT, F.coalesce("n_subjects", F.lit(0))).otherwise(0)
        .cast("bigint").alias("subjects_processed"),
        F.when(F.col("action") == REWEIGHT, F.col("n_items")).otherwise(0).cast("bigint").alias("items_updated"),
        F.when(F.col("action") == REWEIGHT, F.lit(None)).otherwise(F.col("action")).alias("skip_reason"),
    ).checkpoint()
    reweighted = [int(r.exam_id) for r in report.where(F.col("skip_reason").isNull()).select("exam_id").collect()]

    new_questions = stored(weights_after_process(questions, answers, exams, latest=True))
    rankings = exam_rankings(exams, sheets, answers, new_questions, store["subjects"],
                             store["users"], store["profiles"], year, reweight=False, latest=True)
    written(store.stage("questions", new_questions.where(F.col("exam_id").isin(reweighted) if reweighted else F.lit(False)), reweighted))
    written(store.stage("standings", rankings, ids))
    store.commit(*staged)
    return spark.createDataFrame(report.collect(), PROCESS_REPORT)


def ingest_and_process(store: ExamStore, exams: DataFrame, year: int = RANKING_YEAR) -> DataFrame:
    """Ingest every ready exam, then process every exam; returns the reports.

    All tables change at once at the end, so a reader sees an exam's new
    answers, weights, standings and review tables together, or none of them."""
    with store.together():
        # The latest sheets are shuffled and written once; the answers are read from them.
        sheets = stage_review_sheets(store, exam_id_list(exams))
        ingest = ingest_exam(store, exams, sheets.rows())
        process = process_exam(store, exams, year, review_sheets=sheets)
    return ingest.join(process, "exam_id", "outer")


# DuckDB statements of the same results, over tables registered by name.
def _ranked_sql(body: str, reweighted: bool) -> str:
    """Scores of every exam, profiled and ranked; ``body`` selects from the
    CTEs ``scores``, ``ap`` (profiled) and ``rk`` (ranked)."""
    from examrank.operators.ranking import PROFILE_SQL
    from examrank.operators.scoring import SCORE_CTES_SQL, SCORE_EXAMS_BODY
    from examrank.operators.weighting import APPLY_ITEM_WEIGHTS_SQL
    ctes = SCORE_CTES_SQL
    if reweighted:
        ctes = ctes.replace("FROM questions GROUP BY ALL", "FROM questions_after GROUP BY ALL", 1)
        ctes = f"WITH questions_after AS ({APPLY_ITEM_WEIGHTS_SQL}),\n" + ctes.replace("WITH ", "", 1)
    return ctes + f""",
scores AS (SELECT exam_id, user_id, track, total FROM ({SCORE_EXAMS_BODY})),
prof AS ({PROFILE_SQL}),
ap AS (SELECT sc.exam_id, sc.user_id, u.username, sc.track, sc.total, prof.institution, prof.province_id
       FROM scores sc JOIN users u USING (user_id) LEFT JOIN prof USING (user_id)),
rk AS (SELECT *, CAST(row_number() OVER (PARTITION BY exam_id ORDER BY total DESC NULLS LAST, user_id)
                      AS INTEGER) AS rank, 2026 AS year FROM ap)
{body}"""


ATTACH_PROFILE_SQL = _ranked_sql("SELECT * FROM ap", reweighted=False)
RANK_EXAM_SQL = _ranked_sql("SELECT exam_id, user_id, total, rank, year FROM rk", reweighted=False)
EXAM_RANKINGS_SQL = _ranked_sql(
    "SELECT user_id, username, track, total, institution, province_id, rank, exam_id, year FROM rk",
    reweighted=True)
CIVIL_SERVICE_LEADERS_SQL = _ranked_sql("""
SELECT rk.exam_id, rk.rank AS position, rk.user_id, u.username, rk.track, coalesce(rk.total, 0.0) AS total,
  coalesce(rk.institution, '-') AS institution, coalesce(rk.province_id, 0) AS province_id, rk.rank,
  pv.province_name, u.image
FROM rk JOIN users u USING (user_id) LEFT JOIN provinces pv ON pv.province_id = rk.province_id
WHERE rk.exam_id IN (SELECT exam_id FROM sch WHERE scheme = 'civil_service')""", reweighted=False)
