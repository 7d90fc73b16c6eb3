"""Item weighting: weight each question by how hard it proved to be.

Per item, over the latest answers: ``correct`` and ``attempts`` (blanks are
not attempts).  Difficulty ``d = 1 - correct / attempts`` (0.5 without
attempts).  Each subject shares a budget ``B = clamp(9.5 + 0.5 * mean d,
9.5, 10)`` in proportion to ``d``, or evenly when every ``d`` is 0.

Answers are aggregated per item before they meet the (small) question bank,
so the only wide shuffle is a partial-aggregated ``groupBy`` on the item key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examrank.functions.schemes import CIVIL_SERVICE, CLAMPED
from examrank.functions.text import is_attempt, is_correct
from examrank.operators.scoring import resolve_scheme
from examrank.operators.versions import latest_answers

ITEM_KEY = ("exam_id", "subject_id", "item_no")

# Budget each subject's weights add up to: a base, raised by half the mean
# difficulty, kept between a floor and a ceiling.
BUDGET_BASE = 9.5
BUDGET_MIN = 9.5
BUDGET_MAX = 10.0

REWEIGHT = "reweight"
SKIP_CIVIL_SERVICE = "not_required_for_kedinasan"
SKIP_CLAMPED = "not_required_for_simak_ui"
SKIP_WEIGHTED = "all_soal_already_weighted"


def items_per_subject(questions: DataFrame) -> DataFrame:
    """Question rows per (exam, subject); repeated rows each count."""
    return questions.groupBy("exam_id", "subject_id").agg(
        F.count(F.lit(1)).alias("n_items"))


def weighting_plan(questions: DataFrame, exams: DataFrame) -> DataFrame:
    """Per exam: whether weights are recomputed, or the reason to skip."""
    counts = questions.groupBy("exam_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_if(F.coalesce(F.col("weight") > 0, F.lit(False))).alias("n_weighted"),
    )
    scheme = resolve_scheme(exams).select("exam_id", "scheme")
    plan = scheme.join(counts, "exam_id", "left").select(
        "exam_id", "scheme",
        F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items"),
        F.coalesce("n_weighted", F.lit(0)).cast("bigint").alias("n_weighted"),
    )
    action = (
        F.when(F.col("scheme") == CIVIL_SERVICE, SKIP_CIVIL_SERVICE)
        .when(F.col("scheme") == CLAMPED, SKIP_CLAMPED)
        .when((F.col("n_items") > 0) & (F.col("n_weighted") == F.col("n_items")), SKIP_WEIGHTED)
        .otherwise(REWEIGHT)
    )
    return plan.withColumn("action", action).drop("scheme")


def distinct_items(questions: DataFrame) -> DataFrame:
    """One row per question key; repeated rows collapse to the least values."""
    return questions.groupBy(*ITEM_KEY).agg(
        F.min("answer_key").alias("answer_key"), F.min("weight").alias("weight"))


def item_stats(questions: DataFrame, answers: DataFrame, latest: bool = False) -> DataFrame:
    """Per question key: latest answers that were correct and attempted.

    ``answers`` are stored answer rows; pass ``latest=True`` when they are
    already the latest versions."""
    cur = answers if latest else latest_answers(answers)
    per_item = cur.groupBy(*ITEM_KEY).agg(
        F.count_if(is_correct(F.col("status"))).alias("correct"),
        F.count_if(is_attempt(F.col("status"))).alias("attempts"),
    )
    keys = questions.select(*ITEM_KEY).distinct()
    return keys.join(per_item, list(ITEM_KEY), "left").select(
        *ITEM_KEY,
        F.coalesce("correct", F.lit(0)).cast("bigint").alias("correct"),
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
    )


def _with_difficulty(stats: DataFrame) -> DataFrame:
    d = F.when(F.col("attempts") > 0,
               (F.col("attempts") - F.col("correct")).cast("double") / F.col("attempts"))
    return stats.withColumn("difficulty", d.otherwise(F.lit(0.5)))


def subject_difficulty(stats: DataFrame) -> DataFrame:
    """Per (exam, subject): item count and the mean and sum of difficulty."""
    return _with_difficulty(stats).groupBy("exam_id", "subject_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.avg("difficulty").alias("mean_difficulty"),
        F.sum("difficulty").alias("sum_difficulty"),
    )


def item_weights_from_stats(stats: DataFrame) -> DataFrame:
    """Weights for every item in ``stats`` (all of its exams are reweighted).

    Subject totals come from a window over (exam, subject), whose groups are
    one row per question, so no group is ever large."""
    s = Window.partitionBy("exam_id", "subject_id")
    d = _with_difficulty(stats)
    n = F.count(F.lit(1)).over(s)
    total = F.sum("difficulty").over(s)
    mean = F.avg("difficulty").over(s)
    budget = F.least(F.lit(BUDGET_MAX), F.greatest(F.lit(BUDGET_MIN), F.lit(BUDGET_BASE) + 0.5 * mean))
    out = d.select(*ITEM_KEY, "difficulty", n.alias("_n"), total.alias("_sum"),
                   budget.alias("budget"))
    weight = F.when(F.col("_sum") > 0, F.col("difficulty") / F.col("_sum") * F.col("budget")) \
        .otherwise(F.col("budget") / F.col("_n"))
    return out.select(*ITEM_KEY, "difficulty", "budget", weight.alias("weight"))


def reweighted_exams(questions: DataFrame, exams: DataFrame) -> DataFrame:
    return weighting_plan(questions, exams).where(F.col("action") == REWEIGHT).select("exam_id")


def item_weights(questions: DataFrame, answers: DataFrame, exams: DataFrame,
                 latest: bool = False) -> DataFrame:
    """New weights for every question key of the exams due for reweighting."""
    due = reweighted_exams(questions, exams)
    qs = questions.join(due, "exam_id", "left_semi")
    cur = answers.join(due, "exam_id", "left_semi")
    return item_weights_from_stats(item_stats(qs, cur, latest=latest))


def apply_item_weights(questions: DataFrame, weights: DataFrame, exams: DataFrame) -> DataFrame:
    """The whole question bank with new weights for reweighted exams.

    ``weights`` is :func:`item_weights` output; rows of other exams keep their
    stored weight, NULL included.  New weights are stored at 10 places."""
    due = reweighted_exams(questions, exams).withColumn("_due", F.lit(True))
    w = weights.select(*ITEM_KEY, F.col("weight").cast("decimal(18,10)").alias("_new"))
    out = questions.join(due, "exam_id", "left").join(w, list(ITEM_KEY), "left")
    weight = F.when(F.col("_due").isNotNull(), F.col("_new")).otherwise(F.col("weight"))
    return out.select("exam_id", "subject_id", "item_no", "answer_key",
                      weight.cast("decimal(18,10)").alias("weight"))


# DuckDB statements of the same results, over tables registered by name.
ITEMS_PER_SUBJECT_SQL = """
SELECT exam_id, subject_id, CAST(count(*) AS BIGINT) AS n_items FROM questions GROUP BY ALL
"""

_PLAN_CTES = """
plan AS (SELECT sch.exam_id, CAST(coalesce(q.n_items, 0) AS BIGINT) AS n_items,
    CAST(coalesce(q.n_weighted, 0) AS BIGINT) AS n_weighted,
    CASE WHEN sch.scheme = 'civil_service' THEN 'not_required_for_kedinasan'
         WHEN sch.scheme = 'clamped' THEN 'not_required_for_simak_ui'
         WHEN coalesce(q.n_items, 0) > 0 AND q.n_weighted = q.n_items THEN 'all_soal_already_weighted'
         ELSE 'reweight' END AS action
  FROM sch LEFT JOIN (SELECT exam_id, count(*) AS n_items, count(*) FILTER (WHERE weight > 0) AS n_weighted
                      FROM questions GROUP BY exam_id) q USING (exam_id)),
stats AS (SELECT q.exam_id, q.subject_id, q.item_no,
    CAST(coalesce(a.c, 0) AS BIGINT) AS correct, CAST(coalesce(a.t, 0) AS BIGINT) AS attempts
  FROM (SELECT DISTINCT exam_id, subject_id, item_no FROM questions) q
  LEFT JOIN (SELECT exam_id, subject_id, item_no,
               count(*) FILTER (WHERE lower(status) = 'benar') AS c,
               count(*) FILTER (WHERE lower(status) IN ('benar', 'salah')) AS t
             FROM la GROUP BY ALL) a USING (exam_id, subject_id, item_no)),
diff AS (SELECT *, CASE WHEN attempts > 0 THEN (attempts - correct) / attempts ELSE 0.5 END AS d FROM stats),
subj AS (SELECT exam_id, subject_id, count(*) AS n, avg(d) AS m, sum(d) AS s FROM diff GROUP BY ALL),
iw AS (SELECT diff.exam_id, diff.subject_id, diff.item_no, diff.d AS difficulty,
    least(10.0, greatest(9.5, 9.5 + 0.5 * subj.m)) AS budget,
    CASE WHEN subj.s > 0 THEN diff.d / subj.s * least(10.0, greatest(9.5, 9.5 + 0.5 * subj.m))
         ELSE least(10.0, greatest(9.5, 9.5 + 0.5 * subj.m)) / subj.n END AS weight
  FROM diff JOIN subj USING (exam_id, subject_id)
  WHERE diff.exam_id IN (SELECT exam_id FROM plan WHERE action = 'reweight')),
"""


def _weighting_sql(body: str) -> str:
    from examrank.operators.scoring import _CTES
    return _CTES + _PLAN_CTES.rstrip().rstrip(",") + "\n" + body


WEIGHTING_PLAN_SQL = _weighting_sql("SELECT exam_id, n_items, n_weighted, action FROM plan")
ITEM_STATS_SQL = _weighting_sql("SELECT * FROM stats")
SUBJECT_DIFFICULTY_SQL = _weighting_sql("""
SELECT exam_id, subject_id, CAST(n AS BIGINT) AS n_items, m AS mean_difficulty, s AS sum_difficulty FROM subj""")
ITEM_WEIGHTS_SQL = _weighting_sql("SELECT * FROM iw")
APPLY_ITEM_WEIGHTS_SQL = _weighting_sql("""
SELECT q.exam_id, q.subject_id, q.item_no, q.answer_key,
  CASE WHEN q.exam_id IN (SELECT exam_id FROM plan WHERE action = 'reweight')
       THEN CAST(round(iw.weight, 10) AS DECIMAL(18, 10)) ELSE q.weight END AS weight
FROM questions q LEFT JOIN iw USING (exam_id, subject_id, item_no)""")
