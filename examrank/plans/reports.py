"""Reports on an exam's answers, standings and scores; nothing is written."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examrank.functions import schemes as S
from examrank.functions.text import is_attempt, is_correct
from examrank.operators.flatten import flatten_sheets
from examrank.operators.ranking import greater_counts
from examrank.operators.scoring import (CIVIL_SERVICE_POINTS, CLAMPED_MAX, DIRECT_POINTS_SUBJECT, FLAT_POINTS, ITEM_KEY,
                                        NEGATIVE_MARKING_MAX, PAIR, RESOLVE_SCHEME_SQL, SCALE, WEIGHTED_DIVISOR,
                                        attach_items, exams_with_scheme, negative_marking_points, restrict_to_track)
from examrank.operators.versions import SHEET_KEY, latest_answers, latest_sheets
from examrank.plans.batch import EXAM_RANKINGS_SQL, exam_rankings, weights_after_process
from examrank.session import stored

QUARTILES = {"total_min": 0.0, "total_q25": 0.25, "total_median": 0.5, "total_q75": 0.75, "total_max": 1.0}


def stale_standings(standings: DataFrame) -> DataFrame:
    """Standings rows whose stored rank is not the competition rank of their total.

    Refreshing single candidates leaves such rows behind.  NULL totals tie for
    the last place.  ``in_tie`` marks ranks that a whole-exam run could have
    given, as it numbers equal totals one by one."""
    places = greater_counts(standings).select(
        F.col("exam_id").alias("_exam"), F.col("total").alias("_total"), (1 + F.col("n_greater")).cast("int").alias("current_rank"), F.col("n_equal").alias("_tied"))
    rows = standings.join(places, (F.col("exam_id") == F.col("_exam")) & F.col("total").eqNullSafe(F.col("_total")))
    last = F.col("current_rank") + F.col("_tied") - 1
    return rows.where(~F.col("rank").eqNullSafe(F.col("current_rank"))).select(
        "exam_id", "user_id", "total", "rank", "current_rank",
        F.coalesce(F.col("rank").between(F.col("current_rank"), last), F.lit(False)).alias("in_tie"))


def exam_score_distribution(exams: DataFrame, rankings: DataFrame) -> DataFrame:
    """Per exam: scheme, number of ranked candidates and quartiles of their totals.

    A quartile is some candidate's total, found by its rank, so no exam's
    totals are gathered in one place.  NULL totals count as candidates only."""
    ranked = stored(rankings.select("exam_id", "total", "rank"))
    sizes = ranked.groupBy("exam_id").agg(F.count("*").alias("n_candidates"), F.count("total").alias("_n"))
    places = {name: F.col("_n") + 1 - F.greatest(F.lit(1), F.ceil(F.col("_n") * p)) for name, p in QUARTILES.items()}
    wanted = sizes.select("exam_id", F.explode(F.array_distinct(F.array(*places.values()))).alias("rank"))
    found = ranked.join(wanted, ["exam_id", "rank"]).join(sizes, "exam_id")
    found = found.groupBy("exam_id").agg(*[F.max(F.when(F.col("rank") == at, F.col("total"))).alias(name) for name, at in places.items()])
    return (exams_with_scheme(exams).join(sizes, "exam_id", "left").join(found, "exam_id", "left")
            .select("exam_id", "scheme", F.coalesce("n_candidates", F.lit(0)).cast("bigint").alias("n_candidates"), *QUARTILES))


def reconcile_sheet_counters(sheets: DataFrame) -> DataFrame:
    """Latest sheets whose counters disagree with the answers in their payload.

    Of an item answered twice the later answer counts.  Subject 69 holds points
    in ``n_correct``, so there only wrong and blank answers are compared."""
    current = latest_sheets(sheets)
    last = flatten_sheets(current).groupBy("sheet_id", "item_no").agg(F.lower(F.max_by("status", "position")).alias("status"))
    counts = last.groupBy(F.col("sheet_id").alias("id")).agg(*[
        F.count_if(F.col("status") == status).alias(f"found_{name}")
        for name, status in (("correct", "benar"), ("wrong", "salah"), ("blank", "kosong"))])
    out = current.join(counts, "id", "left")
    found = {name: F.coalesce(f"found_{name}", F.lit(0)).cast("int") for name in ("correct", "wrong", "blank")}
    differs = {name: F.coalesce(f"n_{name}", F.lit(0)) != n for name, n in found.items()}
    return out.where((differs["correct"] & (F.col("subject_id") != DIRECT_POINTS_SUBJECT)) | differs["wrong"] | differs["blank"]).select(
        F.col("id").alias("sheet_id"), "user_id", "exam_id", "subject_id", "n_correct", "n_wrong", "n_blank",
        *[n.alias(f"found_{name}") for name, n in found.items()])


def item_analysis(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Per question: how well those who got it right or wrong did on the subject's other questions.

    A question that weak candidates get right more often than strong ones
    (``rest_wrong`` above ``rest_correct``) probably has a wrong key, most
    likely instead of ``top_wrong``, the wrong answer given most."""
    items = questions.select(*ITEM_KEY).distinct()
    rows = latest_answers(answers).join(items, list(ITEM_KEY), "left_semi")
    right, wrong = is_correct(F.col("status")), F.coalesce(F.lower("status") == "salah", F.lit(False))
    own = Window.partitionBy("user_id", "exam_id", "subject_id")
    rows = rows.withColumn("_right", F.count_if(right).over(own))
    # First per answer given, so that the second step meets few rows of even the most answered question.
    given = rows.groupBy(*ITEM_KEY, F.when(wrong, F.nullif(F.upper("answer"), F.lit(""))).alias("_answer")).agg(
        F.count_if(right).alias("correct"), F.count_if(is_attempt(F.col("status"))).alias("attempts"), F.count_if(wrong).alias("_wrong"),
        F.sum(F.when(right, F.col("_right") - 1)).alias("_rest_right"), F.sum(F.when(wrong, F.col("_right"))).alias("_rest_wrong"))
    stats = given.groupBy(*ITEM_KEY).agg(
        F.sum("correct").alias("correct"), F.sum("attempts").alias("attempts"),
        (F.sum("_rest_right") / F.nullif(F.sum("correct"), F.lit(0))).alias("rest_correct"),
        (F.sum("_rest_wrong") / F.nullif(F.sum("_wrong"), F.lit(0))).alias("rest_wrong"),
        F.min(F.when(F.col("_answer").isNotNull(), F.struct((-F.col("_wrong")).alias("n"), F.col("_answer").alias("answer")))).alias("_top"))
    none = F.lit(0).cast("bigint")
    return items.join(stats, list(ITEM_KEY), "left").select(
        *ITEM_KEY, F.coalesce("correct", none).alias("correct"), F.coalesce("attempts", none).alias("attempts"),
        "rest_correct", "rest_wrong", F.col("_top.answer").alias("top_wrong"), F.coalesce(-F.col("_top.n"), none).alias("n_top_wrong"))


def marked_again(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """``answers`` with each status set anew from the question's answer key, ignoring case.

    Where question rows repeat an item with different keys, any of them will do."""
    keys = questions.groupBy(*ITEM_KEY).agg(F.collect_set(F.lower("answer_key")).alias("_keys"))
    status = (F.when(F.array_contains("_keys", F.lower("answer")), "benar")
              .when(F.coalesce("answer", F.lit("")) == "", "kosong").otherwise("salah"))
    return answers.join(keys, list(ITEM_KEY), "left").withColumn("status", status).select(*answers.columns)


def remark_impact(exams: DataFrame, sheets: DataFrame, answers: DataFrame, questions: DataFrame, subjects: DataFrame,
                  users: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every ranked candidate's total and rank, as stored and after marking all answers again."""
    current = stored(latest_answers(answers.join(exams.select("exam_id"), "exam_id", "left_semi")))
    newest = stored(latest_sheets(sheets.drop("answers_json").join(exams.select("exam_id"), "exam_id", "left_semi")))

    def ranked(rows):
        return exam_rankings(exams, newest, rows, questions, subjects, users, profiles, latest=True).select(*PAIR, "total", "rank")
    again = ranked(marked_again(current, questions)).withColumnsRenamed({"total": "new_total", "rank": "new_rank"})
    return ranked(current).join(again, list(PAIR)).select(*PAIR, "total", "rank", "new_total", "new_rank")


def subject_points(exams: DataFrame, sheets: DataFrame, answers: DataFrame, questions: DataFrame, subjects: DataFrame) -> DataFrame:
    """(exam_id, user_id, subject_id, points): what each subject brings to a total, never clamped.

    ``sheets`` and ``answers`` are latest versions, ``questions`` hold the weights to use."""
    schemes = exams_with_scheme(exams)
    subject = [*PAIR, "subject_id"]
    plain = answers.join(schemes.where(F.col("scheme").isin(S.WEIGHTED, S.SUBJECT_MEAN, S.FLAT)), "exam_id")
    right = is_correct(F.col("status"))
    plain = attach_items(plain, questions).groupBy(*subject, "scheme").agg(
        F.sum(F.when(right, F.col("weight") * 100).otherwise(0)).cast("double").alias("_weighted"), F.count_if(right).alias("_right"))
    taken = F.count("*").over(Window.partitionBy(*PAIR))
    plain = plain.withColumn("_taken", taken).select(*subject, F.when(F.col("scheme") == S.FLAT, F.col("_right") * float(FLAT_POINTS)).otherwise(
        F.coalesce("_weighted", F.lit(0.0)) / F.when(F.col("scheme") == S.SUBJECT_MEAN, F.col("_taken")).otherwise(WEIGHTED_DIVISOR)).alias("points"))

    marked = restrict_to_track(answers.join(schemes.where(F.col("scheme") == S.NEGATIVE_MARKING), "exam_id", "left_semi"), latest=True)
    raw = F.sum(negative_marking_points(F.col("answer"), F.col("answer_key"), F.col("is_aptitude"))).cast("double")
    marked = attach_items(marked, questions, subjects).groupBy(*subject).agg((raw / NEGATIVE_MARKING_MAX * SCALE).alias("points"))

    right, wrong = (F.coalesce(c, F.lit(0)).cast("double") for c in ("n_correct", "n_wrong"))
    counted = sheets.join(schemes.where(F.col("scheme").isin(*S.COUNTER_SCHEMES)), "exam_id").select(
        *subject, F.when(F.col("scheme") == S.CLAMPED, (4 * right - wrong) / CLAMPED_MAX * SCALE)
        .when(F.col("subject_id") == DIRECT_POINTS_SUBJECT, right).otherwise(right * CIVIL_SERVICE_POINTS).alias("points"))
    return plain.unionByName(marked).unionByName(counted)


def ranked_subject_points(exams: DataFrame, sheets: DataFrame, answers: DataFrame, questions: DataFrame, subjects: DataFrame,
                          users: DataFrame, profiles: DataFrame) -> DataFrame:
    """:func:`subject_points` of ranked candidates, with their institution, total and rank."""
    current = stored(latest_answers(answers.join(exams.select("exam_id"), "exam_id", "left_semi")))
    newest = stored(latest_sheets(sheets.drop("answers_json").join(exams.select("exam_id"), "exam_id", "left_semi")))
    weighted = stored(weights_after_process(questions, current, exams, latest=True))
    ranked = exam_rankings(exams, newest, current, weighted, subjects, users, profiles, reweight=False, latest=True)
    return stored(subject_points(exams, newest, current, weighted, subjects).join(ranked.select(*PAIR, "institution", "total", "rank"), list(PAIR)))


def score_reports(exams: DataFrame, sheets: DataFrame, answers: DataFrame, questions: DataFrame, subjects: DataFrame,
                  users: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per ranked candidate and subject: the points it brought, beside the subject's average, the total and the rank."""
    rows = ranked_subject_points(exams, sheets, answers, questions, subjects, users, profiles)
    averages = rows.groupBy("exam_id", "subject_id").agg(F.avg("points").alias("subject_average"))
    names = subjects.select("subject_id", F.col("name").alias("subject_name"))
    return rows.join(averages, ["exam_id", "subject_id"]).join(names, "subject_id", "left").select(
        *PAIR, "subject_id", "subject_name", "points", "subject_average", "total", "rank")


def institution_reports(exams: DataFrame, sheets: DataFrame, answers: DataFrame, questions: DataFrame, subjects: DataFrame,
                        users: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per exam, school and subject: its candidates and their mean points, beside the average of all candidates.

    Schools are told apart by name, ignoring case.  Candidates without one only count in the average."""
    rows = ranked_subject_points(exams, sheets, answers, questions, subjects, users, profiles)
    # One pass: the averages come from the sums of all schools, with and without a name.
    schools = rows.groupBy("exam_id", "subject_id", F.nullif(F.upper("institution"), F.lit("")).alias("institution")).agg(
        F.count("*").alias("n_candidates"), F.sum("points").alias("_points"))
    all_schools = Window.partitionBy("exam_id", "subject_id")
    average = F.sum("_points").over(all_schools) / F.sum("n_candidates").over(all_schools)
    names = subjects.select("subject_id", F.col("name").alias("subject_name"))
    return schools.withColumn("subject_average", average).where(F.col("institution").isNotNull()).join(names, "subject_id", "left").select(
        "exam_id", "institution", "subject_id", "subject_name", "n_candidates",
        (F.col("_points") / F.col("n_candidates")).alias("mean_points"), "subject_average")


def candidate_progress(rankings: DataFrame, sheets: DataFrame) -> DataFrame:
    """Each candidate's percentile in exam after exam, in the order in which they first handed something in.

    A percentile is the share of ranked candidates with a smaller total, equal ones counting half, so exams of
    any scheme and difficulty compare.  NULL totals are equal and smallest.  Exams without a sheet come last."""
    ranked = stored(rankings.select(*PAIR, "total"))
    sizes = ranked.groupBy("exam_id").agg(F.count("*").alias("n_ranked"))
    below = F.col("n_ranked") - F.col("n_greater") - F.col("n_equal")
    places = greater_counts(ranked).join(sizes, "exam_id").select(
        F.col("exam_id").alias("_exam"), F.col("total").alias("_total"), "n_ranked",
        (100 * (below + F.col("n_equal") / 2) / F.col("n_ranked")).alias("percentile"))
    started = sheets.groupBy(*PAIR).agg(F.min("id").alias("_started"))
    own = Window.partitionBy("user_id").orderBy(F.col("_started").asc_nulls_last(), "exam_id")
    return (ranked.join(places, (F.col("exam_id") == F.col("_exam")) & F.col("total").eqNullSafe(F.col("_total")))
            .join(started, list(PAIR), "left")
            .select("user_id", "exam_id", F.row_number().over(own).alias("exam_no"), "total", "n_ranked", "percentile",
                    F.lag("percentile").over(own).alias("previous_percentile")))


def resubmission_changes(sheets: DataFrame) -> DataFrame:
    """What each sheet changed against the candidate's sheet before it: items now right, no longer right, and answered otherwise.

    Sheets without answers are passed over.  Of an item answered twice the later answer counts; an item
    left out is not right and has the answer ''."""
    # All versions of a sheet meet in one partition; every step below keeps to it.
    answers = flatten_sheets(sheets).repartition(*SHEET_KEY)
    mark = F.struct((F.lower("status") == "benar").alias("right"), F.upper("answer").alias("answer"))
    items = answers.groupBy(*SHEET_KEY, "sheet_id", "item_no").agg(F.max_by(mark, "position").alias("mark"))
    versions = items.groupBy(*SHEET_KEY, "sheet_id").agg(F.map_from_entries(F.collect_list(F.struct("item_no", "mark"))).alias("marks"))
    order = Window.partitionBy(*SHEET_KEY).orderBy("sheet_id")
    pairs = versions.select("*", F.lag("sheet_id").over(order).alias("previous_id"), F.lag("marks").over(order).alias("_before"))

    def compared(_, new, old):
        now, then = (F.coalesce(m["right"], F.lit(False)) for m in (new, old))
        return F.struct((now & ~then).alias("gained"), (then & ~now).alias("lost"),
                        (F.coalesce(new["answer"], F.lit("")) != F.coalesce(old["answer"], F.lit(""))).alias("changed"))
    found = pairs.where(F.col("previous_id").isNotNull()).withColumn("_items", F.map_values(F.map_zip_with("marks", "_before", compared)))

    def count(what):
        return F.size(F.filter("_items", lambda item: item[what])).alias(what)
    return found.select("sheet_id", "previous_id", *SHEET_KEY, count("gained"), count("lost"), count("changed"))


# DuckDB statements of the same results, over tables registered by name.
STALE_STANDINGS_SQL = """
WITH r AS (
  SELECT exam_id, user_id, total, rank,
    CAST(rank() OVER (PARTITION BY exam_id ORDER BY total DESC NULLS LAST) AS INTEGER) AS current_rank,
    count(*) OVER (PARTITION BY exam_id, total) AS tied
  FROM standings)
SELECT exam_id, user_id, total, rank, current_rank,
  coalesce(rank BETWEEN current_rank AND current_rank + tied - 1, false) AS in_tie
FROM r WHERE rank IS DISTINCT FROM current_rank
"""

EXAM_SCORE_DISTRIBUTION_SQL = f"""
WITH ranked AS ({EXAM_RANKINGS_SQL}),
up AS (SELECT exam_id, total, row_number() OVER (PARTITION BY exam_id ORDER BY total) AS place,
         count(*) OVER (PARTITION BY exam_id) AS n FROM ranked WHERE total IS NOT NULL),
q AS (SELECT exam_id, min(total) AS total_min,
        min(total) FILTER (WHERE place >= 0.25 * n) AS total_q25, min(total) FILTER (WHERE place >= 0.5 * n) AS total_median,
        min(total) FILTER (WHERE place >= 0.75 * n) AS total_q75, max(total) AS total_max FROM up GROUP BY exam_id),
c AS (SELECT exam_id, count(*) AS n_candidates FROM ranked GROUP BY exam_id)
SELECT s.exam_id, s.scheme, coalesce(c.n_candidates, 0) AS n_candidates, total_min, total_q25, total_median, total_q75, total_max
FROM ({RESOLVE_SCHEME_SQL}) s LEFT JOIN c USING (exam_id) LEFT JOIN q USING (exam_id)
"""

ITEM_ANALYSIS_SQL = """
WITH items AS (SELECT DISTINCT exam_id, subject_id, item_no FROM questions),
la AS (SELECT a.* FROM answer_rows a JOIN items USING (exam_id, subject_id, item_no)
       QUALIFY row_number() OVER (PARTITION BY a.user_id, a.exam_id, a.subject_id, a.item_no ORDER BY a.id DESC) = 1),
r AS (SELECT *, lower(status) AS s, count(*) FILTER (WHERE lower(status) = 'benar')
        OVER (PARTITION BY user_id, exam_id, subject_id) AS n_right FROM la),
a AS (SELECT exam_id, subject_id, item_no, count(*) FILTER (WHERE s = 'benar') AS correct,
        count(*) FILTER (WHERE s IN ('benar', 'salah')) AS attempts,
        avg(n_right - 1) FILTER (WHERE s = 'benar') AS rest_correct, avg(n_right) FILTER (WHERE s = 'salah') AS rest_wrong
      FROM r GROUP BY ALL),
c AS (SELECT exam_id, subject_id, item_no, upper(answer) AS top_wrong, count(*) AS n_top_wrong
      FROM r WHERE s = 'salah' AND answer <> '' GROUP BY ALL),
w AS (SELECT * FROM c
      QUALIFY row_number() OVER (PARTITION BY exam_id, subject_id, item_no ORDER BY n_top_wrong DESC, top_wrong) = 1)
SELECT exam_id, subject_id, item_no, coalesce(correct, 0) AS correct, coalesce(attempts, 0) AS attempts,
  rest_correct, rest_wrong, top_wrong, coalesce(n_top_wrong, 0) AS n_top_wrong
FROM items LEFT JOIN a USING (exam_id, subject_id, item_no) LEFT JOIN w USING (exam_id, subject_id, item_no)
"""
