"""Scoring candidates under the six marking schemes (whole-exam rules).

Every scorer returns ``(exam_id, user_id, track, total)``; a candidate with no
qualifying rows gets no row.  Answers are shuffled once, by exam and candidate;
the latest versions, tracks and sums per subject and per candidate all follow
from that one distribution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examrank.functions import schemes as S
from examrank.functions.text import equal_ignoring_case, greatest_track, is_correct
from examrank.operators.versions import latest_answers, latest_by_candidate, latest_sheets
from examrank.session import spread

ITEM_KEY = ("exam_id", "subject_id", "item_no")
PAIR = ("exam_id", "user_id")
SCORE_COLUMNS = ("exam_id", "user_id", "track", "total")

DEFAULT_TRACK = "Saintek"      # answer-level schemes
COUNTER_TRACK = "ipc"          # counter schemes
APTITUDE_SUBJECT = 51          # aptitude subject id; names trimmed to 'TPA' also count
DIRECT_POINTS_SUBJECT = 69     # civil service subject whose counter already holds points
WEIGHTED_DIVISOR = 7
FLAT_POINTS = 5
CIVIL_SERVICE_POINTS = 5
NEGATIVE_MARKING_MAX = 360     # raw points scaled to 1000
CLAMPED_MAX = 420              # raw points scaled to 1000, then clamped to [0, 1000]
SCALE = 1000


def resolve_scheme(exams: DataFrame, type_col: str = "exam_type") -> DataFrame:
    """Each exam with the scheme its free-text type selects."""
    return exams.select("exam_id", "exam_type", S.scheme_of(F.col(type_col)).alias("scheme"))


def exams_with_scheme(exams: DataFrame, *wanted: str) -> DataFrame:
    out = resolve_scheme(exams).select("exam_id", "scheme")
    return out.where(F.col("scheme").isin(*wanted)) if wanted else out


def _distinct_items(questions: DataFrame) -> DataFrame:
    return questions.groupBy(*ITEM_KEY).agg(
        F.min("answer_key").alias("answer_key"), F.min("weight").alias("weight"))


def aptitude_flag(subject_id: Column, name: Column) -> Column:
    """Subject 51, or a name that is 'TPA' once spaces are trimmed and upper-cased."""
    return (subject_id == APTITUDE_SUBJECT) | F.coalesce(F.upper(F.trim(name)) == "TPA", F.lit(False))


def attach_items(answers: DataFrame, questions: DataFrame, subjects: DataFrame | None = None) -> DataFrame:
    """Answers joined to their questions (key and weight); unknown items drop.

    With ``subjects``, unknown subjects drop too and ``is_aptitude`` is added."""
    out = answers.join(_distinct_items(questions), list(ITEM_KEY))
    if subjects is not None:
        subj = subjects.select("subject_id", aptitude_flag(F.col("subject_id"), F.col("name")).alias("is_aptitude"))
        out = out.join(subj, "subject_id")
    return out


def attach_items_latest(answers: DataFrame, questions: DataFrame, subjects: DataFrame) -> DataFrame:
    """Latest stored answers with key, weight and aptitude flag."""
    cols = ["user_id", "exam_id", "subject_id", "item_no", "id", "status", "answer",
            "track", "answer_key", "weight", "is_aptitude"]
    return attach_items(latest_answers(answers), questions, subjects).select(*cols)


def resolve_track(answers: DataFrame, default: str = DEFAULT_TRACK, latest: bool = False) -> DataFrame:
    """Per (exam, user): the greatest non-empty track ignoring case, else the default."""
    cur = answers if latest else latest_by_candidate(answers)
    return cur.groupBy(*PAIR).agg(
        F.coalesce(greatest_track(F.col("track")), F.lit(default)).alias("track"))


def _with_own_track(cur: DataFrame) -> DataFrame:
    w = Window.partitionBy(*PAIR)
    own = F.coalesce(F.max(_track_struct(F.col("track"))).over(w)["value"], F.lit(DEFAULT_TRACK))
    return (cur.withColumn("own_track", own)
            .where(equal_ignoring_case(F.col("track"), F.col("own_track"))))


def restrict_to_track(answers: DataFrame, latest: bool = False) -> DataFrame:
    """Latest answers given in the candidate's own resolved track.

    Blank-track answers always drop.  The track is resolved with a window
    over (exam, user), so the answers are shuffled once."""
    cur = answers if latest else latest_by_candidate(answers)
    return _with_own_track(cur).drop("own_track")


# --- answer-level schemes ---------------------------------------------------

def _track_struct(track: Column) -> Column:
    return F.when(track.isNotNull() & (track != ""),
                  F.struct(F.lower(track).alias("folded"), track.alias("value")))


def _answer_sums(joined: DataFrame, ordered: bool) -> DataFrame:
    """Two-level aggregation of joined answers: per subject, then per pair.

    The greatest text can't be found by hashing, so Spark sorts for both levels, unless the
    answers are ``ordered`` by `latest_by_candidate`.  Others are first summed per track by
    hashing, which leaves few rows to sort."""
    correct = is_correct(F.col("status"))
    points = F.sum(F.when(correct, F.col("weight") * 100).otherwise(F.lit(0))).alias("points")
    n_correct = F.count_if(correct).alias("n_correct")
    if not ordered:
        joined = spread(joined.groupBy(*PAIR, "subject_id", "track").agg(points, n_correct), *PAIR)
        points, n_correct = F.sum("points").alias("points"), F.sum("n_correct").alias("n_correct")
    per_subject = joined.groupBy(*PAIR, "subject_id").agg(
        points, n_correct, F.max(_track_struct(F.col("track"))).alias("best_track"))
    return per_subject.groupBy(*PAIR).agg(
        F.sum("points").alias("points"),
        F.sum("n_correct").alias("n_correct"),
        F.count(F.lit(1)).alias("n_subjects"),
        F.max("best_track").alias("best_track"),
    )


def _answer_level_totals(sums: DataFrame) -> DataFrame:
    points = F.col("points").cast("double")
    total = (
        F.when(F.col("scheme") == S.SUBJECT_MEAN, points / F.col("n_subjects"))
        .when(F.col("scheme") == S.FLAT, (F.col("n_correct") * FLAT_POINTS).cast("double"))
        .otherwise(points / WEIGHTED_DIVISOR)
    )
    return sums.select(
        "exam_id", "user_id", "scheme",
        F.coalesce(F.col("best_track")["value"], F.lit(DEFAULT_TRACK)).alias("track"),
        total.alias("total"),
    )


def _of_exams(df: DataFrame, exams_s: DataFrame) -> DataFrame:
    return df.join(exams_s.select("exam_id"), "exam_id", "left_semi")


def _score_answer_level(exams_s: DataFrame, answers: DataFrame, questions: DataFrame,
                        latest: bool = False) -> DataFrame:
    """weighted, subject_mean and flat in one pass; ``exams_s`` has a scheme."""
    cur = _of_exams(answers, exams_s) if latest else latest_by_candidate(_of_exams(answers, exams_s))
    return _answer_level_totals(_answer_sums(attach_items(cur, questions), ordered=not latest).join(exams_s, "exam_id"))


def _score_negative_marking(exams_s: DataFrame, answers: DataFrame, questions: DataFrame,
                            subjects: DataFrame, latest: bool = False) -> DataFrame:
    mine = _of_exams(answers, exams_s)
    cur = spread(mine, *PAIR) if latest else latest_by_candidate(mine)
    joined = attach_items(_with_own_track(cur), questions, subjects)
    return negative_marking_totals(joined, exams_s, track_col="own_track")


def negative_marking_points(answer: Column, key: Column, aptitude: Column) -> Column:
    """Aptitude items: 1 if right, else 0.  Others: 4 if right ('' against ''
    included), 0 if blank, else -1.  A NULL key matches nothing."""
    right = equal_ignoring_case(answer, key)
    blank = answer.isNull() | (answer == "")
    return (F.when(aptitude, F.when(right, 1).otherwise(0))
            .when(right, 4).when(blank, 0).otherwise(-1))


def negative_marking_totals(joined: DataFrame, exams_s: DataFrame, keys=("exam_id", "user_id"),
                            track_col: str = "track") -> DataFrame:
    """Per candidate: Σ points scaled from 360 to 1000, not clamped.  The track
    is the greatest of ``track_col``, which may be a resolved track."""
    pts = negative_marking_points(F.col("answer"), F.col("answer_key"), F.col("is_aptitude"))
    agg = joined.groupBy(*keys).agg(
        F.sum(pts).alias("raw"),
        F.max(_track_struct(F.col(track_col))).alias("best_track"),
    )
    return agg.join(exams_s, "exam_id").select(
        *keys, "scheme",
        F.coalesce(F.col("best_track")["value"], F.lit(DEFAULT_TRACK)).alias("track"),
        (F.col("raw").cast("double") / NEGATIVE_MARKING_MAX * SCALE).alias("total"),
    )


# --- counter schemes ----------------------------------------------------------

def counter_totals(latest: DataFrame, keys=("exam_id", "user_id")) -> DataFrame:
    """civil_service and clamped totals from the counters of latest sheets;
    ``latest`` carries a ``scheme`` column."""
    nc = F.coalesce(F.col("n_correct"), F.lit(0)).cast("bigint")
    nw = F.coalesce(F.col("n_wrong"), F.lit(0)).cast("bigint")
    civil = F.when(F.col("subject_id") == DIRECT_POINTS_SUBJECT, nc).otherwise(nc * CIVIL_SERVICE_POINTS)
    agg = latest.groupBy(*keys, "scheme").agg(
        F.sum(civil).alias("civil"),
        F.sum(nc * 4 - nw).alias("raw"),
        F.max(_track_struct(F.col("track"))).alias("best_track"),
    )
    clamped = F.greatest(F.lit(0.0), F.least(F.lit(float(SCALE)), F.col("raw").cast("double") / CLAMPED_MAX * SCALE))
    return agg.select(
        *keys, "scheme",
        F.when(F.col("scheme") == S.CIVIL_SERVICE,
               F.coalesce(F.col("best_track")["value"], F.lit(COUNTER_TRACK)))
        .otherwise(F.lit(COUNTER_TRACK)).alias("track"),
        F.when(F.col("scheme") == S.CIVIL_SERVICE, F.col("civil").cast("double"))
        .otherwise(clamped).alias("total"),
    )


def _score_counters(exams_s: DataFrame, sheets: DataFrame, latest: bool = False) -> DataFrame:
    cur = _of_exams(sheets, exams_s) if latest else latest_sheets(_of_exams(sheets, exams_s))
    return counter_totals(cur.join(exams_s, "exam_id"))


# --- public scorers -------------------------------------------------------------

def score_weighted(exams, answers, questions):
    """Default scheme: Σ weight × 100 over correct answers, divided by 7."""
    return _score_answer_level(exams_with_scheme(exams, S.WEIGHTED), answers, questions).select(*SCORE_COLUMNS)


def score_subject_mean(exams, answers, questions):
    """umptkin: the weighted sum divided by the subjects the candidate took."""
    return _score_answer_level(exams_with_scheme(exams, S.SUBJECT_MEAN), answers, questions).select(*SCORE_COLUMNS)


def score_flat(exams, answers, questions):
    """tka: five points per correct answer to a known item."""
    return _score_answer_level(exams_with_scheme(exams, S.FLAT), answers, questions).select(*SCORE_COLUMNS)


def score_negative_marking(exams, answers, questions, subjects):
    """um ugm: answers re-marked against the key, scaled from 360 to 1000."""
    return _score_negative_marking(exams_with_scheme(exams, S.NEGATIVE_MARKING), answers, questions,
                                   subjects).select(*SCORE_COLUMNS)


def score_civil_service(exams, sheets):
    """kedinasan, cpns, skd: 5 × correct per latest sheet; subject 69 as stored."""
    return _score_counters(exams_with_scheme(exams, S.CIVIL_SERVICE), sheets).select(*SCORE_COLUMNS)


def score_clamped(exams, sheets):
    """simak ui: Σ(4 × correct − wrong) scaled from 420 to 1000, clamped."""
    return _score_counters(exams_with_scheme(exams, S.CLAMPED), sheets).select(*SCORE_COLUMNS)


def score_exams(exams, sheets, answers, questions, subjects, latest: bool = False) -> DataFrame:
    """Every listed exam scored under its own scheme, whole-exam rules.

    With ``latest=True``, ``sheets`` and ``answers`` are already the latest
    versions (a job that reuses them computes them once)."""
    es = exams_with_scheme(exams)
    answer_level = _score_answer_level(
        es.where(F.col("scheme").isin(S.WEIGHTED, S.SUBJECT_MEAN, S.FLAT)), answers, questions, latest)
    nm = _score_negative_marking(es.where(F.col("scheme") == S.NEGATIVE_MARKING), answers, questions,
                                 subjects, latest)
    counters = _score_counters(es.where(F.col("scheme").isin(*S.COUNTER_SCHEMES)), sheets, latest)
    cols = ["exam_id", "user_id", "scheme", "track", "total"]
    return answer_level.select(*cols).unionByName(nm.select(*cols)).unionByName(counters.select(*cols))


# DuckDB statements of the same results, over tables registered by name.
SCHEME_SQL = r"""
SELECT exam_id, exam_type,
  CASE lower(regexp_replace(exam_type,
         '^[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\p{Z}]+|[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\p{Z}]+$', '', 'g'))
    WHEN 'kedinasan' THEN 'civil_service' WHEN 'cpns' THEN 'civil_service' WHEN 'skd' THEN 'civil_service'
    WHEN 'simak ui' THEN 'clamped' WHEN 'um ugm' THEN 'negative_marking' WHEN 'tka' THEN 'flat'
    WHEN 'umptkin' THEN 'subject_mean' ELSE 'weighted' END AS scheme
FROM exams
"""
RESOLVE_SCHEME_SQL = SCHEME_SQL

_CTES = f"""
WITH sch AS ({SCHEME_SQL}),
la AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, exam_id, subject_id, item_no ORDER BY id DESC) AS rn
  FROM answer_rows) WHERE rn = 1),
ls AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, exam_id, subject_id ORDER BY id DESC) AS rn
  FROM sheets) WHERE rn = 1),
qd AS (SELECT exam_id, subject_id, item_no, min(answer_key) AS answer_key, min(weight) AS weight
       FROM questions GROUP BY ALL),
rt AS (SELECT exam_id, user_id,
         coalesce(arg_max(track, {{'f': lower(track), 'v': track}}) FILTER (WHERE track <> ''), 'Saintek') AS own
       FROM la GROUP BY ALL),
"""

_ANSWER_LEVEL = """
j_{s} AS (SELECT la.*, qd.answer_key, qd.weight FROM la JOIN qd USING (exam_id, subject_id, item_no)
          WHERE la.exam_id IN (SELECT exam_id FROM sch WHERE scheme = '{s}')),
s_{s} AS (SELECT exam_id, user_id, '{s}' AS scheme,
  coalesce(arg_max(track, {{'f': lower(track), 'v': track}}) FILTER (WHERE track <> ''), 'Saintek') AS track,
  {total} AS total
  FROM j_{s} GROUP BY ALL)
"""
_POINTS = "sum(CASE WHEN lower(status) = 'benar' THEN weight * 100 ELSE 0 END)"
_WEIGHTED = _ANSWER_LEVEL.format(s="weighted", total=f"CAST({_POINTS} AS DOUBLE) / 7")
_SUBJECT_MEAN = _ANSWER_LEVEL.format(
    s="subject_mean", total=f"CAST({_POINTS} AS DOUBLE) / count(DISTINCT subject_id)")
_FLAT = _ANSWER_LEVEL.format(
    s="flat", total="CAST(5 * count(*) FILTER (WHERE lower(status) = 'benar') AS DOUBLE)")
_NEGATIVE = """
r_nm AS (SELECT la.*, rt.own FROM la JOIN rt USING (exam_id, user_id)
         WHERE la.exam_id IN (SELECT exam_id FROM sch WHERE scheme = 'negative_marking')
           AND la.track <> '' AND lower(la.track) = lower(rt.own)),
j_nm AS (SELECT r_nm.*, qd.answer_key,
           (r_nm.subject_id = 51 OR coalesce(upper(trim(sb.name, ' ')) = 'TPA', false)) AS apt,
           coalesce(r_nm.answer IS NOT NULL AND qd.answer_key IS NOT NULL
                    AND lower(r_nm.answer) = lower(qd.answer_key), false) AS eq
         FROM r_nm JOIN qd USING (exam_id, subject_id, item_no) JOIN subjects sb USING (subject_id)),
s_negative_marking AS (SELECT exam_id, user_id, 'negative_marking' AS scheme, max(own) AS track,
  CAST(sum(CASE WHEN apt THEN (CASE WHEN eq THEN 1 ELSE 0 END) WHEN eq THEN 4
                WHEN answer IS NULL OR answer = '' THEN 0 ELSE -1 END) AS DOUBLE) / 360 * 1000 AS total
  FROM j_nm GROUP BY ALL)
"""
_COUNTERS = """
s_civil_service AS (SELECT exam_id, user_id, 'civil_service' AS scheme,
  coalesce(arg_max(track, {'f': lower(track), 'v': track}) FILTER (WHERE track <> ''), 'ipc') AS track,
  CAST(sum(CASE WHEN subject_id = 69 THEN coalesce(n_correct, 0) ELSE 5 * coalesce(n_correct, 0) END) AS DOUBLE) AS total
  FROM ls WHERE exam_id IN (SELECT exam_id FROM sch WHERE scheme = 'civil_service') GROUP BY ALL),
s_clamped AS (SELECT exam_id, user_id, 'clamped' AS scheme, 'ipc' AS track,
  greatest(0.0, least(1000.0,
    CAST(sum(4 * coalesce(n_correct, 0) - coalesce(n_wrong, 0)) AS DOUBLE) / 420 * 1000)) AS total
  FROM ls WHERE exam_id IN (SELECT exam_id FROM sch WHERE scheme = 'clamped') GROUP BY ALL)
"""
SCORE_CTES_SQL = _CTES + ",\n".join([_WEIGHTED, _SUBJECT_MEAN, _FLAT, _NEGATIVE, _COUNTERS])

SCORE_WEIGHTED_SQL = SCORE_CTES_SQL + "SELECT exam_id, user_id, track, total FROM s_weighted"
SCORE_SUBJECT_MEAN_SQL = SCORE_CTES_SQL + "SELECT exam_id, user_id, track, total FROM s_subject_mean"
SCORE_FLAT_SQL = SCORE_CTES_SQL + "SELECT exam_id, user_id, track, total FROM s_flat"
SCORE_NEGATIVE_MARKING_SQL = SCORE_CTES_SQL + "SELECT exam_id, user_id, track, total FROM s_negative_marking"
SCORE_CIVIL_SERVICE_SQL = SCORE_CTES_SQL + "SELECT exam_id, user_id, track, total FROM s_civil_service"
SCORE_CLAMPED_SQL = SCORE_CTES_SQL + "SELECT exam_id, user_id, track, total FROM s_clamped"
SCORE_EXAMS_BODY = """
SELECT * FROM s_weighted UNION ALL SELECT * FROM s_subject_mean UNION ALL SELECT * FROM s_flat
UNION ALL SELECT * FROM s_negative_marking UNION ALL SELECT * FROM s_civil_service
UNION ALL SELECT * FROM s_clamped
"""
SCORE_EXAMS_SQL = SCORE_CTES_SQL + SCORE_EXAMS_BODY

ATTACH_ITEMS_SQL = _CTES.rstrip().rstrip(",") + """
SELECT la.user_id, la.exam_id, la.subject_id, la.item_no, la.id, la.status, la.answer, la.track,
       qd.answer_key, qd.weight,
       (la.subject_id = 51 OR coalesce(upper(trim(sb.name, ' ')) = 'TPA', false)) AS is_aptitude
FROM la JOIN qd USING (exam_id, subject_id, item_no) JOIN subjects sb USING (subject_id)
"""

RESOLVE_TRACK_SQL = _CTES.rstrip().rstrip(",") + "\nSELECT exam_id, user_id, own AS track FROM rt"

RESTRICT_TO_TRACK_SQL = _CTES.rstrip().rstrip(",") + """
SELECT la.* FROM la JOIN rt USING (exam_id, user_id)
WHERE la.track <> '' AND lower(la.track) = lower(rt.own)
"""
