"""Declared schemas of the exam tables.  Tables are always read with these,
never with inferred ones, so a dirty file cannot change a column's type."""

from pyspark.sql import types as T

L, I, S, D = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType()
WEIGHT = T.DecimalType(18, 10)


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SHEETS = _struct(
    ("id", L), ("user_id", L), ("exam_id", L), ("subject_id", L),
    ("answers_json", S), ("track", S),
    ("n_blank", I), ("n_wrong", I), ("n_correct", I),
)
ANSWERS = _struct(
    ("id", L), ("user_id", L), ("exam_id", L), ("subject_id", L),
    ("item_no", I), ("status", S), ("answer", S), ("track", S),
)
QUESTIONS = _struct(
    ("exam_id", L), ("subject_id", L), ("item_no", I),
    ("answer_key", S), ("weight", WEIGHT),
)
ITEM_DIFFICULTIES = _struct(("exam_id", L), ("subject_id", L), ("item_no", I), ("difficulty", D))
EXAMS = _struct(("exam_id", L), ("exam_type", S))
SUBJECTS = _struct(("subject_id", L), ("name", S))
USERS = _struct(("user_id", L), ("username", S), ("image", S))
PROFILES = _struct(("user_id", L), ("institution", S), ("province_id", L))
PROVINCES = _struct(("province_id", L), ("province_name", S))
STANDINGS = _struct(
    ("user_id", L), ("username", S), ("track", S), ("total", D),
    ("institution", S), ("province_id", L), ("rank", I),
    ("exam_id", L), ("year", I),
)
REFRESH_RESULTS = _struct(
    ("exam_id", L), ("user_id", L), ("status", S), ("total", D), ("rank", I),
)
REFRESH_REQUESTS = _struct(
    ("request_id", L), ("exam_id", L), ("user_id", L), ("exam_type", S),
)

# Flattened answers before they are given ids: one row per array element.
FLAT_ANSWERS = _struct(
    ("sheet_id", L), ("position", I), ("user_id", L), ("exam_id", L),
    ("subject_id", L), ("item_no", I), ("status", S), ("answer", S), ("track", S),
)

TABLES = {
    "sheets": SHEETS,
    "sheet_arrivals": SHEETS,
    "review_sheets": SHEETS,
    "answer_rows": ANSWERS,
    "review_answers": ANSWERS,
    "questions": QUESTIONS,
    "item_difficulties": ITEM_DIFFICULTIES,
    "exams": EXAMS,
    "subjects": SUBJECTS,
    "users": USERS,
    "profiles": PROFILES,
    "provinces": PROVINCES,
    "standings": STANDINGS,
    "refresh_requests": REFRESH_REQUESTS,
    "refresh_results": REFRESH_RESULTS,
}
