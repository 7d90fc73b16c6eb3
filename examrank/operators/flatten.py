"""Flattening and auditing the JSON answer sheets.

Each latest valid sheet's answer array becomes one row per usable element,
with its 0-based ``position`` among all elements.  Everything runs inside
JVM expressions (VARIANT parsing, ``posexplode``, ``variant_get``), so the
flattening stays in whole-stage code generation and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examrank.functions import payload as P
from examrank.operators.versions import SHEET_KEY, is_latest_flag, latest_sheets

FLAT_COLUMNS = ("sheet_id", "position", "user_id", "exam_id", "subject_id",
                "item_no", "status", "answer", "track")


def read_payloads(latest: DataFrame, element_subject: bool = False) -> DataFrame:
    """Every element of each sheet's array with its raw values, and ``valid``: is the payload JSON?

    A sheet without elements has one row, so a sheet's first row (``position``
    NULL or 0) stands for the sheet.  ``item_no`` is NULL where the element is
    not usable.  With ``element_subject`` the subject is the element's
    ``id_mapel`` when integral."""
    integers = ("no_soal", "id_mapel") if element_subject else ("no_soal",)
    texts = ("status", "jawaban", "peminatan")
    payload, plain = F.col("answers_json"), F.col("_plain")
    # Nearly all payloads are plain; only the others are opened.
    opened = latest.select(
        F.col("id").alias("sheet_id"), "user_id", "exam_id", "subject_id", F.col("track").alias("sheet_track"),
        "answers_json", P.plain_members(payload, (*integers, *texts)).alias("_plain")).withColumn(
        "_value", F.when(plain.isNull(), P.opened(payload)))
    elements = F.coalesce(plain, P.members(payload, F.col("_value"), integers, texts))
    # The outer explode keeps Catalyst from copying the parse into an inferred filter.
    each = opened.select("sheet_id", "user_id", "exam_id", "subject_id", "sheet_track", (plain.isNotNull() | F.col("_value").isNotNull()).alias("valid"),
                         F.posexplode_outer(elements).alias("position", "element"))
    subject = F.col("subject_id")
    if element_subject:
        subject = F.coalesce(P.integer_in(F.col("element.id_mapel"), "bigint"), subject)
    return each.select("sheet_id", F.col("position").cast("int").alias("position"), "user_id", "exam_id", subject.alias("subject_id"),
                       P.integer_in(F.col("element.no_soal")).alias("item_no"), F.col("element.status").alias("status"),
                       F.col("element.jawaban").alias("answer"), F.col("element.peminatan").alias("track"), "sheet_track", "valid")


def _raw_rows(latest: DataFrame, element_subject: bool = False) -> DataFrame:
    """Usable elements with their raw values."""
    return read_payloads(latest, element_subject).where(F.col("item_no").isNotNull())


def cleaned(raw: DataFrame) -> DataFrame:
    """Blanks for missing status and answer, inherited track, no quotes."""
    element_track = F.col("track")
    track = (
        F.when(element_track.isNotNull() & (element_track != ""), element_track)
        .when(F.col("sheet_track").isNotNull(), F.col("sheet_track"))
        .otherwise(F.lit(""))
    )

    def unquote(c):
        return F.replace(c, F.lit('"'), F.lit(""))

    return raw.select(
        "sheet_id", "position", "user_id", "exam_id", "subject_id", "item_no",
        unquote(F.coalesce("status", F.lit(""))).alias("status"),
        unquote(F.coalesce("answer", F.lit(""))).alias("answer"),
        unquote(track).alias("track"),
    )


def explode_answers(latest: DataFrame) -> DataFrame:
    """One raw row per usable element of each valid sheet in ``latest``.

    User, exam and subject come from the sheet.  status, answer and track are
    the element's values as text (NULL when missing, null or nested)."""
    return _raw_rows(latest).select(*FLAT_COLUMNS)


def clean_answers(raw: DataFrame, sheets: DataFrame) -> DataFrame:
    """Normalize :func:`explode_answers` rows as the answer table stores them.

    ``sheets`` supplies each row's sheet track.  Pipelines use
    :func:`flatten_sheets`, which does the same without a join."""
    sheet_tracks = sheets.select(F.col("id").alias("sheet_id"),
                                 F.col("track").alias("sheet_track"))
    return cleaned(raw.join(sheet_tracks, "sheet_id", "left"))


def flatten_sheets(latest: DataFrame) -> DataFrame:
    """Cleaned answer rows of the valid sheets in ``latest`` (batch rules):
    explode and clean fused, with no join back to the sheets."""
    return cleaned(_raw_rows(latest))


def explode_answers_single(latest: DataFrame) -> DataFrame:
    """Single-candidate flattening: the subject is the element's ``id_mapel``
    when integral, else the sheet's; rows come out cleaned.  NULL and ''
    payloads read as empty arrays, invalid ones give no rows."""
    return cleaned(_raw_rows(latest, element_subject=True))


def rejected_sheets(latest: DataFrame) -> DataFrame:
    """Latest sheets whose payload is present but not strict JSON."""
    pj = F.col("answers_json")
    return latest.where(~P.is_blank(pj) & ~P.is_valid(pj)).select(
        F.col("id").alias("sheet_id"), "user_id", "exam_id", "subject_id",
        F.lit("invalid_json").alias("reason"),
    )


def validate_sheets(sheets: DataFrame) -> DataFrame:
    """Every sheet row: payload state, element counts and currency.

    Payloads are read before the sheets are shuffled, so only the findings travel."""
    read = sheets.withColumn("_value", P.opened(F.col("answers_json"))).select(
        "id", *SHEET_KEY, P.state(F.col("answers_json"), F.col("_value")).alias("payload_state"), P.elements_of(F.col("_value")).alias("_elements"))
    usable = F.filter("_elements", lambda e: P.integral(P.field(e, "no_soal"), "int").isNotNull())
    is_array = F.col("payload_state") == P.ARRAY
    found = read.select("id", *SHEET_KEY, "payload_state", F.when(is_array, F.size("_elements")).alias("n_elements"),
                        F.when(is_array, F.size(usable)).alias("n_usable"))
    return is_latest_flag(found).select("id", "payload_state", "n_elements", "n_usable", "is_latest")


def audit_sheets(sheets: DataFrame, exams: DataFrame) -> DataFrame:
    """Per exam in ``exams``: latest sheets, valid payloads and a verdict."""
    checked = sheets.join(exams.select("exam_id"), "exam_id", "left_semi").select(
        "id", *SHEET_KEY, P.is_valid(F.col("answers_json")).alias("valid"))
    return audit_counts(latest_sheets(checked), exams)


def audit_counts(latest: DataFrame, exams: DataFrame) -> DataFrame:
    """The audit from one row per latest sheet: ``exam_id`` and ``valid``."""
    listed = exams.select("exam_id").distinct()
    counts = latest.groupBy("exam_id").agg(F.count(F.lit(1)).alias("n_latest"), F.count_if("valid").alias("n_valid"))
    out = listed.join(counts, "exam_id", "left").select(
        "exam_id",
        F.coalesce("n_latest", F.lit(0)).cast("bigint").alias("n_latest"),
        F.coalesce("n_valid", F.lit(0)).cast("bigint").alias("n_valid"),
    )
    verdict = (F.when(F.col("n_latest") == 0, "no_data")
               .when(F.col("n_valid") == 0, "no_valid_answers")
               .otherwise("ok"))
    return out.withColumn("verdict", verdict)
