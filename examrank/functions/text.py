"""Text rules shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed from free-text exam types: tab, line feed, vertical
# tab, form feed, carriage return, the information separators, space, NEL
# and every Unicode space, line and paragraph separator.
WHITE_SPACE_CLASS = r"[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\p{Z}]"
_WS = WHITE_SPACE_CLASS


def strip_white_space(c: Column) -> Column:
    """Remove leading and trailing white space of any kind, keep inner spaces."""
    return F.regexp_replace(c, rf"^{_WS}+|{_WS}+$", "")


def blank_to_null(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def equal_ignoring_case(a: Column, b: Column) -> Column:
    """NULL-safe false: NULL equals nothing."""
    return F.coalesce(F.lower(a) == F.lower(b), F.lit(False))


def greatest_track(track: Column) -> Column:
    """Aggregate: the greatest non-empty track comparing without case, the
    greatest in binary order among values equal but for case; NULL if none."""
    candidate = F.when(
        track.isNotNull() & (track != F.lit("")),
        F.struct(F.lower(track).alias("folded"), track.alias("value")),
    )
    return F.max(candidate)["value"]


def is_correct(status: Column) -> Column:
    return F.coalesce(F.lower(status) == F.lit("benar"), F.lit(False))


def is_attempt(status: Column) -> Column:
    return F.coalesce(F.lower(status).isin("benar", "salah"), F.lit(False))
