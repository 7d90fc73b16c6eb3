"""Marking schemes and how a free-text exam type maps to one."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from examrank.functions.text import strip_white_space

WEIGHTED = "weighted"            # default: weighted sum over 7
SUBJECT_MEAN = "subject_mean"    # umptkin: weighted sum over subjects taken
FLAT = "flat"                    # tka: five per correct answer
NEGATIVE_MARKING = "negative_marking"  # um ugm: +4 / 0 / -1 against the key
CIVIL_SERVICE = "civil_service"  # kedinasan, cpns, skd: sheet counters
CLAMPED = "clamped"              # simak ui: counters scaled and clamped

SCHEMES = (WEIGHTED, SUBJECT_MEAN, FLAT, NEGATIVE_MARKING, CIVIL_SERVICE, CLAMPED)

# Normalized exam types (trimmed, lower case) and the scheme each selects.
# Any other type, NULL and '' included, is scored by the weighted scheme.
TYPE_TO_SCHEME = {
    "kedinasan": CIVIL_SERVICE,
    "cpns": CIVIL_SERVICE,
    "skd": CIVIL_SERVICE,
    "simak ui": CLAMPED,
    "um ugm": NEGATIVE_MARKING,
    "tka": FLAT,
    "umptkin": SUBJECT_MEAN,
}

# Schemes that read the sheet counters instead of the answers.
COUNTER_SCHEMES = (CIVIL_SERVICE, CLAMPED)


def scheme_of(exam_type: Column) -> Column:
    """Scheme name for a free-text exam type column."""
    norm = F.lower(strip_white_space(exam_type))
    expr = None
    for type_name, scheme in TYPE_TO_SCHEME.items():
        cond = norm == F.lit(type_name)
        expr = F.when(cond, F.lit(scheme)) if expr is None else expr.when(cond, F.lit(scheme))
    return expr.otherwise(F.lit(WEIGHTED))
