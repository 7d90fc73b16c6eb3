"""Plain-Python statements of the JSON rules, for brute-force comparison."""

import json
import re
from decimal import Decimal

INT_TEXT = re.compile(r"-?[0-9]+")


class Number(str):
    """A JSON number, as its text."""


def _reject_constant(name):
    raise ValueError(name)


def payload_state(p):
    """('missing' | 'invalid' | 'not_array' | 'array', parsed value)."""
    if p is None or p == "":
        return "missing", None
    try:
        v = json.loads(p, parse_constant=_reject_constant, parse_int=Number, parse_float=Number)
    except ValueError:
        return "invalid", None
    return ("array", v) if isinstance(v, list) else ("not_array", None)


def integral(x, bits=32):
    if isinstance(x, bool) or x is None:
        return None
    if isinstance(x, Number):
        if Decimal(x) != int(Decimal(x)):
            return None
        x = int(Decimal(x))
    elif isinstance(x, str):
        if not INT_TEXT.fullmatch(x):
            return None
        x = int(x)
    else:
        return None
    return x if -(2 ** (bits - 1)) <= x < 2 ** (bits - 1) else None


def text(x):
    if x is None or isinstance(x, (dict, list)):
        return None
    return str(x) if isinstance(x, str) else json.dumps(x)


def explode(sheet_id, user_id, exam_id, subject_id, payload):
    """Raw rows (sheet_id, position, user, exam, subject, item, status, answer, track)."""
    state, v = payload_state(payload)
    if state != "array":
        return []
    out = []
    for i, e in enumerate(v):
        if not isinstance(e, dict):
            continue
        n = integral(e.get("no_soal"))
        if n is None:
            continue
        out.append((sheet_id, i, user_id, exam_id, subject_id, n,
                    text(e.get("status")), text(e.get("jawaban")), text(e.get("peminatan"))))
    return out
