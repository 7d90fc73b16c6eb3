"""Comparing query results as bags of rows."""

import math

import duckdb
import pandas as pd

TABLES = ["sheets", "sheet_arrivals", "answer_rows", "questions", "exams", "subjects", "review_answers",
          "users", "profiles", "provinces", "standings", "refresh_requests"]


def duck(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con.sql(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if type(v).__name__ == "Decimal":
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def rows(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].astype(object).itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else v)) for v in row)


def same_rows(got: list[tuple], want: list[tuple], rel=1e-9) -> str | None:
    """None when the bags are equal (floats within ``rel``), else a message."""
    if len(got) != len(want):
        return f"row counts differ: {len(got)} vs {len(want)}"
    g, w = sorted(got, key=_key), sorted(want, key=_key)
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return f"{a} != {b}"
                elif not math.isclose(x, y, rel_tol=rel, abs_tol=1e-9):
                    return f"{a} != {b}"
            elif x != y:
                return f"{a} != {b}"
    return None
