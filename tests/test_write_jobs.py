"""Jobs that write the store, checked against plain DuckDB/pandas statements."""

import pandas as pd
import pytest

from examrank import jobs
from examrank.operators import flatten as FL
from examrank.operators import versions as V
from examrank.plans import batch as B
from examrank.plans import publish as PB
from tests.compare import duck, rows, same_rows
from tests.conftest import data_dir

CONTENT = ["user_id", "exam_id", "subject_id", "item_no", "status", "answer", "track"]
FOLDER = "odd"


@pytest.fixture(scope="module")
def d():
    return data_dir(FOLDER)


def _exam_ids(spark, d):
    return [r[0] for r in duck("SELECT exam_id FROM exams", d).itertuples(index=False)]


def test_replace_exam(spark, d):
    out = jobs.replace_exam(spark, d).toPandas()
    listed = _exam_ids(spark, d)
    kept = duck(f"SELECT * FROM answer_rows WHERE exam_id NOT IN ({','.join(map(str, listed))})", d)
    sheets = jobs.tables(spark, d)["sheets"]
    fresh = FL.flatten_sheets(V.latest_sheets(sheets.where(sheets.exam_id.isin(listed)))).toPandas()
    got_kept = out[~out.exam_id.isin(listed)]
    assert same_rows(rows(got_kept, ["id"] + CONTENT), rows(kept, ["id"] + CONTENT)) is None
    got_new = out[out.exam_id.isin(listed)]
    assert same_rows(rows(got_new, CONTENT), rows(fresh, CONTENT)) is None
    assert out.id.is_unique


def test_replace_is_idempotent_apart_from_ids(spark, d):
    store = jobs.open_store(spark, d)
    ids = PB.exam_id_list(store["exams"])
    PB.replace_exam(store, ids)
    once = store["answer_rows"].toPandas()
    PB.replace_exam(store, ids)
    twice = store["answer_rows"].toPandas()
    assert same_rows(rows(once, CONTENT), rows(twice, CONTENT)) is None


def test_replace_ids_follow_positions(spark, d):
    store = jobs.open_store(spark, d)
    sheets = store["sheets"]
    flat = FL.flatten_sheets(V.latest_sheets(sheets)).checkpoint()
    top = store.max_id("answer_rows")
    numbered = PB.number_flat_rows(flat, store, "answer_rows")
    pdf = flat.toPandas().assign(id=numbered.toPandas()["id"].values)
    assert pdf.id.is_unique and pdf.id.min() > top
    assert (pdf.sort_values(["sheet_id", "position"]).id.diff().dropna() > 0).all()
    again = PB.number_flat_rows(flat, store, "answer_rows").toPandas()
    assert again.id.min() > pdf.id.max()


def test_ingest_exam(spark, d):
    store = jobs.open_store(spark, d)
    report = B.ingest_exam(store, store["exams"]).toPandas()
    audit = FL.audit_sheets(jobs.tables(spark, d)["sheets"], jobs.tables(spark, d)["exams"]).toPandas()
    merged = report.merge(audit, on="exam_id")
    assert (merged.source_rows == merged.n_latest).all() and (merged.valid_json_rows == merged.n_valid).all()
    assert (merged.verdict_x == merged.verdict_y).all()
    ok = list(report[report.verdict == "ok"].exam_id)
    out = store["answer_rows"].toPandas()
    src = duck("SELECT * FROM answer_rows", d)
    assert same_rows(rows(out[~out.exam_id.isin(ok)], ["id"] + CONTENT),
                     rows(src[~src.exam_id.isin(ok)], ["id"] + CONTENT)) is None
    inserted = out[out.exam_id.isin(ok)].groupby("exam_id").size().to_dict()
    for r in report.itertuples():
        assert r.inserted == (inserted.get(r.exam_id, 0) if r.verdict == "ok" else 0)


def test_merge_sheet_arrivals(spark, d):
    out = jobs.merge_sheet_arrivals(spark, d).toPandas()
    want = duck("""SELECT * FROM sheets UNION ALL SELECT * FROM (
        SELECT DISTINCT ON (id) * FROM sheet_arrivals WHERE id NOT IN (SELECT id FROM sheets))""", d)
    assert same_rows(rows(out, out.columns), rows(want, out.columns)) is None


def test_merge_twice_and_in_pieces(spark, d):
    store = jobs.open_store(spark, d)
    arr = store["sheet_arrivals"]
    PB.merge_sheet_arrivals(store, arr.where("id % 2 = 0"))
    PB.merge_sheet_arrivals(store, arr.where("id % 2 = 1"))
    PB.merge_sheet_arrivals(store, arr)
    out = store["sheets"].toPandas()
    assert out.id.is_unique
    assert len(out) == duck("SELECT count(DISTINCT id) FROM (SELECT id FROM sheets UNION ALL "
                            "SELECT id FROM sheet_arrivals)", d).iloc[0, 0]


def test_review_tables(spark, d):
    listed = _exam_ids(spark, d)
    ids = ",".join(map(str, listed))
    deleted = jobs.delete_review_answers(spark, d, [500]).toPandas()
    want = duck("SELECT * FROM review_answers WHERE exam_id <> 500", d)
    assert same_rows(rows(deleted, deleted.columns), rows(want, deleted.columns)) is None

    appended = jobs.append_review_answers(spark, d, [500]).toPandas()
    base = duck("SELECT * FROM review_answers", d)
    copies = duck("SELECT * FROM answer_rows WHERE exam_id = 500", d)
    assert len(appended) == len(base) + len(copies) and appended.id.is_unique
    assert same_rows(rows(appended[appended.id.isin(base.id)], appended.columns),
                     rows(base, appended.columns)) is None
    new = appended[~appended.id.isin(base.id)]
    assert same_rows(rows(new, CONTENT), rows(copies, CONTENT)) is None

    sheets = jobs.publish_review_sheets(spark, d).toPandas()
    want = duck(f"SELECT * FROM ({V.LATEST_SHEETS_SQL}) WHERE exam_id IN ({ids})", d)
    assert same_rows(rows(sheets, sheets.columns), rows(want, sheets.columns)) is None

    answers = jobs.publish_review_answers(spark, d).toPandas()
    other = duck(f"SELECT * FROM review_answers WHERE exam_id NOT IN ({ids})", d)
    latest = duck(f"SELECT * FROM ({V.LATEST_ANSWERS_SQL}) WHERE exam_id IN ({ids})", d)
    assert same_rows(rows(answers[~answers.exam_id.isin(listed)], answers.columns),
                     rows(other, answers.columns)) is None
    assert same_rows(rows(answers[answers.exam_id.isin(listed)], CONTENT), rows(latest, CONTENT)) is None
    assert answers.id.is_unique


def test_append_twice_doubles(spark, d):
    store = jobs.open_store(spark, d)
    n0 = store["review_answers"].count()
    PB.append_review_answers(store, [500])
    n1 = store["review_answers"].count()
    PB.append_review_answers(store, [500])
    n2 = store["review_answers"].count()
    assert n2 - n1 == n1 - n0 and store["review_answers"].select("id").distinct().count() == n2


def test_replace_users(spark, d):
    out = jobs.replace_users(spark, d).toPandas()
    keys = duck("SELECT DISTINCT exam_id, user_id FROM refresh_requests "
                "WHERE exam_id IS NOT NULL AND user_id IS NOT NULL", d)
    kset = set(map(tuple, keys.values.tolist()))
    src = duck("SELECT * FROM answer_rows", d)

    def is_key(df):
        return [(e, u) in kset for e, u in zip(df.exam_id, df.user_id)]

    assert same_rows(rows(out[[not k for k in is_key(out)]], out.columns),
                     rows(src[[not k for k in is_key(src)]], out.columns)) is None
    t = jobs.tables(spark, d)
    parsed = PB.single_answer_rows(t["sheets"], t["refresh_requests"].where("exam_id is not null and user_id is not null")).toPandas()
    assert same_rows(rows(out[is_key(out)], CONTENT), rows(parsed, CONTENT)) is None
    assert out.id.is_unique


def test_process_exam_rerun_equals_clean_run(spark, d):
    clean = jobs.exam_rankings(spark, d).toPandas()
    for stop_after in ("questions", "review_answers", "review_sheets"):
        store = jobs.open_store(spark, d)

        class Stop(Exception):
            pass

        def stop(table, stop_after=stop_after):
            if table == stop_after:
                raise Stop()

        with pytest.raises(Stop):
            B.process_exam(store, store["exams"], after_write=stop)
        B.process_exam(store, store["exams"])
        out = store["standings"].join(store["exams"].select("exam_id"), "exam_id", "left_semi").toPandas()
        assert same_rows(rows(out, out.columns), rows(clean, out.columns)) is None


def _expected_statuses(d):
    """Statuses of refresh requests from the written rules, in plain Python."""
    from tests import brute
    req = duck("SELECT * FROM refresh_requests", d)
    sheets = duck(V.LATEST_SHEETS_SQL, d)
    all_pairs = set(map(tuple, duck("SELECT DISTINCT exam_id, user_id FROM sheets", d).values.tolist()))
    users = set(duck("SELECT user_id FROM users", d).user_id)
    parsed, rejected = set(), set()
    for r in sheets.itertuples():
        state, v = brute.payload_state(r.answers_json)
        if state == "invalid":
            rejected.add((r.exam_id, r.user_id))
        if state == "array" and any(isinstance(e, dict) and brute.integral(e.get("no_soal")) is not None
                                    for e in v):
            parsed.add((r.exam_id, r.user_id))
    out = {}
    for r in req.itertuples():
        e, u = r.exam_id, r.user_id
        if pd.isna(e) or pd.isna(u):
            out[r.request_id] = "invalid_request"
        elif (e, u) not in all_pairs:
            out[r.request_id] = "not_attempted"
        elif (e, u) not in parsed and (e, u) in rejected:
            out[r.request_id] = "invalid_answers"
        elif (e, u) not in parsed:
            out[r.request_id] = "not_attempted"
        else:
            out[r.request_id] = None  # scored or not, known user or not: checked below
    return out
