"""Flattening and auditing JSON answer sheets against a plain-Python version."""

import pytest
from pyspark.sql import functions as F

from examrank import schemas
from examrank.functions import payload as P
from examrank.operators import flatten as FL
from examrank.operators.versions import latest_sheets
from examrank.sources.tables import TableFolder
from tests import brute
from tests.compare import rows, same_rows
from tests.conftest import data_dir

# Made-up payloads covering the rules' corner cases.
EDGE_PAYLOADS = [
    '[{"no_soal":"2","jawaban":0}]',
    '[{"no_soal":1},null,{"no_soal":3}]',
    '[{"no_soal":1},5]',
    '[{"no_soal":1.5},{"no_soal":"x"},{"no_soal":7.0},{"no_soal":true}]',
    "[]", '{"no_soal":1}', "null", "7",
    None, "", '[{"no_soal":1', "[{'no_soal':1}]", "   ", "\t[]\n",
    '[{"no_soal":1}] x', '[{"no_soal":1}]]', '{"a":1}}', '[1],2',
    '[{"no_soal":1,"no_soal":2}]',
    '[{"no_soal":1,"jawaban":"say \\"hi\\"","status":"Benar","peminatan":null}]',
    '[{"no_soal":1,"jawaban":{"x":1},"status":[1],"peminatan":""}]',
    '[{"no_soal":"01"},{"no_soal":" 3"},{"no_soal":-4},{"no_soal":99999999999}]',
    '[{"no_soal":1,"status":7.0,"jawaban":1.50,"peminatan":1e2},{"no_soal":2,"jawaban":-0.0,"status":' + "9" * 50 + "}]",
    '[{"no_soal":3,"jawaban":"C7 \\\\","status":"-1 \\" 2","peminatan":true}]', '[{"no_soal":4,"jawaban":"' + "\\n" * 50000 + '","status":0}]',
    "[01]", "[1.]", "[-]", "[1 2]", "[.5]", "[+1]", "[1e]", "-5", '"7"', '[1],["', '["', "[" * 900 + "1" + "]" * 900,
    '[NaN]', ' []', '[{"no_soal":1e0}]',
]


@pytest.fixture(scope="module")
def edge_sheets(spark):
    data = [(i + 1, 10 + i % 3, 1, 5, p, "Saintek" if i % 2 else None, 0, 0, 0)
            for i, p in enumerate(EDGE_PAYLOADS)]
    return spark.createDataFrame(data, schemas.SHEETS)


def _expected_explode(pdf):
    out = []
    for r in pdf.itertuples():
        out += brute.explode(r.id, r.user_id, r.exam_id, r.subject_id, r.answers_json)
    return out


def test_edge_payload_states(spark, edge_sheets):
    got = {r.id: (r.payload_state, r.n_elements, r.n_usable) for r in FL.validate_sheets(edge_sheets).collect()}
    for i, p in enumerate(EDGE_PAYLOADS):
        state, v = brute.payload_state(p)
        usable = None if v is None else len([e for e in v if isinstance(e, dict)
                                             and brute.integral(e.get("no_soal")) is not None])
        assert got[i + 1] == (state, None if v is None else len(v), usable), p


def test_edge_explode(spark, edge_sheets):
    got = FL.explode_answers(edge_sheets).toPandas()
    want = _expected_explode(edge_sheets.toPandas())
    assert same_rows(rows(got, got.columns), want) is None


def test_edge_specific_values(spark, edge_sheets):
    ex = {(r.sheet_id, r.position): r for r in FL.explode_answers(edge_sheets).collect()}
    assert ex[(1, 0)].item_no == 2 and ex[(1, 0)].answer == "0"
    assert sorted(p for (s, p) in ex if s == 2) == [0, 2]
    assert [ex[k].item_no for k in sorted(ex) if k[0] == 4] == [7]
    assert ex[(19, 0)].item_no == 2
    assert not any(k[0] in (15, 16, 17, 18) for k in ex)
    rej = {r.sheet_id for r in FL.rejected_sheets(edge_sheets).collect()}
    assert {11, 12, 13, 15, 16, 17, 18} <= rej and not {9, 10, 14} & rej


def test_numbers_keep_their_text(spark):
    """Made-up answers that are numbers."""
    texts = ["7.0", "1.50", "1e2", "-0.0", "9" * 50]
    payload = "[" + ",".join(f'{{"no_soal":{i}.0,"jawaban":{t},"status":"{t}"}}' for i, t in enumerate(texts)) + "]"
    sheet = spark.createDataFrame([(1, 1, 1, 1, payload, "", 0, 0, 0)], schemas.SHEETS)
    assert [(r.item_no, r.answer, r.status) for r in FL.explode_answers(sheet).orderBy("position").collect()] == \
        [(i, t, t) for i, t in enumerate(texts)]


def test_clean_answers(spark, edge_sheets):
    cleaned = {(r.sheet_id, r.position): r for r in FL.flatten_sheets(edge_sheets).collect()}
    r = cleaned[(20, 0)]
    assert (r.status, r.answer, r.track) == ("Benar", "say hi", "Saintek")
    r = cleaned[(21, 0)]
    assert (r.status, r.answer, r.track) == ("", "", "")
    assert all(v is not None for row in cleaned.values() for v in row)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_explode_matches_python(spark, folder):
    sheets = TableFolder(spark, data_dir(folder))["sheets"]
    latest = latest_sheets(sheets)
    got = FL.explode_answers(latest).toPandas()
    assert same_rows(rows(got, got.columns), _expected_explode(latest.toPandas())) is None


@pytest.mark.parametrize("folder", ["odd"])
def test_single_explode_takes_element_subject(spark, folder):
    sheets = TableFolder(spark, data_dir(folder))["sheets"]
    latest = latest_sheets(sheets)
    pdf = latest.toPandas()
    want = []
    for r in pdf.itertuples():
        state, v = brute.payload_state(r.answers_json)
        if state != "array":
            continue
        for i, e in enumerate(v):
            if not isinstance(e, dict) or brute.integral(e.get("no_soal")) is None:
                continue
            subj = brute.integral(e.get("id_mapel"), bits=64)
            tr = brute.text(e.get("peminatan"))
            tr = tr if tr not in (None, "") else (r.track if r.track is not None else "")
            want.append((r.id, i, r.user_id, r.exam_id, r.subject_id if subj is None else subj,
                         brute.integral(e.get("no_soal")),
                         (brute.text(e.get("status")) or "").replace('"', ""),
                         (brute.text(e.get("jawaban")) or "").replace('"', ""), tr.replace('"', "")))
    got = FL.explode_answers_single(latest).toPandas()
    assert same_rows(rows(got, got.columns), want) is None


def test_audit_verdicts(spark):
    # Sheets and exams made up for the test, one per verdict.
    sheets = spark.createDataFrame([
        (1, 1, 10, 1, "[]", "", 0, 0, 0), (2, 1, 11, 1, "[{", "", 0, 0, 0),
        (3, 1, 11, 2, None, "", 0, 0, 0), (4, 2, 12, 1, "{}", "", 0, 0, 0),
        (5, 2, 99, 1, "[]", "", 0, 0, 0)], schemas.SHEETS)
    exams = spark.createDataFrame([(10, "tka"), (11, None), (12, ""), (13, "skd")], schemas.EXAMS)
    got = {r.exam_id: (r.n_latest, r.n_valid, r.verdict) for r in FL.audit_sheets(sheets, exams).collect()}
    assert got == {10: (1, 1, "ok"), 11: (2, 0, "no_valid_answers"), 12: (1, 1, "ok"), 13: (0, 0, "no_data")}


@pytest.mark.parametrize("folder", ["odd"])
def test_validate_matches_python(spark, folder):
    sheets = TableFolder(spark, data_dir(folder))["sheets"]
    got = {r.id: (r.payload_state, r.n_elements, r.n_usable, r.is_latest)
           for r in FL.validate_sheets(sheets).collect()}
    pdf = sheets.toPandas()
    latest_ids = set(latest_sheets(sheets).toPandas().id)
    for r in pdf.itertuples():
        state, v = brute.payload_state(r.answers_json)
        usable = None if v is None else len([e for e in v if isinstance(e, dict)
                                             and brute.integral(e.get("no_soal")) is not None])
        assert got[r.id] == (state, None if v is None else len(v), usable, r.id in latest_ids), r.id


def test_members_of_plain_payloads_are_read_by_one_cast(spark):
    """Reading members one by one takes twice the time; only payloads with nested members or odd numbers need it."""
    raw = FL.explode_answers(spark.createDataFrame([(1, 1, 1, 5, "[]", None, 0, 0, 0)], schemas.SHEETS).repartition(1))
    assert "StructField(no_soal,StringType" in raw._jdf.queryExecution().optimizedPlan().toString()


def test_plain_payloads_are_read_by_one_parse(spark):
    """Payloads made up for the test.  One parse reads plain arrays, and never reads anything in another way than two do."""
    plain = ['[{"no_soal":1,"status":"benar","jawaban":7}]', " [ ] ", '[null,{"no_soal":"2","no_soal":3}]', '[{"status":true},{}]']
    other = ['[{"no_soal":1}] x', '[{"no_soal":1}],[{"no_soal":2}]', '[{"no_soal":1}]]', '[1,{"no_soal":1}]', '["",{"no_soal":1}]', "null", "{}", "", None,
             '[{"no_soal":1,"status":{"a":1}}]', '[{"no_soal":1.0}]', "[{'no_soal':1}]", '[{"no_soal":01}]', "[[],[]]", '[],[{"no_soal":"0"}]']
    names = ("no_soal", "status", "jawaban")
    p = F.col("p")
    read = spark.createDataFrame([(x,) for x in plain + other], "p string").select(
        "p", P.plain_members(p, names).alias("once"), P.members(p, P.opened(p), names[:1], names[1:]).alias("twice")).collect()
    assert all(r.once == r.twice for r in read if r.p in plain) and all(r.once is None for r in read if r.p not in plain)
