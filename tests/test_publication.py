"""Published versions: a reader stays with the version it opened."""

from examrank import jobs
from examrank.plans import batch
from examrank.plans import publication as PUB
from examrank.plans import publish as PB
from tests.compare import rows, same_rows
from tests.conftest import data_dir


def same_table(got, want):
    got, want = got.toPandas(), want.toPandas()
    return same_rows(rows(got, want.columns), rows(want, want.columns)) is None


def test_readers_keep_their_version(spark):
    store = jobs.open_store(spark, data_dir("odd"))
    source = jobs.tables(spark, data_dir("odd"))
    before = PUB.open_reader(store)
    report = {(r.exam_id, r.table_name): r.rows for r in PUB.publish_exam_atomically(store, store["exams"]).collect()}
    after = PUB.open_reader(store)
    assert after.version() == before.version() + 1  # one version for all tables
    PB.delete_review_answers(store, [500])
    assert all(same_table(before[name], source[name]) for name in ("answer_rows", "questions", "standings", "review_answers"))
    assert before["review_sheets"].count() == 0
    assert store["review_answers"].where("exam_id = 500").count() == 0 < after["review_answers"].where("exam_id = 500").count()
    for name in PUB.PUBLISHED_TABLES:
        assert {e: n for (e, t), n in report.items() if t == name} == \
            {r.exam_id: r["count"] for r in after[name].join(store["exams"], "exam_id", "left_semi").groupBy("exam_id").count().collect()}


def test_published_standings(spark):
    d = data_dir("odd")
    seen = jobs.published_standings(spark, d)
    listed = jobs.tables(spark, d)["exams"].select("exam_id")
    stored = jobs.tables(spark, d)["standings"]
    columns = stored.columns
    assert same_table(seen.where("reader = 'before'").select(*columns), stored)
    after = seen.where("reader = 'after'").select(*columns)
    assert same_table(after.join(listed, "exam_id", "left_anti").select(*columns), stored.join(listed, "exam_id", "left_anti").select(*columns))
    assert same_table(after.join(listed, "exam_id", "left_semi").select(*columns), jobs.ingest_and_process(spark, d).select(*columns))


def test_announcing_one_exam_leaves_the_others(spark):
    d = data_dir("odd")
    board = jobs.announce_exams(spark, d, [500])
    want = jobs.ingest_and_process(spark, d).where("exam_id = 500").toPandas()
    got = board.toPandas()
    assert set(got.exam_id) == {500}
    known = set(jobs.tables(spark, d)["users"].toPandas().user_id)
    assert sorted(zip(got.user_id, got["rank"])) == sorted((u, r) for u, r in zip(want.user_id, want["rank"]) if u in known)


def test_latest_sheets_are_found_once_for_a_publication(spark, monkeypatch):
    """The answers come from the review sheets of the same publication."""
    def again(sheets):
        raise AssertionError("the latest sheets are known already")

    monkeypatch.setattr(batch, "latest_sheets", again)
    store = jobs.open_store(spark, data_dir("sf0.001"))
    batch.ingest_and_process(store, store["exams"])
    assert store["review_sheets"].count() == jobs.publish_review_sheets(spark, data_dir("sf0.001")).count() > 0
