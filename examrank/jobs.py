"""Runnable jobs over a folder of exam tables (one ``<name>.parquet`` each).

Every job takes ``(spark, tables_dir)`` and returns a DataFrame.  Jobs that
write open a fresh :class:`~examrank.sources.store.ExamStore` under the
session's ``spark.checkpoint.dir``, seeded lazily from ``tables_dir`` (which
is only ever read), do their writes there and return what they read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examrank.operators import ability as AB
from examrank.operators import flatten as FL
from examrank.operators import ranking as RK
from examrank.operators import scoring as SC
from examrank.operators import versions as V
from examrank.operators import weighting as WT
from examrank.plans import batch as B
from examrank.plans import erasure as ER
from examrank.plans import publication as PUB
from examrank.plans import publish as PB
from examrank.plans import refresh as RF
from examrank.plans import reports as RP
from examrank.session import checkpoint_dir
from examrank.sources.store import ExamStore
from examrank.sources.tables import TableFolder, scan_exam as _scan_exam
from examrank.streaming import refresh_stream as ST


def tables(spark: SparkSession, tables_dir: str) -> TableFolder:
    return TableFolder(spark, tables_dir)


def open_store(spark: SparkSession, tables_dir: str | None) -> ExamStore:
    """A fresh store in the shared working folder, seeded from ``tables_dir`` if given."""
    root = f"{checkpoint_dir(spark).rstrip('/')}/examrank-store-{uuid.uuid4().hex}"
    return ExamStore(spark, root, source=tables_dir)


# --- versions, flattening, audit -------------------------------------------------

def latest_sheets(spark, tables_dir):
    """Current version of every answer sheet."""
    return V.latest_sheets(tables(spark, tables_dir)["sheets"])


def latest_answers(spark, tables_dir):
    """Current version of every stored answer."""
    return V.latest_answers(tables(spark, tables_dir)["answer_rows"])


def latest_review_answers(spark, tables_dir):
    """Current version of every review answer."""
    return V.latest_answers(tables(spark, tables_dir)["review_answers"])


def explode_answers(spark, tables_dir):
    """Raw answer rows of every latest valid sheet."""
    return FL.explode_answers(V.latest_sheets(tables(spark, tables_dir)["sheets"]))


def clean_answers(spark, tables_dir):
    """Answer rows as the answer table stores them."""
    return FL.flatten_sheets(V.latest_sheets(tables(spark, tables_dir)["sheets"]))


def explode_answers_single(spark, tables_dir):
    """Single-candidate answer rows of every latest sheet."""
    return FL.explode_answers_single(V.latest_sheets(tables(spark, tables_dir)["sheets"]))


def rejected_sheets(spark, tables_dir):
    """Latest sheets whose payload is present but not valid JSON."""
    return FL.rejected_sheets(V.latest_sheets(tables(spark, tables_dir)["sheets"]))


def audit_sheets(spark, tables_dir):
    """Per-exam readiness verdict before ingesting."""
    t = tables(spark, tables_dir)
    return FL.audit_sheets(t["sheets"], t["exams"])


def validate_sheets(spark, tables_dir):
    """Payload state, element counts and currency of every sheet row."""
    return FL.validate_sheets(tables(spark, tables_dir)["sheets"])


def scan_exam(spark, tables_dir, exam_ids, user_ids=None):
    """Sheets of chosen exams (and users), every version."""
    return _scan_exam(tables(spark, tables_dir)["sheets"], exam_ids, user_ids)


# --- schemes and scoring -----------------------------------------------------------

def resolve_scheme(spark, tables_dir):
    """Marking scheme of every exam."""
    return SC.resolve_scheme(tables(spark, tables_dir)["exams"])


def score_weighted(spark, tables_dir):
    """Default scheme: weights of correctly answered items × 100, summed, over 7."""
    t = tables(spark, tables_dir)
    return SC.score_weighted(t["exams"], t["answer_rows"], t["questions"])


def score_subject_mean(spark, tables_dir):
    """umptkin scheme: the weighted sum divided by the subjects each candidate took."""
    t = tables(spark, tables_dir)
    return SC.score_subject_mean(t["exams"], t["answer_rows"], t["questions"])


def score_flat(spark, tables_dir):
    """tka scheme: five points per correct answer to a known item."""
    t = tables(spark, tables_dir)
    return SC.score_flat(t["exams"], t["answer_rows"], t["questions"])


def score_negative_marking(spark, tables_dir):
    """um ugm scheme: answers in the candidate's track re-marked +4 / 0 / -1 against the key."""
    t = tables(spark, tables_dir)
    return SC.score_negative_marking(t["exams"], t["answer_rows"], t["questions"], t["subjects"])


def score_civil_service(spark, tables_dir):
    """Civil-service scheme: five per correct answer from the sheet counters."""
    t = tables(spark, tables_dir)
    return SC.score_civil_service(t["exams"], t["sheets"])


def score_clamped(spark, tables_dir):
    """simak ui scheme: 4 × correct − wrong from the counters, scaled to 1000 and clamped."""
    t = tables(spark, tables_dir)
    return SC.score_clamped(t["exams"], t["sheets"])


def score_exams(spark, tables_dir):
    """Every exam scored under its own scheme with stored weights."""
    t = tables(spark, tables_dir)
    return SC.score_exams(t["exams"], t["sheets"], t["answer_rows"], t["questions"], t["subjects"])


def score_users_single(spark, tables_dir):
    """Requested candidates scored under single-candidate rules."""
    t = tables(spark, tables_dir)
    return RF.score_users_single(t["refresh_requests"], t["sheets"], t["questions"], t["subjects"])


def attach_items(spark, tables_dir):
    """Latest answers with their answer key, weight and aptitude flag."""
    t = tables(spark, tables_dir)
    return SC.attach_items_latest(t["answer_rows"], t["questions"], t["subjects"])


def resolve_track(spark, tables_dir):
    """Each candidate's study track per exam: the greatest non-empty track."""
    return SC.resolve_track(tables(spark, tables_dir)["answer_rows"])


def restrict_to_track(spark, tables_dir):
    """Latest answers given in the candidate's own track."""
    return SC.restrict_to_track(tables(spark, tables_dir)["answer_rows"])


# --- weighting -------------------------------------------------------------------------

def items_per_subject(spark, tables_dir):
    """Question rows per exam and subject."""
    return WT.items_per_subject(tables(spark, tables_dir)["questions"])


def weighting_plan(spark, tables_dir):
    """Per exam: recompute weights, or the reason to skip."""
    t = tables(spark, tables_dir)
    return WT.weighting_plan(t["questions"], t["exams"])


def item_stats(spark, tables_dir):
    """Per question: latest answers that were correct and attempted."""
    t = tables(spark, tables_dir)
    return WT.item_stats(t["questions"], t["answer_rows"])


def subject_difficulty(spark, tables_dir):
    """Per exam subject: item count and the mean and sum of difficulty."""
    t = tables(spark, tables_dir)
    return WT.subject_difficulty(WT.item_stats(t["questions"], t["answer_rows"]))


def item_weights(spark, tables_dir):
    """New weights of every question of the exams due for reweighting."""
    t = tables(spark, tables_dir)
    return WT.item_weights(t["questions"], t["answer_rows"], t["exams"])


# --- profiles and ranks ----------------------------------------------------------------

def attach_profile(spark, tables_dir):
    """Whole-exam scores with name, institution and province."""
    t = tables(spark, tables_dir)
    scores = SC.score_exams(t["exams"], t["sheets"], t["answer_rows"], t["questions"], t["subjects"])
    return RK.attach_profile(scores, t["users"], t["profiles"])


def attach_profile_single(spark, tables_dir):
    """Single-candidate scores with profile, blanks and zeros read as missing."""
    t = tables(spark, tables_dir)
    scores = RF.score_users_single(t["refresh_requests"], t["sheets"], t["questions"], t["subjects"])
    return RK.attach_profile_single(scores, t["users"], t["profiles"])


def rank_exam(spark, tables_dir):
    """Each exam's candidates numbered 1..n by total, ties by user id."""
    t = tables(spark, tables_dir)
    scores = SC.score_exams(t["exams"], t["sheets"], t["answer_rows"], t["questions"], t["subjects"])
    return RK.rank_exam(RK.attach_profile(scores, t["users"], t["profiles"])).select(
        "exam_id", "user_id", "total", "rank", "year")


def rank_users(spark, tables_dir):
    """Competition rank of requested candidates against stored standings."""
    t = tables(spark, tables_dir)
    return RK.rank_users(t["refresh_requests"], t["standings"])


def exam_rankings(spark, tables_dir):
    """Rankings a whole-exam run publishes, with weights as it leaves them."""
    t = tables(spark, tables_dir)
    return B.exam_rankings(t["exams"], t["sheets"], t["answer_rows"], t["questions"], t["subjects"],
                           t["users"], t["profiles"])


def leaderboard(spark, tables_dir, exam_ids=None):
    """Published ranking lists from stored standings, of all exams or the chosen ones."""
    t = tables(spark, tables_dir)
    return RK.leaderboard(t["standings"], t["users"], t["provinces"], exam_ids)


def civil_service_leaders(spark, tables_dir):
    """Civil-service leaderboards from the sheet counters."""
    t = tables(spark, tables_dir)
    return B.civil_service_leaders(t["exams"], t["sheets"], t["users"], t["profiles"], t["provinces"])


# --- reports -----------------------------------------------------------------------------

def stale_standings(spark, tables_dir):
    """Stored ranks that no longer fit their totals."""
    return RP.stale_standings(tables(spark, tables_dir)["standings"])


def exam_score_distribution(spark, tables_dir):
    """Candidate count and quartiles of the totals that publishing now would give."""
    return RP.exam_score_distribution(tables(spark, tables_dir)["exams"], exam_rankings(spark, tables_dir))


def reconcile_sheet_counters(spark, tables_dir):
    """Latest sheets whose counters disagree with their answers."""
    return RP.reconcile_sheet_counters(tables(spark, tables_dir)["sheets"])


def item_analysis(spark, tables_dir):
    """Questions with the signs of a wrong answer key."""
    t = tables(spark, tables_dir)
    return RP.item_analysis(t["questions"], t["answer_rows"])


def remark_impact(spark, tables_dir):
    """Totals and ranks before and after marking all answers again."""
    t = tables(spark, tables_dir)
    return RP.remark_impact(t["exams"], t["sheets"], t["answer_rows"], t["questions"], t["subjects"], t["users"], t["profiles"])


def score_reports(spark, tables_dir):
    """Points per subject of every ranked candidate."""
    t = tables(spark, tables_dir)
    return RP.score_reports(t["exams"], t["sheets"], t["answer_rows"], t["questions"], t["subjects"], t["users"], t["profiles"])


def institution_reports(spark, tables_dir):
    """Mean points of each school's candidates per exam and subject."""
    t = tables(spark, tables_dir)
    return RP.institution_reports(t["exams"], t["sheets"], t["answer_rows"], t["questions"], t["subjects"], t["users"], t["profiles"])


def candidate_progress(spark, tables_dir):
    """Every candidate's percentile from one exam to the next."""
    return RP.candidate_progress(exam_rankings(spark, tables_dir), tables(spark, tables_dir)["sheets"])


def resubmission_changes(spark, tables_dir):
    """What each resubmitted sheet changed against the one before it."""
    return RP.resubmission_changes(tables(spark, tables_dir)["sheets"])


# --- jobs that write ----------------------------------------------------------------

def irt_scores(spark, tables_dir):
    """Fit item difficulties and abilities together; writes the difficulties, returns the candidates' scores."""
    store = open_store(spark, tables_dir)
    difficulties, scores = AB.fit_abilities(store["questions"], store["answer_rows"])
    store.overwrite("item_difficulties", difficulties)
    return scores


def erase_candidates(spark, tables_dir):
    """Erase everyone named in the refresh requests from all tables, into a new store; returns the counts per table."""
    store = open_store(spark, tables_dir)
    return ER.erase_candidates(store, store["refresh_requests"], open_store(spark, None))


def apply_item_weights(spark, tables_dir):
    """Write reweighted questions; returns the whole question bank."""
    store = open_store(spark, tables_dir)
    q, a, e = store["questions"], store["answer_rows"], store["exams"]
    store.overwrite("questions", B.weights_after_process(q, a, e).checkpoint())
    return store["questions"]


def replace_exam(spark, tables_dir):
    """Swap every listed exam's answer rows for its flattened latest sheets."""
    store = open_store(spark, tables_dir)
    PB.replace_exam(store, PB.exam_id_list(store["exams"]))
    return store["answer_rows"]


def replace_users(spark, tables_dir):
    """Upsert answer rows of every requested (exam, user) pair."""
    store = open_store(spark, tables_dir)
    PB.replace_users(store, store["refresh_requests"])
    return store["answer_rows"]


def publish_review_answers(spark, tables_dir):
    """Replace each listed exam's review answers by its latest answers."""
    store = open_store(spark, tables_dir)
    PB.publish_review_answers(store, PB.exam_id_list(store["exams"]))
    return store["review_answers"]


def publish_review_sheets(spark, tables_dir):
    """Publish review copies of the listed exams' latest sheets."""
    store = open_store(spark, tables_dir)
    PB.publish_review_sheets(store, PB.exam_id_list(store["exams"]))
    return store["review_sheets"]


def append_review_answers(spark, tables_dir, exam_ids):
    """Copy every stored answer version of the exams into the review table."""
    store = open_store(spark, tables_dir)
    PB.append_review_answers(store, exam_ids)
    return store["review_answers"]


def delete_review_answers(spark, tables_dir, exam_ids):
    """Remove the exams' review answers; review sheets stay."""
    store = open_store(spark, tables_dir)
    PB.delete_review_answers(store, exam_ids)
    return store["review_answers"]


def merge_sheet_arrivals(spark, tables_dir):
    """Merge arriving sheets into the stored sheets by id."""
    store = open_store(spark, tables_dir)
    PB.merge_sheet_arrivals(store, store["sheet_arrivals"])
    return store["sheets"]


def chosen_exams(store, exam_ids=None):
    """The store's exams, or those of the given ids."""
    exams = store["exams"]
    return exams if exam_ids is None else exams.where(F.col("exam_id").isin([int(e) for e in exam_ids]))


def ingest_exam(spark, tables_dir, exam_ids=None):
    """Rebuild the answer rows of every ready exam, or of the chosen ones; returns the report."""
    store = open_store(spark, tables_dir)
    return B.ingest_exam(store, chosen_exams(store, exam_ids))


def process_exam(spark, tables_dir, exam_ids=None):
    """Whole-exam publication of every listed exam, or of the chosen ones; returns the report."""
    store = open_store(spark, tables_dir)
    return B.process_exam(store, chosen_exams(store, exam_ids))


def ingest_and_process(spark, tables_dir):
    """Ingest, then process every exam; returns the listed exams' standings."""
    store = open_store(spark, tables_dir)
    exams = store["exams"]
    B.ingest_and_process(store, exams)
    return store["standings"].join(exams.select("exam_id"), "exam_id", "left_semi")


def refresh_users(spark, tables_dir):
    """Refresh every requested candidate; returns one row per request."""
    store = open_store(spark, tables_dir)
    return RF.refresh_users(store, store["refresh_requests"])


def refresh_users_batch(spark, tables_dir):
    """Refresh every requested candidate under whole-exam rules; returns one row per request."""
    store = open_store(spark, tables_dir)
    return RF.refresh_users_batch(store, store["refresh_requests"])


def stream_refresh(spark, tables_dir, files_per_batch=None):
    """Stream the arriving sheets through the refresh; returns the outcome of
    every touched pair."""
    store = open_store(spark, tables_dir)
    ST.stream_refresh(store, tables_dir, store["exams"], checkpoint=f"{store.root}/_stream/checkpoint",
                      files_per_batch=files_per_batch, file_glob="sheet_arrivals.parquet")
    return store["refresh_results"]


def publish_exam_atomically(spark, tables_dir):
    """Ingest, process and publish every listed exam so that readers see each
    exam's new tables together; returns published row counts per table."""
    store = open_store(spark, tables_dir)
    return PUB.publish_exam_atomically(store, store["exams"])


def announce_exams(spark, tables_dir, exam_ids):
    """Ingest and process only the chosen exams; returns their leaderboard."""
    store = open_store(spark, tables_dir)
    chosen = chosen_exams(store, exam_ids)
    ids = PB.exam_id_list(chosen)
    if ids:
        B.ingest_and_process(store, chosen)
    return RK.leaderboard(store["standings"], store["users"], store["provinces"], ids)


def published_standings(spark, tables_dir):
    """Standings as seen by a reader from before a new publication, and by one from after it."""
    store = open_store(spark, tables_dir)
    before = PUB.open_reader(store)
    B.ingest_and_process(store, store["exams"])
    seen = [store["standings"].select(F.lit(name).alias("reader"), "*") for name, store in (("before", before), ("after", PUB.open_reader(store)))]
    return seen[0].unionByName(seen[1])
