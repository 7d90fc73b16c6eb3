"""Erasure leaves no row of the candidates in any table, and every other row as it was."""

import pytest

from examrank import jobs, schemas
from examrank.plans import batch
from examrank.plans.erasure import PERSONAL_TABLES, erase_candidates
from tests.compare import rows, same_rows
from tests.conftest import data_dir


def test_erasure_is_complete_and_spares_everybody_else(spark):
    store = jobs.open_store(spark, data_dir("odd"))
    batch.process_exam(store, store["exams"])  # review sheets are copies, too
    asked = store["refresh_requests"].select("user_id")
    gone = {r[0] for r in asked.collect()} - {None}
    successor = jobs.open_store(spark, None)
    report = {r.table_name: (r.n_removed, r.n_kept) for r in erase_candidates(store, asked, successor).collect()}
    assert list(report) == list(PERSONAL_TABLES) and successor.version() == 1
    for name, schema in schemas.TABLES.items():
        before, after = store[name].toPandas(), successor[name].toPandas()
        kept = before[~before.user_id.isin(gone)] if "user_id" in schema.fieldNames() else before
        assert same_rows(rows(after, after.columns), rows(kept, kept.columns)) is None, name
        if name in report:
            assert report[name] == (len(before) - len(kept), len(kept)), name
    again = erase_candidates(successor, asked, jobs.open_store(spark, None))
    assert all(r.n_removed == 0 and r.n_kept == report[r.table_name][1] for r in again.collect())
    with pytest.raises(ValueError):
        erase_candidates(store, asked, successor)
