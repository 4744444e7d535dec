"""Loads and upserts give the same table after reruns and after a crash at the commit point."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.helpers import many_files
from tillroll.plans import ingest
from tillroll.sinks.ledger import LedgerTable


def _files():
    # Made-up log files for the tests: a malformed line in each of the first two, one file arriving late.
    day = dt.datetime(2026, 3, 4, 23, 0)
    return {
        "incoming/2026/03/04/a.tsv": (
            day,
            ["2026-03-04\t09:30\tAlder\tBooks\t10.00\tCash", "", "2026-03-04\t10:00\t Alder \tToys\t5.00"],
        ),
        "incoming/2026/03/05/b.tsv": (
            day + dt.timedelta(days=1),
            ["2026-03-05\t11:00\tBirch\tBooks\t-2.50\tCard", "2026-03-05\tbad\tBirch\tBooks\t1.00\tCard"],
        ),
        "incoming/2026/03/01/late.tsv": (
            day + dt.timedelta(days=3),
            ["2026-03-01\t12:00\tAlder\tBooks\t1.00\tCash", "2026-03-01\t12:00\tAlder\tBooks\t1.00\tCash"],
        ),
    }


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_is_idempotent_and_quarantines(spark, workdir):
    log = many_files(spark, _files())
    root = os.path.join(workdir, "table")
    first = _rows(ingest.ingest_purchase_lines(log, root))
    assert len(first) == 5
    again = _rows(ingest.ingest_purchase_lines(log, root))
    assert again == first
    bad = ingest.read_quarantine(LedgerTable(spark, root)).collect()
    assert sorted((r["line_no"], r["reason"]) for r in bad) == [(2, "bad_time"), (2, "empty")]


def test_ingest_in_small_loads_equals_one_load(spark, workdir):
    log = many_files(spark, _files())
    one = _rows(ingest.ingest_purchase_lines(log, os.path.join(workdir, "one")))
    chunked = _rows(ingest.ingest_purchase_lines(log, os.path.join(workdir, "chunked"), max_files_per_load=1))
    assert chunked == one
    assert LedgerTable(spark, os.path.join(workdir, "chunked")).commits().count() == 3


def test_ingest_new_files_only(spark, workdir):
    files = _files()
    root = os.path.join(workdir, "table")
    early = {k: v for k, v in files.items() if "late" not in k}
    ingest.ingest_purchase_lines(many_files(spark, early), root)
    full = _rows(ingest.ingest_purchase_lines(many_files(spark, files), root))
    assert full == _rows(ingest.ingest_purchase_lines(many_files(spark, files), os.path.join(workdir, "fresh")))


def test_crash_before_commit_leaves_no_trace(spark, workdir, monkeypatch):
    log = many_files(spark, _files())
    root = os.path.join(workdir, "table")
    real_commit = LedgerTable.commit

    def crash_after_writing(self, batch_key, parts, text_parts=None):
        for name, part in parts.items():
            part.write.parquet(f"{self.root}/commits/crashed/{name}")
        raise RuntimeError("stopped before the ledger entry")

    monkeypatch.setattr(LedgerTable, "commit", crash_after_writing)
    with pytest.raises(RuntimeError):
        ingest.ingest_purchase_lines(log, root)
    monkeypatch.setattr(LedgerTable, "commit", real_commit)
    assert _rows(ingest.ingest_purchase_lines(log, root)) == _rows(
        ingest.ingest_purchase_lines(log, os.path.join(workdir, "clean"))
    )


def test_store_upsert_merges_days_once(spark, workdir):
    log = many_files(spark, _files())
    root = os.path.join(workdir, "stores")
    table = {r["place"]: r for r in ingest.store_revenue_upsert(log, root).collect()}
    assert table["Alder"]["revenue"] == 17.0 and table["Alder"]["purchases"] == 4
    assert table["Alder"]["last_received"] == dt.datetime(2026, 3, 7, 23, 0)
    assert table["Birch"]["revenue"] == -1.5 and table["Birch"]["purchases"] == 2
    again = {r["place"]: tuple(r) for r in ingest.store_revenue_upsert(log, root).collect()}
    assert again == {k: tuple(v) for k, v in table.items()}
    assert LedgerTable(spark, root).commits().count() == 1


def test_store_upsert_restart_mid_way(spark, workdir, monkeypatch):
    log = many_files(spark, _files())
    root = os.path.join(workdir, "stores")
    real_commit = LedgerTable.commit
    calls = {"n": 0}

    def stop_at_second_commit(self, batch_key, parts, text_parts=None):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("stopped mid-way")
        return real_commit(self, batch_key, parts, text_parts)

    monkeypatch.setattr(LedgerTable, "commit", stop_at_second_commit)
    ingest.store_revenue_upsert(log.where(log["file_name"] == sorted(_files())[0]), root)
    with pytest.raises(RuntimeError):
        ingest.store_revenue_upsert(log, root)
    monkeypatch.setattr(LedgerTable, "commit", real_commit)
    resumed = _rows(ingest.store_revenue_upsert(log, root))
    assert resumed == _rows(ingest.store_revenue_upsert(log, os.path.join(workdir, "clean")))
