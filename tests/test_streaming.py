"""Streaming jobs over a landing folder: final results equal the batch results, across stops and crashes."""

from __future__ import annotations

import calendar
import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException

from tests.helpers import many_files
from tillroll.operators import hourly, stores
from tillroll.plans import ingest
from tillroll.sinks.ledger import LedgerTable
from tillroll.sources.lines import purchases_from_lines
from tillroll.streaming import jobs

# Invented log files: one with a header and an empty line, one arriving late with old dates.
FILES = {
    "incoming/2026/03/04/a.tsv": (
        dt.datetime(2026, 3, 4, 23, 0),
        [
            "date\ttime\tplace\ttype\tprice\tpayment_type",
            "2026-03-04\t09:30\tAlder\tBooks\t10.00\tCash",
            "2026-03-04\t9:45\t Alder\u0001\tToys\t5.00",
            "",
        ],
    ),
    "incoming/2026/03/05/b.tsv": (
        dt.datetime(2026, 3, 5, 23, 0),
        ["2026-03-05\t11:00:30\tBirch\tBooks\t-2.50\tCard", "2026-03-05\tbad\tBirch\tBooks\t1.00\tCard"],
    ),
    "incoming/2026/03/01/late.tsv": (
        dt.datetime(2026, 3, 8, 1, 0),
        ["2026-03-01\t12:00\tAlder\tBooks\t1.00\tCash", "2026-03-01\t12:00\tAlder\tBooks\t1.00\tCash"],
    ),
}


def land(landing: str, names: list[str]) -> None:
    for name in names:
        received, texts = FILES[name]
        path = os.path.join(landing, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(t + "\n" for t in texts))
        stamp = calendar.timegm(received.timetuple())
        os.utime(path, (stamp, stamp))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _close_rows(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            assert (u == v) or (isinstance(u, float) and abs(u - v) < 1e-9)


@pytest.fixture()
def batch_lines(spark):
    return many_files(spark, FILES)


def test_lines_come_from_the_files(spark, workdir, batch_lines):
    landing = os.path.join(workdir, "landing")
    land(landing, list(FILES))
    out = os.path.join(workdir, "ingest")
    jobs.streaming_ingest_purchase_lines(spark, landing, out, os.path.join(workdir, "cp")).awaitTermination()
    streamed = _rows(jobs.read_stream_purchases(spark, out))
    expected = _rows(ingest.split_good_and_bad(batch_lines, "hour")[0])
    assert streamed == expected
    reasons = sorted(r["reason"] for r in jobs.read_stream_quarantine(spark, out).collect())
    assert reasons == ["bad_price", "bad_time", "empty"]


def test_store_revenue_survives_a_stop_and_restart(spark, workdir, batch_lines):
    landing = os.path.join(workdir, "landing")
    out, cp = os.path.join(workdir, "stores"), os.path.join(workdir, "cp")
    names = list(FILES)
    land(landing, names[:1])
    jobs.streaming_store_revenue(spark, landing, out, cp, max_files_per_trigger=1).awaitTermination()
    land(landing, names[1:])
    jobs.streaming_store_revenue(spark, landing, out, cp, max_files_per_trigger=1).awaitTermination()
    final = {r["place"]: (r["revenue"], r["purchases"]) for r in jobs.read_store_revenue_table(spark, out).collect()}
    assert final == {"Alder": (17.0, 4), "Birch": (-1.5, 2)}
    top = jobs.read_top_stores(spark, out).orderBy("rank").collect()
    assert [(r["rank"], r["place"]) for r in top] == [(1, "Alder"), (2, "Birch")]
    expected = stores.revenue_by_store(purchases_from_lines(batch_lines, on_bad="skip")).collect()
    assert sorted((r["place"], r["revenue"]) for r in expected) == sorted((k, v[0]) for k, v in final.items())


def test_hourly_average_after_a_crash_in_a_batch(spark, workdir, batch_lines, monkeypatch):
    landing = os.path.join(workdir, "landing")
    out, cp = os.path.join(workdir, "hourly"), os.path.join(workdir, "cp")
    land(landing, list(FILES))
    real_commit = LedgerTable.commit
    calls = {"n": 0}

    def crash_on_second_batch(self, batch_key, parts, text_parts=None):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("executor lost mid-batch")
        return real_commit(self, batch_key, parts, text_parts)

    monkeypatch.setattr(LedgerTable, "commit", crash_on_second_batch)
    with pytest.raises(PySparkException):
        jobs.streaming_hourly_average(spark, landing, out, cp, max_files_per_trigger=1).awaitTermination()
    monkeypatch.setattr(LedgerTable, "commit", real_commit)
    jobs.streaming_hourly_average(spark, landing, out, cp, max_files_per_trigger=1).awaitTermination()
    streamed = _rows(jobs.read_hourly_average(spark, out))
    batch = hourly.avg_price_by_hour(purchases_from_lines(batch_lines, on_bad="skip", time_rule="hour"))
    _close_rows(streamed, _rows(batch.select("hour", "purchases", "avg_price")))
    reasons = sorted(r["reason"] for r in jobs.read_stream_quarantine(spark, out).collect())
    assert reasons == ["bad_price", "bad_time", "empty"]


def test_minute_curve_and_enriched_csv(spark, workdir, batch_lines):
    landing = os.path.join(workdir, "landing")
    land(landing, list(FILES))
    curve_out = os.path.join(workdir, "curve")
    jobs.streaming_minute_curve(spark, landing, curve_out, os.path.join(workdir, "cp1")).awaitTermination()
    curve = [(r["minute_of_day"], r["purchases"], r["avg_price"]) for r in jobs.read_minute_curve(spark, curve_out).collect()]
    assert curve == [(570, 1, 10.0), (585, 1, 5.0), (660, 1, -2.5), (720, 2, 1.0)]
    csv_out = os.path.join(workdir, "csv")
    jobs.streaming_enrich_purchases(spark, landing, csv_out, os.path.join(workdir, "cp2")).awaitTermination()
    enriched = _rows(jobs.read_stream_enriched(spark, csv_out))
    expected = _rows(hourly.enrich(purchases_from_lines(batch_lines, on_bad="skip", time_rule="clock")))
    assert enriched == expected
    assert any(r[2] == " Alder\u0001" for r in enriched)


def test_new_checkpoint_on_the_same_table_is_not_mistaken_for_a_replay(spark, workdir):
    names = list(FILES)
    first, second = os.path.join(workdir, "landing1"), os.path.join(workdir, "landing2")
    land(first, names[:1])
    land(second, names[1:])
    out = os.path.join(workdir, "stores")
    jobs.streaming_store_revenue(spark, first, out, os.path.join(workdir, "cp1")).awaitTermination()
    jobs.streaming_store_revenue(spark, second, out, os.path.join(workdir, "cp2")).awaitTermination()
    final = {r["place"]: (r["revenue"], r["purchases"]) for r in jobs.read_store_revenue_table(spark, out).collect()}
    assert final == {"Alder": (17.0, 4), "Birch": (-1.5, 2)}


@pytest.mark.parametrize(
    "job", [jobs.streaming_silent_stores, jobs.streaming_store_revenue, jobs.streaming_minute_curve, jobs.streaming_hourly_average, jobs.streaming_enrich_purchases]
)
def test_a_micro_batch_reads_its_lines_once(spark, workdir, job):
    landing = os.path.join(workdir, "landing")
    land(landing, list(FILES))
    query = job(spark, landing, os.path.join(workdir, "out"), os.path.join(workdir, "cp"))
    query.awaitTermination()
    assert sum(p["numInputRows"] for p in query.recentProgress) == sum(len(texts) for _, texts in FILES.values())


@pytest.mark.parametrize(
    "job, most",
    [
        (jobs.streaming_store_revenue, 1),
        (jobs.streaming_hourly_average, 1),
        (jobs.streaming_minute_curve, 1),
        (jobs.streaming_silent_stores, 1),
        (jobs.streaming_ingest_purchase_lines, 1),
        (jobs.streaming_enrich_purchases, 2),
    ],
)
def test_a_micro_batch_takes_few_spark_jobs(spark, workdir, job, most):
    landing = os.path.join(workdir, "landing")
    land(landing, list(FILES))
    query = job(spark, landing, os.path.join(workdir, "out"), os.path.join(workdir, "cp"), max_files_per_trigger=1)
    query.awaitTermination()
    ran = spark.sparkContext.statusTracker().getJobIdsForGroup(query.runId)
    # Two more read the ledger when the stream starts.
    assert len(FILES) <= len(ran) <= most * len(FILES) + 2


def test_repeated_malformed_lines_are_all_quarantined(spark, workdir):
    # Made-up log with the same malformed line three times.
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    with open(os.path.join(landing, "a.tsv"), "w", encoding="utf-8") as fh:
        fh.write("no purchase\n" * 3 + "2026-03-04\t09:30\tAlder\tBooks\t10.00\tCash\n")
    out = os.path.join(workdir, "out")
    jobs.streaming_store_revenue(spark, landing, out, os.path.join(workdir, "cp")).awaitTermination()
    quarantined = jobs.read_stream_quarantine(spark, out).collect()
    assert [(r["file_name"], r["line"], r["reason"]) for r in quarantined] == [("a.tsv", "no purchase", "too_few_fields")] * 3
    assert [tuple(r) for r in jobs.read_store_revenue_table(spark, out).collect()] == [("Alder", 10.0, 1)]


@pytest.mark.parametrize("fold_every", [1, 2, 32])
def test_totals_are_the_same_however_often_they_are_folded(spark, workdir, monkeypatch, fold_every):
    monkeypatch.setattr(jobs, "FOLD_EVERY", fold_every)
    landing = os.path.join(workdir, "landing")
    land(landing, list(FILES))
    out = os.path.join(workdir, "out")
    jobs.streaming_hourly_average(spark, landing, out, os.path.join(workdir, "cp"), max_files_per_trigger=1).awaitTermination()
    assert _rows(jobs.read_hourly_average(spark, out)) == [(9, 2, 7.5), (11, 1, -2.5), (12, 2, 1.0)]
    snapshots = [path for path in LedgerTable(spark, out).part_paths("rows") if os.path.exists(f"{path}/kind={jobs.TOTALS_KIND}")]
    assert len(snapshots) == len(FILES) // fold_every


def test_a_micro_batch_writes_only_the_stores_it_saw(spark, workdir):
    # Made-up log: many stores in the first file, one in the second.
    landing, out, cp = (os.path.join(workdir, name) for name in ("landing", "out", "cp"))
    os.makedirs(landing)
    for name, count in (("a.tsv", 50), ("b.tsv", 1)):
        with open(os.path.join(landing, name), "w", encoding="utf-8") as fh:
            fh.writelines(f"2026-03-04\t09:30\tStore {i}\tBooks\t1.00\tCash\n" for i in range(count))
        jobs.streaming_store_revenue(spark, landing, out, cp).awaitTermination()
    last = LedgerTable(spark, out).part_paths("rows")[-1]
    assert spark.read.parquet(last).count() == 1
    totals = {r["place"]: r["purchases"] for r in jobs.read_store_revenue_table(spark, out).collect()}
    assert totals == {f"Store {i}": 2 if i == 0 else 1 for i in range(50)}


def run_side_by_side(spark, workdir, job):
    """Run a job on two folders at the same time; each gets four files of one made-up purchase."""
    out = os.path.join(workdir, "out")
    streams = []
    for place in ("north", "south"):
        landing = os.path.join(workdir, place)
        os.makedirs(landing)
        for i in range(4):
            with open(os.path.join(landing, f"{i}.tsv"), "w", encoding="utf-8") as fh:
                fh.write(f"2026-03-04\t09:30\tAlder {place}\tBooks\t{i + 1}.00\tCash\nbad line\n")
        streams.append((landing, os.path.join(workdir, f"cp-{place}")))
    for query in [job(spark, landing, out, cp, max_files_per_trigger=1) for landing, cp in streams]:
        query.awaitTermination()
    assert jobs.read_stream_quarantine(spark, out).count() == 8
    return out


@pytest.mark.parametrize("fold_every", [1, 3])
def test_streams_side_by_side_keep_one_hourly_average(spark, workdir, monkeypatch, fold_every):
    monkeypatch.setattr(jobs, "FOLD_EVERY", fold_every)
    out = run_side_by_side(spark, workdir, jobs.streaming_hourly_average)
    assert _rows(jobs.read_hourly_average(spark, out)) == [(9, 8, 2.5)]


def test_streams_side_by_side_rank_all_stores(spark, workdir, monkeypatch):
    monkeypatch.setattr(jobs, "FOLD_EVERY", 2)
    out = run_side_by_side(spark, workdir, jobs.streaming_store_revenue)
    assert [tuple(r) for r in jobs.read_top_stores(spark, out).orderBy("rank").collect()] == [(1, "Alder north", 10.0), (2, "Alder south", 10.0)]
