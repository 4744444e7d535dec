"""Files that arrive late, file names that repeat the root, and numbers at the edge of their types."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.helpers import lines, many_files, purchases
from tillroll.operators import hourly, stores, validation
from tillroll.plans import ingest
from tillroll.sources.lines import read_log_files, reject_reason
from tillroll.streaming import jobs

GOOD = "2026-03-04\t09:30\tAlder\tBooks\t10.00\tCash"


def _write(path: str, text: str, age_days: float = 0) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as out:
        out.write(text + "\n")
    stamp = dt.datetime(2026, 3, 30).timestamp() - age_days * 86400
    os.utime(path, (stamp, stamp))


def test_stream_reads_a_file_19_days_older_than_the_newest_after_a_restart(spark, workdir):
    landing, out, checkpoint = (os.path.join(workdir, x) for x in ("landing", "out", "checkpoint"))
    _write(f"{landing}/new.tsv", GOOD)
    jobs.streaming_ingest_purchase_lines(spark, landing, out, checkpoint).awaitTermination()
    _write(f"{landing}/late.tsv", GOOD, age_days=19)
    jobs.streaming_ingest_purchase_lines(spark, landing, out, checkpoint).awaitTermination()
    assert {r["file_name"] for r in jobs.read_stream_purchases(spark, out).collect()} == {"new.tsv", "late.tsv"}


def test_upsert_adds_a_second_file_of_a_merged_day(spark, workdir):
    files = {"a.tsv": (dt.datetime(2026, 3, 4, 9), [GOOD]), "b.tsv": (dt.datetime(2026, 3, 4, 18), [GOOD, GOOD])}
    root = os.path.join(workdir, "stores")
    ingest.store_revenue_upsert(many_files(spark, {"a.tsv": files["a.tsv"]}), root)
    for _ in range(2):
        row = ingest.store_revenue_upsert(many_files(spark, files), root).first()
        assert (row["revenue"], row["purchases"], row["last_received"]) == (30.0, 3, dt.datetime(2026, 3, 4, 18))


def test_file_names_are_unique_below_the_root(spark, workdir):
    _write(f"{workdir}/a.tsv", GOOD)
    _write(f"{workdir}/old{workdir}/a.tsv", GOOD)
    _write(f"{workdir}/b c+d.tsv", GOOD)
    names = {r["file_name"] for r in read_log_files(spark, workdir, root=workdir).collect()}
    assert names == {"a.tsv", f"old{workdir}/a.tsv", "b c+d.tsv"}


def test_values_before_a_line_end_are_malformed_not_fatal(spark):
    # Invented malformed lines, made for this test.
    end = lambda mark: f"2026-03-04\t09:30\tAlder\tBooks\t10.00{mark}"
    texts = [end("\r"), end(" "), end("\u0085"), GOOD.replace("09:30", "9" * 20 + ":30"), GOOD]
    found = lines(spark, texts).select("line_no", reject_reason("line").alias("reason")).orderBy("line_no").collect()
    assert [r["reason"] for r in found] == ["bad_price", "bad_price", "bad_price", "bad_time", None]


def test_one_huge_hour_does_not_fail_the_time_curves(spark):
    log = purchases(spark, [("2026-03-04", t, "Alder", "Books", 1.0, "Cash") for t in ("9" * 18 + ":30", "9" * 17 + ":30", "09:30")])
    assert hourly.price_curve_by_minute(log).count() >= 2
    assert {r[0] for r in hourly.numeric_means_by_hour(log).collect()} == {"99", "09"}
    assert hourly.price_curve_by_hour(log).count() == 2


def test_exact_sums_hold_large_prices_and_refuse_larger(spark):
    log = lambda *prices: purchases(spark, [("2026-03-04", "09:30", "Alder", "Books", p, "Cash") for p in prices])
    assert stores.revenue_by_store_exact(log(*[9e15] * 20, 0.25)).first()["revenue"] == Decimal("180000000000000000.25")
    with pytest.raises(PySparkException):
        stores.revenue_by_store_exact(log(1e16, 1.0)).collect()


def test_revenue_by_store_day(spark):
    rows = [("2026-03-05", "Alder", 1.5), ("05.03.2026", " Alder", 2.0), ("31.02.2026", "Alder", 4.0), ("2026-03-06", None, None)]
    found = stores.revenue_by_store_day(purchases(spark, [(d, "09:30", place, "Books", p, "Cash") for d, place, p in rows]))
    assert {tuple(r) for r in found.collect()} == {("Alder", dt.date(2026, 3, 5), 2, 3.5), ("Alder", None, 1, 4.0), (None, dt.date(2026, 3, 6), 0, None)}


def test_late_purchase_lines(spark):
    texts = ["2026-03-05\tx", "04.03.2026", "2026-01-05\t\t", "2026-03-06\tx", "date\ttime", "", "2026-02-30\tx"]
    found = validation.late_purchase_lines(lines(spark, texts, file_name="incoming/2026/03/05/a.tsv"))
    assert [(r["line_no"], r["days_late"]) for r in found.orderBy("line_no").collect()] == [(2, 1), (3, 59)]
    assert validation.late_purchase_lines(lines(spark, texts, file_name="a.tsv")).agg(F.count("*")).first()[0] == 0
