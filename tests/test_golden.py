"""Known answers: a thirteen-row log worked out by hand, and a top-ten report made from known store totals."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import SMALL_LOG, handover_lines, lines, purchases, read_parts, small_log_text
from tillroll.operators import hourly, stores
from tillroll.plans import reports
from tillroll.sources.handover import parse_store_revenue

HOURLY = {
    # label: avg_price, min_price, max_price, stddev_price, avg_time_decimal, amount
    "Stunde: 9": (500.0, 100.0, 1400.0, 605.530071, 9.25, "500.00"),
    "Stunde: 10": (1000.375, 800.25, 1200.5, 283.019489, 10.5, "1'000.38"),
    "Stunde: 12": (600.0, 500.0, 700.0, 100.0, 12.333333, "600.00"),
    "Stunde: 14": (233.333333, 150.0, 400.0, 144.337567, 14.366667, "233.33"),
    "Stunde: 17": (0.5, 0.5, 0.5, None, 17.983333, ".50"),
}

TOP_TEN = [
    ("Alder", "1'500.00"),
    ("Dogwood", "1'200.50"),
    ("Elm", "800.25"),
    ("Fir Hill", "700.00"),
    ("Ginkgo", "600.00"),
    ("Hazel", "500.00"),
    ("Ivy", "400.00"),
    ("Cedar", "300.00"),
    ("Birch", "200.00"),
    ("Juniper", "150.00"),
]


def _approx(a, b):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) < 1e-6)


def test_hourly_report_file_is_byte_exact(spark, workdir):
    dst = os.path.join(workdir, "hourly")
    report = reports.hourly_average_report(lines(spark, small_log_text()), dst)
    written = [line for part in read_parts(dst) for line in part]
    assert written == [f"{label}\t{values[-1]}" for label, values in HOURLY.items()]
    assert {r["label"]: r["amount"] for r in report.collect()} == {k: v[-1] for k, v in HOURLY.items()}


def test_hourly_statistics(spark):
    stats = {r["time_split"]: r for r in hourly.hourly_stats(purchases(spark, SMALL_LOG)).collect()}
    for label, (avg, lo, hi, sd, avg_time, _) in HOURLY.items():
        key = f"{int(label.split()[1]):02d}"
        row = stats[key]
        assert _approx(row["avg_price"], avg) and row["min_price"] == lo and row["max_price"] == hi
        assert _approx(row["stddev_price"], sd)
        assert _approx(row["avg_time_decimal"], avg_time)


def test_top_ten_from_log_file_is_byte_exact(spark, workdir):
    dst = os.path.join(workdir, "top")
    ranking = reports.top_stores_report_from_log(lines(spark, small_log_text()), dst)
    assert read_parts(dst) == [[f"{p}\t{a}" for p, a in TOP_TEN]]
    assert [r["rank"] for r in ranking.orderBy("rank").collect()] == list(range(1, 11))


def test_export_then_ranking_equals_single_plan(spark, workdir):
    export = os.path.join(workdir, "export")
    reports.store_revenue_export(lines(spark, small_log_text()), export)
    handover = parse_store_revenue(
        spark.read.text(export).select(
            F.input_file_name().alias("file_name"), F.lit(1).cast("bigint").alias("line_no"), F.col("value").alias("line")
        )
    )
    ranked = reports.top_stores_report(handover, os.path.join(workdir, "ranked"))
    assert [(r["place"], r["amount"]) for r in ranked.orderBy("rank").collect()] == TOP_TEN


def test_minute_curve_and_bar_series(spark):
    curve = hourly.price_curve_by_minute(purchases(spark, SMALL_LOG)).collect()
    assert len(curve) == 10
    by_time = {r["time_decimal"]: r["avg_price"] for r in curve}
    assert by_time[9.0] == 150 and by_time[9.5] == 850 and by_time[14.1] == 275
    bars = [r["place"] for r in stores.stores_by_revenue(purchases(spark, SMALL_LOG)).orderBy("position").collect()]
    assert bars[:3] == ["Larch", "Juniper", "Katsura"] and bars[-1] == "Alder"


# Store totals of one run as a handover writes them (unrounded), and eight further stores whose totals are
# known only from the report amounts of that run.
KNOWN_TOTALS = [
    ("Anaheim", "1.007641635999996E7"),
    ("Buffalo", "1.0001941190000031E7"),
    ("Chandler", "9919559.860000001"),
    ("Colorado Springs", "1.0061105870000025E7"),
    ("Dallas", "1.0066548450000016E7"),
    ("Durham", "1.0153890209999988E7"),
    ("Fremont", "1.0053242359999955E7"),
    ("Fresno", "9976260.260000044"),
    ("Irvine", "1.0084867449999917E7"),
    ("Jacksonville", "1.0072003330000045E7"),
    ("Laredo", "1.014460497999991E7"),
    ("Long Beach", "1.0006380250000054E7"),
    ("Madison", "1.0032035539999941E7"),
    ("Miami", "9947316.070000034"),
    ("New York", "1.0085293549999993E7"),
    ("Norfolk", "1.0088563169999903E7"),
    ("North Las Vegas", "1.002965250999993E7"),
    ("Orlando", "1.0074922520000027E7"),
]
KNOWN_FROM_REPORT = [
    ("Philadelphia", "10190080.26"),
    ("Newark", "10144052.80"),
    ("Cincinnati", "10139505.74"),
    ("Washington", "10139363.39"),
    ("Irving", "10133944.08"),
    ("Fort Wayne", "10132594.02"),
    ("Baton Rouge", "10131273.23"),
    ("Sacramento", "10123468.18"),
]
KNOWN_TOP_TEN = [
    "Philadelphia\t10'190'080.26",
    "Durham\t10'153'890.21",
    "Laredo\t10'144'604.98",
    "Newark\t10'144'052.80",
    "Cincinnati\t10'139'505.74",
    "Washington\t10'139'363.39",
    "Irving\t10'133'944.08",
    "Fort Wayne\t10'132'594.02",
    "Baton Rouge\t10'131'273.23",
    "Sacramento\t10'123'468.18",
]


def test_known_ranking_from_four_part_files(spark, workdir):
    rows = [f"{p}\t{v}" for p, v in KNOWN_TOTALS + KNOWN_FROM_REPORT]
    files = {f"handover/part-r-0000{i}": sorted(rows[i::4]) for i in range(4)}
    dst = os.path.join(workdir, "ranking")
    reports.top_stores_report(parse_store_revenue(handover_lines(spark, files)), dst)
    assert read_parts(dst) == [KNOWN_TOP_TEN]


@pytest.mark.parametrize("place,text", KNOWN_TOTALS)
def test_revenue_text_round_trips(spark, place, text):
    parsed = parse_store_revenue(handover_lines(spark, {"f": [f"{place}\t{text}"]}))
    printed = parsed.select(F.col("revenue").cast("string")).first()[0]
    assert printed == text
