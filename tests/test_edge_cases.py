"""Edge cases of parsing, keys, formats, ties, missing values and output layout."""

from __future__ import annotations

import os
import unicodedata

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from py4j.protocol import Py4JJavaError

from tests.helpers import handover_lines, lines, part_files, purchases, read_parts
from tillroll.functions.columns import format_amount
from tillroll.operators import hourly, preview, stores, validation
from tillroll.operators.columns import with_hour
from tillroll.operators.handover import rank_handover
from tillroll.plans import reports
from tillroll.sinks.text import key_value_line, write_key_sharded
from tillroll.sources.handover import parse_store_revenue
from tillroll.sources.lines import parse_purchase_lines

# Made-up log lines for the tests, good and deliberately malformed.
GOOD = "2026-01-05\t09:30\tAlder\tBooks\t10.00\tCash"
FAILURES = (PySparkException, Py4JJavaError, ValueError)


def test_all_24_hours_count(spark):
    rows = [("d", f"{h:02d}:15", "S", "t", float(h), "p") for h in range(24)]
    result = {r["hour"]: r["purchases"] for r in hourly.avg_price_by_hour(purchases(spark, rows)).collect()}
    assert result == {h: 1 for h in range(24)}


@pytest.mark.parametrize(
    "bad,reason",
    [
        ("", "empty"),
        ("date\ttime\tplace\ttype\tprice\tpayment_type", "bad_price"),
        ("2026-01-05\t09:30\tAlder\tBooks", "too_few_fields"),
        ("2026-01-05\t09:30\tAlder\tBooks\tabc\tCash", "bad_price"),
        ("2026-01-05\t09:30\tAlder\tBooks\t\tCash", "bad_price"),
        ("2026-01-05\t09:30\tAlder\tBooks\t12,50\tCash", "bad_price"),
        ("2026-01-05\tbad\tAlder\tBooks\t12.50\tCash", "bad_time"),
        ("2026-01-05\txx:15\tAlder\tBooks\t12.50\tCash", "bad_time"),
    ],
)
def test_malformed_line_reasons_and_strict_failure(spark, workdir, bad, reason):
    log = lines(spark, [GOOD, bad, GOOD])
    rejects = validation.purchase_line_rejects(log).collect()
    assert [(r["line_no"], r["reason"], r["line"]) for r in rejects] == [(2, reason, bad)]
    dst = os.path.join(workdir, "report")
    with pytest.raises(FAILURES):
        reports.hourly_average_report(log, dst)
    assert not os.path.exists(dst)
    skipped = reports.hourly_average_report(log, dst, on_bad="skip").collect()
    assert [(r["hour"], r["avg_price"]) for r in skipped] == [(9, 10.0)]


def test_bad_time_only_fails_jobs_that_read_time(spark, workdir):
    log = lines(spark, [GOOD, "2026-01-05\tbad\tAlder\tBooks\t5.00\tCash"])
    revenue = reports.store_revenue_export(log, os.path.join(workdir, "export"))
    assert revenue.collect()[0]["revenue"] == 15.0
    with pytest.raises(FAILURES):
        reports.hourly_average_report(log, os.path.join(workdir, "hourly"))


def test_five_and_seven_fields_are_accepted(spark):
    log = lines(spark, ["2026-01-05\t9:30\tAlder\tBooks\t1.234500E+02", GOOD + "\tnote", '2026-01-05\t09:30:15\t"Elm\tX\t-3.10\tCash'])
    rows = parse_purchase_lines(log, on_bad="fail").orderBy("line_no").collect()
    assert [r["payment_type"] for r in rows] == [None, "Cash", "Cash"]
    assert [r["price"] for r in rows] == [123.45, 10.0, -3.1]
    assert rows[2]["place"] == '"Elm'


def test_strict_enrich_writes_nothing(spark, workdir):
    dst = os.path.join(workdir, "csv")
    with pytest.raises(ValueError, match="bad_time"):
        reports.enrich_purchases(lines(spark, [GOOD, "2026-01-05\t9h30\tA\tB\t1.00\tC"]), dst)
    assert not os.path.exists(dst)


def test_empty_log_gives_no_rows(spark, workdir):
    assert reports.hourly_average_report(lines(spark, []), os.path.join(workdir, "r")).count() == 0


@pytest.mark.parametrize(
    "amount,text",
    [(0.0, ".00"), (-0.5, "-.50"), (0.125, ".12"), (0.375, ".38"), (2.675, "2.67"), (1000.375, "1'000.38"),
     (10190080.26, "10'190'080.26"), (-1234567.891, "-1'234'567.89")],
)
def test_amount_format(spark, amount, text):
    assert spark.range(1).select(format_amount(F.lit(amount))).first()[0] == text


def test_ties_go_to_lower_store_name(spark):
    rows = [("d", "10:00", name, "t", 5.0, "p") for name in ["b", "a", "c"]] + [("d", "10:00", "z", "t", 9.0, "p")]
    top = stores.top_stores(purchases(spark, rows), 3).orderBy("rank").collect()
    assert [r["place"] for r in top] == ["z", "a", "b"]


def test_ranking_of_handover_never_exceeds_k(spark):
    rows = [f"s{i}\t{100 + i}.0" for i in range(10)]
    ranked = rank_handover(parse_store_revenue(handover_lines(spark, {"p0": rows, "p1": rows})), 10).collect()
    assert len(ranked) == 10
    assert [r["place"] for r in sorted(ranked, key=lambda r: r["rank"])][:2] == ["s9", "s9"]


def test_store_key_trims_control_characters_but_keeps_case_and_form(spark):
    nfc = "Señora"
    nfd = unicodedata.normalize("NFD", nfc)
    rows = [("d", "10:00", p, "t", 1.0, "x") for p in [nfc, f"  {nfc}\u0001", nfd, "SEÑORA", "", None, None]]
    result = {r["place"]: r["revenue"] for r in stores.revenue_by_store(purchases(spark, rows)).collect()}
    assert result == {nfc: 2.0, nfd: 1.0, "SEÑORA": 1.0, "": 1.0, None: 2.0}
    variants = {r["raw_place"]: r["spellings"] for r in stores.store_name_variants(purchases(spark, rows)).collect()}
    assert variants == {nfc: 2, f"  {nfc}\u0001": 2}


def test_two_hour_keys(spark):
    rows = [("d", t, "S", "x", 1.0, "p") for t in ["9:30", "09:30:15", "25:00", "bad", "", None, "12h30"]]
    enriched = purchases(spark, rows).transform(hourly.enrich).transform(with_hour).collect()
    got = [(r["time"], r["hour"], r["time_split"], r["time_decimal"]) for r in enriched]
    assert got == [
        ("9:30", 9, "9:", 9.5),
        ("09:30:15", 9, "09", 9.5),
        ("25:00", 25, "25", 25.0),
        ("bad", None, "ba", None),
        ("", None, "", None),
        (None, None, None, None),
        ("12h30", None, "12", None),
    ]


def test_text_sink_refuses_null_and_tab(spark, workdir):
    df = spark.createDataFrame([("a", 1.0), (None, 2.0)], "place string, revenue double")
    with pytest.raises(FAILURES):
        write_key_sharded(df, os.path.join(workdir, "x"), "place", key_value_line("place", "revenue"))
    df = spark.createDataFrame([("a\tb", 1.0)], "place string, revenue double")
    with pytest.raises(FAILURES):
        write_key_sharded(df, os.path.join(workdir, "y"), "place", key_value_line("place", "revenue"))


def test_range_ordered_files_are_sorted_in_name_order(spark, workdir):
    rows = [("d", f"{h}:00", "S", "t", float(h), "p") for h in list(range(24)) * 3]
    dst = os.path.join(workdir, "hourly")
    reports.hourly_average_report_from_table(purchases(spark, rows), dst, n=4)
    assert 1 <= len(part_files(dst)) <= 4
    hours = [int(line.split("\t")[0].split()[1]) for part in read_parts(dst) for line in part]
    assert hours == list(range(24))


def test_key_sharded_files_hold_each_store_once_and_sorted(spark, workdir):
    rows = [("d", "10:00", f"store{i % 37:02d}", "t", 1.0, "p") for i in range(500)]
    dst = os.path.join(workdir, "export")
    reports.store_revenue_export_from_table(purchases(spark, rows), dst, n=4)
    parts = read_parts(dst)
    assert len(parts) <= 4
    seen = [line.split("\t")[0] for part in parts for line in part]
    assert sorted(seen) == sorted({f"store{i:02d}" for i in range(37)})
    for part in parts:
        keys = [line.split("\t")[0] for line in part]
        assert keys == sorted(keys)


def test_existing_output_needs_overwrite(spark, workdir):
    dst = os.path.join(workdir, "report")
    log = purchases(spark, [("d", "10:00", "S", "t", 1.0, "p")])
    reports.top_stores_report_from_table(log, dst)
    with pytest.raises(FAILURES):
        reports.top_stores_report_from_table(log, dst)
    reports.top_stores_report_from_table(log, dst, mode="overwrite")
    assert read_parts(dst) == [["S\t1.00"]]


def test_missing_values(spark):
    rows = [("d", "10:00", "S", "t", None, "p"), ("d", "11:00", None, "t", 4.0, "p"), ("d", "11:30", "S", "t", 2.0, "p")]
    stats = {r["time_split"]: r for r in hourly.hourly_stats(purchases(spark, rows)).collect()}
    assert stats["10"]["avg_price"] is None and stats["10"]["purchases"] == 0
    assert stats["11"]["stddev_price"] is not None
    single = hourly.stddev_price_by_hour(purchases(spark, rows[2:])).collect()
    assert single[0]["stddev_price"] is None
    revenue = {r["place"]: r["revenue"] for r in stores.revenue_by_store(purchases(spark, rows)).collect()}
    assert revenue == {"S": 2.0, None: 4.0}
    assert [r["place"] for r in stores.top_stores(purchases(spark, rows[:1])).collect()] == []


def test_preview_follows_file_order(spark):
    texts = [f"2026-01-05\t{h:02d}:00\tS\tt\t{h}.00\tp" for h in range(20)]
    log = lines(spark, texts, file_name="b.tsv").unionByName(lines(spark, ["junk"] + texts[:3], file_name="a.tsv"))
    first = preview.preview_purchase_lines(log.repartition(7), 10).orderBy("position").collect()
    assert [r["price"] for r in first] == [0.0, 1.0, 2.0, 0.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0]
    five = preview.preview_time_split_price(log, 5).orderBy("position").collect()
    assert [(r["position"], r["time_split"]) for r in five] == [(1, "00"), (2, "01"), (3, "02"), (4, "00"), (5, "01")]


def test_validation_summary_counts_each_rule_and_repeats(spark):
    log = lines(spark, [GOOD, GOOD, "", "", "a\tb", "2026-01-05\tbad\tA\tB\t1.00\tC", GOOD + "\tx"])
    row = validation.validate_purchase_lines(log).first()
    assert (row["lines"], row["good"], row["empty"], row["too_few_fields"], row["bad_price"], row["bad_time"]) == (
        7,
        3,
        2,
        1,
        0,
        1,
    )
    assert row["repeated"] == 2


def test_handover_merge_and_duplicates(spark):
    from tillroll.operators.handover import handover_duplicate_stores, merge_revenue_handovers

    files = {"h/part-r-00000": [" Alder\t1.5", "Alder\t2.5", "Birch\t1.0E7"], "h/part-r-00001": ["Alder\t4.0"]}
    rows = parse_store_revenue(handover_lines(spark, files))
    merged = {r["place"]: (r["revenue"], r["lines"], r["files"]) for r in merge_revenue_handovers(rows).collect()}
    assert merged == {" Alder": (1.5, 1, 1), "Alder": (6.5, 2, 2), "Birch": (1.0e7, 1, 1)}
    dup = [tuple(r) for r in handover_duplicate_stores(rows).collect()]
    assert dup == [("Alder", 3, 2, 2, 4.0, 1.5)]


def test_write_key_value_lines(spark, workdir):
    from tillroll.sinks.text import write_key_value

    df = spark.createDataFrame([(' "Alder\u0001', "1.5"), ("", "2")], "place string, amount string")
    dst = os.path.join(workdir, "kv")
    write_key_value(df, dst, "place", "amount")
    assert sorted(line for part in read_parts(dst) for line in part) == ['\t2', ' "Alder\u0001\t1.5']
    with pytest.raises(FAILURES):
        write_key_value(df, dst, "place", "amount")
    bad = spark.createDataFrame([("a", None)], "place string, amount string")
    with pytest.raises(FAILURES):
        write_key_value(bad, os.path.join(workdir, "kv2"), "place", "amount")
