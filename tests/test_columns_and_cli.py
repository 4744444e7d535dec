"""DataFrame-level column derivations, and the command line."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from tests.helpers import SMALL_LOG, part_files, purchases, read_parts, small_log_text
from tillroll.__main__ import main
from tillroll.operators import columns


def test_split_fields_and_parse_amounts(spark):
    # Made-up raw lines for the test.
    df = spark.createDataFrame([("a\tb\t1.5",), ("c\td\t2\textra",)], "line string")
    split = columns.split_fields(df, ["x", "y", "amount", "note"], required=3).transform(columns.parse_amounts, "amount")
    assert [tuple(r) for r in split.collect()] == [("a", "b", 1.5, None), ("c", "d", 2.0, "extra")]
    short = spark.createDataFrame([("a\tb",)], "line string")
    with pytest.raises((PySparkException, Py4JJavaError)):
        columns.split_fields(short, ["x", "y", "amount"], required=3).collect()
    with pytest.raises((PySparkException, Py4JJavaError)):
        columns.parse_amounts(spark.createDataFrame([("abc",)], "price string")).collect()


def test_chained_derivations(spark):
    df = purchases(spark, [("d", "9:30", "  Alder\u0001", "t", 1000.375, "p")])
    out = (
        df.transform(columns.clean_store_names)
        .transform(columns.with_hour)
        .transform(columns.with_time_split)
        .transform(columns.with_time_decimal)
        .transform(columns.with_hour_label)
        .transform(columns.format_amounts, "price")
        .transform(columns.revenue_as_text, "price")
        .first()
    )
    assert (out["place"], out["hour"], out["time_split"], out["time_decimal"]) == ("Alder", 9, "9:", 9.5)
    assert (out["label"], out["amount"], out["price_text"]) == ("Stunde: 9", "1'000.38", "1000.375")


def _write_log(folder: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "day1.tsv"), "w", encoding="utf-8") as fh:
        fh.write("".join(line + "\n" for line in small_log_text()))


def test_command_line_jobs(spark, workdir):
    logs = os.path.join(workdir, "logs")
    _write_log(logs)
    main(["hourly-report", logs, os.path.join(workdir, "hourly")])
    assert [line.split("\t")[0] for part in read_parts(os.path.join(workdir, "hourly")) for line in part] == [
        "Stunde: 9",
        "Stunde: 10",
        "Stunde: 12",
        "Stunde: 14",
        "Stunde: 17",
    ]
    main(["revenue-export", logs, os.path.join(workdir, "export"), "--files", "2"])
    assert 1 <= len(part_files(os.path.join(workdir, "export"))) <= 2
    main(["top-stores-report", os.path.join(workdir, "export"), os.path.join(workdir, "top")])
    top = read_parts(os.path.join(workdir, "top"))[0]
    assert top[0] == "Alder\t1'500.00" and len(top) == 10
    main(["top-stores-report", "--from-log", logs, os.path.join(workdir, "top2")])
    assert read_parts(os.path.join(workdir, "top2"))[0] == top
    main(["ingest", logs, os.path.join(workdir, "table")])
    main(["ingest", logs, os.path.join(workdir, "table")])
    from tillroll.plans.ingest import read_ingested
    from tillroll.sinks.ledger import LedgerTable

    assert read_ingested(LedgerTable(spark, os.path.join(workdir, "table"))).count() == len(SMALL_LOG)
