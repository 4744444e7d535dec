"""The enriched CSV gives back every generated row unchanged: strings byte for byte, NULL apart from ''."""

from __future__ import annotations

import math
import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.helpers import part_files
from tillroll.operators.hourly import enrich, hourly_stats
from tillroll.plans import reports
from tillroll.sources import csv
from tillroll.sources.csv import ENRICHED_SCHEMA, read_enriched_csv, write_enriched_csv

# Made-up cell values for the test, built from characters that trouble CSV: quotes, separators, line
# breaks, padding, control characters and non-ASCII text.
tricky = st.text(
    alphabet=st.sampled_from(list('ab ,;"\'\\\n\r\t\u0001é́中#=') + ["\u0000"]), max_size=8
)
cells = st.one_of(st.none(), st.just(""), tricky)
doubles = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True, width=64))
rows = st.tuples(cells, cells, cells, cells, doubles, cells, cells, doubles)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(rows, min_size=1, max_size=30))
def test_enriched_csv_round_trip(spark, batch):
    path = os.path.join(tempfile.mkdtemp(prefix="tillroll-csv-"), "out")
    write_enriched_csv(spark.createDataFrame(batch, ENRICHED_SCHEMA), path)
    back = [tuple(r) for r in read_enriched_csv(spark, path).collect()]
    key = repr
    assert len(back) == len(batch)
    for got, want in zip(sorted(back, key=key), sorted(batch, key=key)):
        assert all(_same(x, y) for x, y in zip(got, want)), (got, want)


def test_a_large_partition_is_written_as_many_files(spark, workdir, monkeypatch):
    monkeypatch.setattr(csv, "ROWS_PER_FILE", 10)
    # Made-up purchases in one partition.
    log = spark.range(0, 95, 1, 1).selectExpr(
        "'2024-01-02' AS date", "concat(id % 3 + 9, ':15') AS time", "concat('Alder\n', id) AS place", "'Toys' AS type",
        "CAST(id AS DOUBLE) AS price", "CAST(NULL AS STRING) AS payment_type",
    )
    path = os.path.join(workdir, "out")
    back = reports.enriched_csv_roundtrip(log, path)
    assert len(part_files(path)) == 10
    assert sorted(back.collect(), key=repr) == sorted(enrich(log).collect(), key=repr)


def test_hourly_stats_of_a_csv_in_many_files(spark, workdir, monkeypatch):
    monkeypatch.setattr(csv, "ROWS_PER_FILE", 7)
    # Made-up purchases in one partition; whole prices, so that sums are exact.
    log = spark.range(0, 60, 1, 1).selectExpr(
        "'2024-01-02' AS date", "concat(id % 4 + 9, ':30') AS time", "'Alder' AS place", "'Toys' AS type",
        "CAST(id % 2 AS DOUBLE) AS price", "'Cash' AS payment_type",
    )
    path = os.path.join(workdir, "out")
    write_enriched_csv(enrich(log), path)
    assert len(part_files(path)) == 9
    found, wanted = reports.hourly_stats_from_enriched_csv(spark, path), hourly_stats(log)
    columns = ["time_split", "purchases", "min_price", "max_price", "avg_price", "avg_time_decimal"]
    assert sorted(found.select(columns).collect()) == sorted(wanted.select(columns).collect())
