"""The notebook run saves every section, each equal to the operator it comes from."""

from __future__ import annotations

import os

from tests.helpers import SMALL_LOG, lines, purchases, small_log_text
from tillroll.operators import hourly, stores
from tillroll.plans.notebook import notebook_report


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_notebook_sections(spark, workdir):
    # Made-up log for the test: the thirteen purchases plus one malformed line, which is skipped.
    log = lines(spark, small_log_text() + ["not a purchase"])
    table = purchases(spark, SMALL_LOG)
    dst = os.path.join(workdir, "notebook")
    summary = {r["section"]: (r["rows"], r["path"]) for r in notebook_report(log, dst, purchases=table).collect()}
    assert set(summary) == {
        "enriched_csv",
        "preview",
        "preview_time_split_price",
        "hourly_stats",
        "top_stores",
        "price_curve_by_minute",
        "price_curve_by_hour",
        "stores_by_revenue",
    }
    assert summary["enriched_csv"][0] == 13 and summary["preview"][0] == 10
    assert summary["preview_time_split_price"][0] == 5 and summary["top_stores"][0] == 10
    saved = spark.read.parquet(summary["hourly_stats"][1])
    assert _rows(saved) == _rows(hourly.hourly_stats(table))
    bars = spark.read.parquet(summary["stores_by_revenue"][1])
    assert _rows(bars) == _rows(stores.stores_by_revenue(table))
