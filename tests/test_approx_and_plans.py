"""The approximate ranking keeps its error bound against a brute-force answer; plans have the intended
shape; laws that tie the results together hold on the real tables."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import purchases
from tillroll.operators import hourly, stores
from tillroll.plans import queries


def _brute_force(rows):
    totals: dict = {}
    for _, _, place, _, price, _ in rows:
        key = place.strip("".join(chr(c) for c in range(0x21))) if place is not None else None
        if price is not None:
            totals[key] = totals.get(key, 0.0) + price
        else:
            totals.setdefault(key, 0.0)
    return totals


@pytest.mark.parametrize("counters,partitions", [(2000, 4), (20, 8), (10, 3)])
def test_approx_top_stores_error_bound(spark, counters, partitions):
    rng = random.Random(7)
    names = [f"store{i:03d}" for i in range(120)]
    weights = [1.0 / (i + 1) for i in range(120)]
    rows = []
    for _ in range(6000):
        place = rng.choices(names, weights)[0]
        price = round(rng.uniform(-20, 400), 2) if rng.random() > 0.01 else None
        rows.append(("d", "10:00", place if rng.random() > 0.01 else None, "t", price, "p"))
    df = purchases(spark, rows).repartition(partitions)
    got = stores.approx_top_stores(df, 10, counters=counters).orderBy("rank").collect()
    truth = _brute_force(rows)
    total_abs = sum(abs(r[4]) for r in rows if r[4] is not None)
    error = total_abs / (counters + 1)
    ranked = sorted(truth.values(), reverse=True)
    tenth = ranked[9]
    assert len(got) == 10 and len({r["place"] for r in got}) == 10
    assert [r["rank"] for r in got] == list(range(1, 11))
    for r in got:
        assert abs(r["revenue_estimate"] - truth[r["place"]]) <= error + 1e-6
    listed = {r["place"] for r in got}
    if counters >= 2000:
        assert all(place in listed for place, v in truth.items() if v > tenth + 2 * error)
        assert all(truth[p] >= tenth - 2 * error for p in listed)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_plans_stay_in_the_jvm_and_combine_before_the_shuffle(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for name in ["avg_price_by_hour", "revenue_by_store", "hourly_stats", "avg_price_by_store_hour", "read_purchase_lines"]:
        plan = _plan(getattr(queries, name)(spark, root))
        assert "Python" not in plan and "ArrowEval" not in plan, name
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(queries.revenue_by_store(spark, root))
        assert "partial_sum" in plan and plan.index("Exchange") < plan.rindex("partial_sum")
        assert "TakeOrderedAndProject" in _plan(queries.top_stores(spark, root))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_scans_read_only_needed_columns(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    plan = _plan(queries.revenue_by_store(spark, root))
    assert "ReadSchema: struct<place:string,price:double>" in plan


def test_store_revenues_add_up_and_exact_sums_ignore_partitioning(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    table = spark.read.parquet(f"{root}/purchases.parquet")
    total = table.agg(F.sum("price")).first()[0]
    by_store = stores.revenue_by_store(table).agg(F.sum("revenue")).first()[0]
    assert abs(total - by_store) < 1e-6 * abs(total)

    def key(row):
        return tuple((v is None, v if v is not None else 0) for v in row)

    exact_a = sorted((tuple(r) for r in stores.revenue_by_store_exact(table).collect()), key=key)
    exact_b = sorted(
        (tuple(r) for r in stores.revenue_by_store_exact(table.repartition(13, "price")).collect()), key=key
    )
    assert exact_a == exact_b
    per_hour = stores.avg_price_by_store_hour(table).groupBy("place").agg(F.sum("revenue").alias("r"))
    whole = stores.revenue_by_store(table).withColumnRenamed("place", "store")
    joined = per_hour.join(whole, per_hour["place"].eqNullSafe(whole["store"]))
    assert joined.count() == whole.count()
    assert joined.where(F.abs(F.col("r") - F.col("revenue")) > 1e-6).count() == 0


def test_min_mean_max_order(spark, data_dir):
    table = spark.read.parquet(os.path.join(data_dir, "odd", "purchases.parquet"))
    stats = hourly.hourly_stats(table).where("purchases > 0").collect()
    assert stats and all(r["min_price"] <= r["avg_price"] + 1e-9 <= r["max_price"] + 2e-9 for r in stats)
