"""Distributed numbering gives the same positions as numbering a sorted list."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tillroll.operators.numbering import number_rows, rank_top


def test_number_rows_matches_a_plain_sort(spark):
    rng = random.Random(3)
    # Made-up rows for the test: many ties on the value, some NULL values, unique keys.
    rows = [(f"k{i:05d}", rng.choice([None, *range(40)])) for i in range(3000)]
    df = spark.createDataFrame(rows, "key string, value int").repartition(17)
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    try:
        numbered = number_rows(df, [F.asc_nulls_last("value"), F.asc("key")], "position").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    expected = sorted(rows, key=lambda r: (r[1] is None, r[1] if r[1] is not None else 0, r[0]))
    got = sorted(((r["position"], r["key"], r["value"]) for r in numbered))
    assert got == [(i + 1, k, v) for i, (k, v) in enumerate(expected)]


def test_rank_top_keeps_k_in_order(spark):
    df = spark.createDataFrame([(f"s{i}", float(i % 50)) for i in range(500)], "place string, revenue double")
    top = rank_top(df.repartition(9), [F.desc("revenue"), F.asc("place")], 10).collect()
    assert [r["rank"] for r in top] == list(range(1, 11))
    assert [r["place"] for r in top] == sorted((f"s{i}" for i in range(500) if i % 50 == 49))[:10]
