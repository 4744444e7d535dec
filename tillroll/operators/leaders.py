"""Stores that no other store beats in revenue, purchases and mean price together.

A store is compared only with those that are still unbeaten. Each task does so for its share of the stores, and the few that
are left of every share are compared with each other.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import cents, store_key

TOTALS = "place string, revenue decimal(28,2), purchases bigint"


def unbeaten(totals: list[tuple[int, int]]) -> list[int]:
    """Places of the (revenue, purchases) pairs that no other pair beats, the mean taking part too.

    In the order of falling revenue only earlier pairs can beat a later one. Those worth comparing form stairs: the more
    purchases, the lower the mean.
    """
    order = sorted(range(len(totals)), key=lambda i: (-totals[i][0], -totals[i][1]))
    kept: list[int] = []
    stairs: list[tuple[int, int]] = []  # (purchases, revenue), purchases rising
    for i in order:
        revenue, purchases = totals[i]
        at = bisect_left(stairs, purchases, key=lambda step: step[0])
        if at < len(stairs):
            n, sum_of_n = stairs[at]
            # Means are compared as fractions, without rounding.
            if sum_of_n * purchases >= revenue * n:
                if (n, sum_of_n) == (purchases, revenue):
                    kept.append(i)
                continue
        kept.append(i)
        end = at + (at < len(stairs) and stairs[at][0] == purchases)
        start = at
        while start and stairs[start - 1][1] * purchases <= revenue * stairs[start - 1][0]:
            start -= 1
        stairs[start:end] = [(purchases, revenue)]
    return kept


def leading_stores(purchases: DataFrame) -> DataFrame:
    """``place, revenue, purchases, avg_price`` of every unbeaten store; a store beats another if it is at least as high in all
    three figures and higher in one. Prices are rounded to whole cents first; rows without a store or price are left out."""
    sales = purchases.select(store_key("place").alias("place"), cents("price").alias("cents")).where("place IS NOT NULL AND cents IS NOT NULL")
    totals = sales.groupBy("place").agg(F.sum("cents").alias("revenue"), F.count("cents").alias("purchases"))

    def leave_unbeaten(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        front = pd.DataFrame({"place": [], "revenue": [], "purchases": []})
        for frame in frames:
            front = pd.concat([front, frame]) if len(front) else frame
            pairs = [(int(revenue.scaleb(2)), n) for revenue, n in zip(front["revenue"], front["purchases"].tolist())]
            front = front.iloc[unbeaten(pairs)]
        if len(front):
            yield front

    shares = totals.mapInPandas(leave_unbeaten, TOTALS)
    fronts = shares.repartition(1).mapInPandas(leave_unbeaten, TOTALS)
    return fronts.withColumn("avg_price", F.col("revenue").cast("double") / F.col("purchases"))
