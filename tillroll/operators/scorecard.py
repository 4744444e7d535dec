"""One line for each store: revenue, rank, refunds, busiest hour and best-selling product group.

The purchases are read and summed once, by store, hour and product group. Every figure comes from those sums, so a
store with very many purchases reaches the shuffle as a few rows for each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import cents, hour_prefix, store_key
from tillroll.operators.numbering import number_rows


def store_scorecard(purchases: DataFrame) -> DataFrame:
    """``place, rank, revenue, purchases, refunds, busiest_hour, top_type`` for each store, in exact cents.

    Purchases without a store or a price are left out. ``refunds`` sums the negative prices. Rank 1 has the highest
    revenue; ties go to the lower name, the earlier hour and the lower product group. A store without any readable
    hour, or without any product group, has NULL there.
    """
    sold = purchases.where("place IS NOT NULL AND price IS NOT NULL").select(
        store_key("place").alias("place"), hour_prefix("time").alias("hour"), "type", cents("price").alias("amount")
    )
    sums = sold.groupBy("place", "hour", "type").agg(
        F.sum("amount").alias("revenue"),
        F.count(F.lit(1)).alias("purchases"),
        F.sum(F.least("amount", F.lit(0).cast("decimal(18,2)"))).alias("refunds"),
    )
    place, hour, kind = F.col("place"), F.col("hour"), F.col("type")
    levels = sums.groupingSets([[place], [place, hour], [place, kind]], place, hour, kind).agg(
        F.grouping("hour").alias("all_hours"),
        F.grouping("type").alias("all_types"),
        *[F.sum(name).alias(name) for name in ("revenue", "purchases", "refunds")],
    )
    whole = (F.col("all_hours") == 1) & (F.col("all_types") == 1)
    by_hour = (F.col("all_hours") == 0) & hour.isNotNull()
    by_type = (F.col("all_types") == 0) & kind.isNotNull()
    # The smallest pair holds the highest figure and, among equals, the first value.
    cards = levels.groupBy("place").agg(
        F.max(F.when(whole, F.col("revenue"))).cast("decimal(28,2)").alias("revenue"),
        F.max(F.when(whole, F.col("purchases"))).alias("purchases"),
        F.max(F.when(whole, F.col("refunds"))).cast("decimal(28,2)").alias("refunds"),
        F.min(F.when(by_hour, F.struct(-F.col("purchases"), hour.alias("hour"))))["hour"].alias("busiest_hour"),
        F.min(F.when(by_type, F.struct(-F.col("revenue"), kind.alias("type"))))["type"].alias("top_type"),
    )
    ranked = number_rows(cards, [F.desc("revenue"), F.asc("place")], "rank")
    return ranked.select("place", "rank", "revenue", "purchases", "refunds", "busiest_hour", "top_type")
