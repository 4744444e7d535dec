"""Revenue from a small saved sample of the purchases, with an error bound.

The sample is drawn by priority: a purchase's amount over a random number between 0 and 1. The purchases with the highest
priorities are kept, so large amounts are nearly sure to be among them. With the highest priority left out as threshold, a
purchase kept stands for the threshold or, if larger, its own amount, and sums over any part of the log come out right on
average. Each task keeps only as many rows as the sample has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SAMPLE_ROWS = 10_000


def save_sample(purchases: DataFrame, path: str, row_id: list[Column], rows: int = SAMPLE_ROWS, seed: int = 0) -> None:
    """Save at most so many purchases with their ``weight``, how many purchases each stands for.

    ``row_id`` tells every purchase from all others, repeated ones included. The same seed and ids give the same sample,
    however the log is split. ``threshold`` is the amount that purchases of weight over 1 stand for, 0 if all are kept.
    """
    chance = (F.xxhash64(F.lit(seed), *row_id).bitwiseAND(F.lit((1 << 52) - 1)) + 1) / F.lit(float(1 << 52))
    size = F.abs("price")
    drawn = (
        purchases.where("price IS NOT NULL AND NOT isnan(price)")
        .withColumns({"_priority": size / chance, "_id": F.xxhash64(F.lit(seed + 1), *row_id)})
        .orderBy(F.desc("_priority"), "_id")
        .limit(rows + 1)
    )
    # From here on there are no more rows than the sample has.
    in_order = Window.orderBy(F.desc("_priority"), "_id")
    place = drawn.withColumns({"_place": F.row_number().over(in_order), "_left_out": F.nth_value("_priority", rows + 1).over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))})
    threshold = F.coalesce("_left_out", F.lit(0.0))
    weight = F.when(size < threshold, threshold / size).otherwise(1.0)
    sample = place.where(F.col("_place") <= rows).withColumns({"weight": weight, "threshold": threshold})
    sample.drop("_priority", "_id", "_place", "_left_out").write.parquet(path)


def sampled_revenue(spark: SparkSession, path: str) -> DataFrame:
    """Revenue by way of payment from a saved sample alone: ``payment_type, revenue, error_bound``.

    A bound is four standard deviations and a few thresholds for rows that the sample may lack, but never more than 2.9
    standard deviations of the sum of all amounts: 2.9% of them for 10,000 rows. It is 0 if the sample holds the whole log.
    """
    sample = spark.read.parquet(path)
    stands_for = F.greatest(F.abs("price"), "threshold")
    # Rows that are sure to be drawn add no variance.
    variance = F.col("threshold") * F.greatest(F.col("threshold") - F.abs("price"), F.lit(0.0))
    sums = sample.groupBy("payment_type").agg(
        F.sum(F.signum("price") * stands_for).alias("revenue"),
        F.sum(stands_for).alias("amounts"),
        F.count(F.lit(1)).alias("rows"),
        (4 * F.sqrt(F.sum(variance)) + 8 * F.max("threshold")).alias("bound"),
    )
    everything = Window.partitionBy()
    most = 2.9 * F.sum("amounts").over(everything) / F.sqrt(F.sum("rows").over(everything))
    return sums.select("payment_type", "revenue", F.least("bound", most).alias("error_bound"))
