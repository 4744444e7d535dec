"""Work on store revenue handovers: ranking them, merging several runs, and finding repeated stores.

Handover rows are ``place, revenue`` with the store exactly as written. The ranking ranks rows and does not
add them up, so a store written on two lines is ranked twice; merging is the explicit way to add up a
store's lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import format_amount, store_key
from tillroll.operators.numbering import rank_top


def rank_handover(revenue_rows: DataFrame, k: int = 10) -> DataFrame:
    """The k handover rows with the highest revenue: ``rank, place, revenue, amount``.

    A store written on two lines is ranked once per line; ties go to the lower store in binary order.
    ``amount`` is the report text of the revenue.
    """
    rows = revenue_rows.select("place", "revenue")
    top = rank_top(rows, [F.desc_nulls_last("revenue"), F.asc_nulls_last("place")], k)
    return top.withColumn("amount", format_amount("revenue"))


def merge_revenue_handovers(revenue_rows: DataFrame) -> DataFrame:
    """Add up each store's lines across all files and runs: ``place, revenue, lines, files``.

    The store is taken exactly as written, so ``' Alder'`` and ``'Alder'`` stay apart.
    """
    return revenue_rows.groupBy("place").agg(
        F.sum("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("file_name").alias("files"),
    )


def handover_duplicate_stores(revenue_rows: DataFrame) -> DataFrame:
    """Stores on more than one handover line, compared after trimming:
    ``place, lines, files, spellings, max_revenue, min_revenue``."""
    return (
        revenue_rows.withColumn("key", store_key("place"))
        .groupBy("key")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("file_name").alias("files"),
            F.countDistinct("place").alias("spellings"),
            F.max("revenue").alias("max_revenue"),
            F.min("revenue").alias("min_revenue"),
        )
        .where(F.col("lines") >= 2)
        .withColumnRenamed("key", "place")
    )


def reconcile_store_revenue(log_revenue: DataFrame, revenue_rows: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Compare the log's revenue per store with the handover's: ``place, log_revenue, handover_revenue, status``.

    Stores are compared after trimming. ``status`` is ``only_log``, ``only_handover``, ``equal`` for revenues
    less than ``tolerance`` apart, or ``different``.
    """
    ours = log_revenue.groupBy(store_key("place").alias("place")).agg(F.sum("revenue").alias("log_revenue"), F.lit(True).alias("in_log"))
    theirs = revenue_rows.groupBy(store_key("place").alias("place")).agg(F.sum("revenue").alias("handover_revenue"), F.lit(True).alias("in_handover"))
    status = (
        F.when(F.col("in_handover").isNull(), "only_log")
        .when(F.col("in_log").isNull(), "only_handover")
        .when(F.abs(F.col("log_revenue") - F.col("handover_revenue")) < tolerance, "equal")
        .otherwise("different")
    )
    return ours.join(theirs, "place", "full_outer").select("place", "log_revenue", "handover_revenue", status.alias("status"))
