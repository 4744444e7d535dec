"""Store revenue: totals, rankings, the bar-chart series and audits of the store key.

The store key is the place name with U+0000 to U+0020 stripped at both ends. Case, quotes and Unicode form
are kept, so ``'ABC'`` and ``'Abc'``, or NFC and NFD spellings, stay different stores; a NULL place is its
own store and the empty string is a store.

One store can hold a large share of all purchases. Every grouping here is an algebraic aggregate, so Spark
combines rows map-side (partial aggregation) and each task sends at most one row per store to the shuffle:
the hot store never reaches a single reducer as raw rows. Rankings use TakeOrderedAndProject, which keeps
only k rows per task.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillroll.functions.columns import STORE_PAD_CHARS, calendar_day, cents, hour_of_time, mean_of, store_key
from tillroll.operators.numbering import number_rows, rank_top

# The approximate ranking misses no store by more than the total absolute amount divided by (counters + 1).
APPROX_COUNTERS = 2000

# Buckets that the approximate ranking deals the stores into.
STORE_BUCKETS = 1 << 18


def _ranking_order(value: str) -> list:
    return [F.desc_nulls_last(value), F.asc_nulls_last("place")]


def store_amounts(purchases: DataFrame) -> DataFrame:
    """One (store, price) row per purchase, with the store key trimmed."""
    return purchases.select(store_key("place").alias("place"), "price")


def revenue_by_store(purchases: DataFrame) -> DataFrame:
    """Total revenue per store: ``place, revenue``; NULL revenue for a store without any price."""
    return store_amounts(purchases).groupBy("place").agg(F.sum("price").cast("double").alias("revenue"))


def revenue_by_store_exact(purchases: DataFrame) -> DataFrame:
    """Store revenue as an exact decimal(28,2) sum of prices rounded half-up to cents.

    The result is identical however the input is split or ordered.
    """
    return (
        purchases.select(store_key("place").alias("place"), cents("price").alias("cents"))
        .groupBy("place")
        .agg(F.sum("cents").alias("revenue"))
    )


def top_stores(purchases: DataFrame, k: int = 10) -> DataFrame:
    """The k stores with the highest revenue: ``rank, place, revenue``.

    Stores without any price are left out; ties go to the lower place in binary order, NULL place last.
    """
    return top_of_revenue(revenue_by_store(purchases), k)


def top_of_revenue(revenue: DataFrame, k: int = 10) -> DataFrame:
    """The ranking of ``top_stores`` from store totals ``place, revenue``."""
    return rank_top(revenue.where(F.col("revenue").isNotNull()), _ranking_order("revenue"), k)


def top_stores_exact(purchases: DataFrame, k: int = 10) -> DataFrame:
    """The k stores with the highest exact cent revenue: ``rank, place, revenue`` (decimal(28,2)).

    The NULL store and stores without a price are left out; ties are equal to the cent and go to the lower
    place in binary order, so the ranking never depends on partitioning.
    """
    revenue = revenue_by_store_exact(purchases).where(
        F.col("place").isNotNull() & F.col("revenue").isNotNull()
    )
    return rank_top(revenue, _ranking_order("revenue"), k)


def stores_by_revenue(purchases: DataFrame) -> DataFrame:
    """All stores from lowest to highest revenue, numbered: ``position, place, revenue``.

    Ties go to the lower place in binary order; NULL revenue and the NULL place sort last. The numbering
    is distributed (see ``number_rows``).
    """
    revenue = revenue_by_store(purchases)
    return number_rows(revenue, [F.asc_nulls_last("revenue"), F.asc_nulls_last("place")], "position")


def avg_price_by_store_hour(purchases: DataFrame) -> DataFrame:
    """Purchases, revenue and average purchase for each store and hour of day with rows.

    ``place, hour, purchases, revenue, avg_price``; summing revenue over hours gives ``revenue_by_store``.
    """
    return (
        purchases.select(store_key("place").alias("place"), hour_of_time("time").alias("hour"), "price")
        .groupBy("place", "hour")
        .agg(
            F.count("price").alias("purchases"),
            F.sum("price").cast("double").alias("revenue"),
            mean_of("price").alias("avg_price"),
        )
    )


def store_name_variants(purchases: DataFrame) -> DataFrame:
    """Raw store spellings that trimming merges into one store: ``raw_place, trimmed, rows, spellings``.

    Only spellings whose trimmed value is shared with another raw spelling are listed.
    """
    per_spelling = (
        purchases.where(F.col("place").isNotNull())
        .groupBy(F.col("place").alias("raw_place"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("trimmed", store_key("raw_place"))
    )
    same_store = F.count(F.lit(1)).over(Window.partitionBy("trimmed"))
    return per_spelling.withColumn("spellings", same_store).where("spellings >= 2").select("raw_place", "trimmed", "rows", "spellings")


@F.pandas_udf(StructType([StructField("clean", StringType()), StructField("folded", StringType())]))
def _clean_names(places: pd.Series) -> pd.DataFrame:
    """A store name in composed Unicode form without outer quotes and padding, and its form for comparing."""
    clean = [unicodedata.normalize("NFC", place.strip(STORE_PAD_CHARS + '"')) for place in places]
    folded = [unicodedata.normalize("NFD", unicodedata.normalize("NFD", name).casefold()) for name in clean]
    return pd.DataFrame({"clean": clean, "folded": folded})


def store_name_mapping(purchases: DataFrame) -> DataFrame:
    """One proposed store name for every raw spelling: ``raw_place, store, rows``.

    Spellings that differ only in case, outer quotes, padding or Unicode form are one store. It gets the clean
    name with the most rows, or the first of them in binary order. Names are cleaned once per spelling, after
    the purchases have been counted.
    """
    spellings = purchases.where(F.col("place").isNotNull()).groupBy(F.col("place").alias("raw_place")).agg(F.count(F.lit(1)).alias("rows"))
    named = spellings.withColumn("name", _clean_names("raw_place")).select("raw_place", "rows", "name.clean", "name.folded")
    weighed = named.withColumn("weight", F.sum("rows").over(Window.partitionBy("folded", "clean")))
    preferred = Window.partitionBy("folded").orderBy(F.desc("weight"), "clean")
    return weighed.select("raw_place", F.first("clean").over(preferred).alias("store"), "rows")


def approx_top_stores(purchases: DataFrame, k: int = 10, counters: int = APPROX_COUNTERS) -> DataFrame:
    """The k highest-revenue stores without totals for every store: ``rank, place, revenue_estimate``.

    Stores are dealt into a fixed number of buckets by a hash. Only stores in the ``2 * counters + k`` buckets
    with the largest income (refunds left out) are summed, exactly. With T the sum of absolute prices, a store
    in any other bucket earns at most T / (counters + 1), and enough stores are summed to fill the ranking
    with ones that lose no more than that. So no store over twice that above the true k-th place is missed.
    """
    amounts = store_amounts(purchases).withColumn("bucket", F.pmod(F.xxhash64("place"), F.lit(STORE_BUCKETS)))
    income = amounts.groupBy("bucket").agg(F.sum(F.greatest("price", F.lit(0.0))).alias("income"))
    largest = income.orderBy(F.desc("income"), "bucket").limit(2 * counters + k).select("bucket")
    summed = amounts.join(F.broadcast(largest), "bucket", "left_semi").groupBy("place")
    estimates = summed.agg(F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue_estimate"))
    return rank_top(estimates, _ranking_order("revenue_estimate"), k)


def revenue_by_store_day(purchases: DataFrame) -> DataFrame:
    """Number of priced purchases and revenue of each store and calendar day, however the date is written.
    Dates that are no real day form a row of their own with a NULL day."""
    return (
        purchases.select(store_key("place").alias("place"), calendar_day("date").alias("day"), "price")
        .groupBy("place", "day")
        .agg(F.count("price").alias("purchases"), F.sum("price").alias("revenue"))
    )


def revenue_history(purchases: DataFrame) -> DataFrame:
    """How each store's revenue of a purchase day grew with the files received on each day.

    Takes typed purchases with ``received_at``; those without a real calendar day are left out. ``added_*``
    covers the lines received on ``received_date``, ``purchases`` and ``revenue`` all received up to then.
    """
    added = (
        purchases.select(
            store_key("place").alias("place"),
            calendar_day("date").alias("purchase_date"),
            F.col("received_at").cast("date").alias("received_date"),
            "price",
        )
        .where(F.col("purchase_date").isNotNull())
        .groupBy("place", "purchase_date", "received_date")
        .agg(F.count(F.lit(1)).alias("added_purchases"), F.sum("price").alias("added_revenue"))
    )
    so_far = Window.partitionBy("place", "purchase_date").orderBy("received_date")
    return added.withColumns(
        {"purchases": F.sum("added_purchases").over(so_far), "revenue": F.sum("added_revenue").over(so_far)}
    )


def sales_cube(purchases: DataFrame) -> DataFrame:
    """Purchases and revenue by month, product group and way of payment, with every subtotal and the total.

    ``all_months``, ``all_types`` and ``all_payments`` mark pooled columns, which tells a subtotal from a missing
    value. The subtotals are formed from the finest level, not from the purchases.
    """
    keys = {"month": "all_months", "type": "all_types", "payment_type": "all_payments"}
    finest = (
        purchases.select(F.trunc(calendar_day("date"), "month").alias("month"), "type", "payment_type", "price")
        .groupBy(*keys)
        .agg(F.count("price").alias("purchases"), F.sum("price").alias("revenue"))
    )
    pooled = [(F.grouping(key) == 1).alias(flag) for key, flag in keys.items()]
    return finest.cube(*keys).agg(*pooled, F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue"))
