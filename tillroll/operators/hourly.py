"""Time-of-day aggregations over typed purchases.

Two hour keys exist side by side:

* ``hour``: the integer before the first colon of ``time`` (``9:30`` and ``09:30:15`` both give 9). It drives
  the hourly average and its report.
* ``time_split``: the first two characters of ``time`` as text (``'09'``, ``'9:'``). It drives the hourly
  statistics of the analysis notebook, where it is the plot's x axis and stays text on purpose.

Every aggregation here has one small key (at most a few dozen hours or 1,440 minutes for valid times), so
Spark's partial aggregation shrinks each task's output to that many rows before the shuffle; a busy store or
hour never reaches the exchange as raw rows. Dates and stores are pooled.

Means of ``time_decimal`` are computed from whole minutes (an exact integer sum over 60 times the count), so
they do not depend on row order or partitioning. Price sums are doubles; use the ``*_exact`` variants for
sums that are reproducible to the cent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillroll.functions.columns import (
    cents,
    hour_of_time,
    hour_prefix,
    mean_of,
    mean_of_minutes,
    minute_of_day,
    time_decimal,
    time_split,
)
from tillroll.operators.columns import with_time_decimal, with_time_split

HOURLY_STATS_COLUMNS = [
    "time_split",
    "purchases",
    "avg_price",
    "min_price",
    "max_price",
    "stddev_price",
    "avg_time_decimal",
]


def enrich(purchases: DataFrame) -> DataFrame:
    """Add ``time_split`` (first two characters of time) and ``time_decimal`` (hours plus minutes over 60)."""
    return purchases.transform(with_time_split).transform(with_time_decimal)


def hour_amounts(purchases: DataFrame) -> DataFrame:
    """One (hour, price) row per purchase."""
    return purchases.select(hour_of_time("time").alias("hour"), "price")


def avg_price_by_hour(purchases: DataFrame) -> DataFrame:
    """Average purchase per hour of day, all dates and stores pooled: ``hour, avg_price, purchases``.

    NULL prices are skipped; a time without a readable hour forms the NULL hour.
    """
    return (
        hour_amounts(purchases)
        .groupBy("hour")
        .agg(mean_of("price").alias("avg_price"), F.count("price").alias("purchases"))
    )


def avg_price_by_hour_exact(purchases: DataFrame) -> DataFrame:
    """Average purchase per hour from exact cent sums: ``hour, total, purchases, avg_price``.

    Each price is rounded half-up to cents first, so ``total`` is a decimal(28,2) that is identical for
    every partitioning and row order.
    """
    return (
        purchases.select(hour_of_time("time").alias("hour"), cents("price").alias("cents"))
        .groupBy("hour")
        .agg(F.sum("cents").alias("total"), F.count("cents").alias("purchases"))
        .withColumn("avg_price", F.try_divide(F.col("total").cast("double"), F.col("purchases")))
    )


def _minutes_and_price(df: DataFrame) -> DataFrame:
    """Hour key, minute of day and price. An existing ``time_split`` column is used as it is; the minute is
    always derived from ``time`` so that means of the time of day are exact."""
    key = F.col("time_split") if "time_split" in df.columns else time_split("time")
    return df.select(key.alias("time_split"), minute_of_day("time").alias("minute"), "price")


def hourly_stats(purchases: DataFrame) -> DataFrame:
    """All hourly price statistics in one pass, keyed by ``time_split``.

    ``purchases`` counts non-NULL prices; ``avg_price``, ``min_price``, ``max_price`` and the sample
    deviation ``stddev_price`` (divisor n - 1, NULL below two prices) are over those prices;
    ``avg_time_decimal`` is the mean time of day of the rows with a clock time.
    """
    return (
        _minutes_and_price(purchases)
        .groupBy("time_split")
        .agg(
            F.count("price").alias("purchases"),
            mean_of("price").alias("avg_price"),
            F.min("price").cast("double").alias("min_price"),
            F.max("price").cast("double").alias("max_price"),
            F.stddev_samp(F.col("price").cast("double")).alias("stddev_price"),
            mean_of_minutes("minute").alias("avg_time_decimal"),
        )
    )


def max_price_by_hour(purchases: DataFrame) -> DataFrame:
    """Largest purchase per hour key: ``time_split, max_price``. A selection from ``hourly_stats``;
    Catalyst drops the aggregates that are not selected, so it costs one small aggregation."""
    return hourly_stats(purchases).select("time_split", "max_price")


def min_price_by_hour(purchases: DataFrame) -> DataFrame:
    """Smallest purchase per hour key (refunds are negative and count): ``time_split, min_price``."""
    return hourly_stats(purchases).select("time_split", "min_price")


def stddev_price_by_hour(purchases: DataFrame) -> DataFrame:
    """Sample standard deviation of purchases per hour key: ``time_split, stddev_price``."""
    return hourly_stats(purchases).select("time_split", "stddev_price")


def numeric_means_by_hour(enriched: DataFrame) -> DataFrame:
    """Mean of every numeric column per hour key: ``time_split, avg_<column>...``.

    Text columns are not averaged. ``time_decimal`` is averaged through whole minutes when ``time`` is
    present, which gives the same value without rounding noise.
    """
    if "time_split" not in enriched.columns:
        enriched = enrich(enriched)
    means = []
    for field in enriched.schema.fields:
        if not isinstance(field.dataType, NumericType) or field.name == "time_split":
            continue
        if field.name == "time_decimal" and "time" in enriched.columns:
            means.append(mean_of_minutes(minute_of_day("time")).alias("avg_time_decimal"))
        else:
            means.append(mean_of(field.name).alias(f"avg_{field.name}"))
    return enriched.groupBy("time_split").agg(*means)


def price_curve_by_minute(purchases: DataFrame) -> DataFrame:
    """Intraday price curve: one row per minute of the day with purchases, in time order.

    ``minute_of_day, time_decimal, avg_price, purchases``; ``purchases`` counts the rows of the minute and
    rows without a clock time form the NULL minute, placed last.
    """
    return (
        purchases.select(
            minute_of_day("time").alias("minute_of_day"), time_decimal("time").alias("time_decimal"), "price"
        )
        .groupBy("minute_of_day")
        .agg(
            F.min("time_decimal").alias("time_decimal"),
            mean_of("price").alias("avg_price"),
            F.count(F.lit(1)).alias("purchases"),
        )
        .orderBy(F.asc_nulls_last("minute_of_day"))
    )


def price_curve_by_hour(purchases: DataFrame) -> DataFrame:
    """Hourly price curve in hour-key order: ``time_split, avg_time_decimal, avg_price``.

    The x value is the mean purchase time of the hour, not its start.
    """
    return (
        _minutes_and_price(purchases)
        .groupBy("time_split")
        .agg(mean_of_minutes("minute").alias("avg_time_decimal"), mean_of("price").alias("avg_price"))
        .orderBy(F.asc_nulls_last("time_split"))
    )


def price_hour_dependence(purchases: DataFrame) -> DataFrame:
    """How far the hour of day explains the purchase amount: one row with the share of the variance between the
    hours, and the F statistic of a one-way analysis of variance.

    Purchases with a price and an hour from 0 to 23 count. Both figures are NULL where they are undefined.
    """
    prices = purchases.select(hour_prefix("time").alias("hour"), F.col("price").cast("double").alias("price"))
    per_hour = (
        prices.where("hour BETWEEN 0 AND 23 AND price IS NOT NULL")
        .groupBy("hour")
        .agg(F.count("price").alias("n"), F.sum("price").alias("total"), F.var_pop("price").alias("variance"), F.min("price").alias("low"), F.max("price").alias("high"))
        # Rounding must not move the mean of equal prices.
        .withColumn("mean", F.greatest("low", F.least("high", F.col("total") / F.col("n"))))
    )
    whole = per_hour.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("purchases"),
        F.count("hour").alias("hours"),
        F.min("mean").alias("lowest_avg_price"),
        F.max("mean").alias("highest_avg_price"),
        F.greatest(F.min("low"), F.least(F.max("high"), F.try_divide(F.sum("total"), F.sum("n")))).alias("mean"),
        F.sum(F.col("n") * F.col("variance")).alias("within"),
        F.collect_list(F.struct("n", "mean")).alias("means"),  # 24 at most
    )
    between = F.aggregate("means", F.lit(0.0), lambda total, x: total + x["n"] * (x["mean"] - F.col("mean")) ** 2)
    free = F.col("purchases") - F.col("hours")
    return whole.withColumn("between", between).select(
        "purchases",
        "hours",
        "lowest_avg_price",
        "highest_avg_price",
        F.try_divide("between", F.col("between") + F.col("within")).alias("explained_share"),
        F.when((F.col("hours") > 1) & (free > 0), F.try_divide(F.col("between") / (F.col("hours") - 1), F.col("within") / free)).alias("f_statistic"),
    )
