"""Purchases whose amount is far from what is usual in their store.

The usual amount is an exact median. A histogram of price ranges, which Spark combines before the shuffle, first tells between
which bounds a store's median and spread lie. Most ranges can then hold neither a middle price nor an unusual one, and their
purchases are only counted. The purchases of the other ranges are looked at one by one.

Equal prices among these are counted, and the counts are refined in two steps: a histogram tells in which range a store's
middle purchases lie, and only the prices of that range are sorted. So no task sorts all prices of a busy store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import store_key
from tillroll.session import checkpoint_dir

#: Prices as decimal numbers, from their shortest text. One digit is left over for each of two means of two values.
EXACT = "decimal(28,14)"
#: Parts that the purchases of a store are dealt into.
SHARES = 64


def _range_of(value: str) -> Column:
    """Number of the range of a value. Ranges are narrow near zero and grow with the values, by about a twentieth from one to the next."""
    about = F.col(value).cast("double")
    return F.floor(F.signum(about) * F.log1p(F.abs(about)) * 20)


def _with_bounds(ranges: DataFrame, least: str, most: str, name: str) -> DataFrame:
    """Add ``<name>_from`` and ``<name>_to``, between which the median of a store's values lies if those of a range lie between
    ``least`` and ``most``."""
    store = Window.partitionBy("place")
    ranges = ranges.withColumns({"upto_least": F.sum("times").over(store.orderBy(least)), "upto_most": F.sum("times").over(store.orderBy(most))})
    low = F.min(F.when(F.col("upto_least") * 2 >= F.col("all"), F.col(least)))
    high = F.min(F.when(F.col("upto_most") * 2 > F.col("all"), F.col(most)))
    return ranges.withColumns({f"{name}_from": low.over(store), f"{name}_to": high.over(store)})


def _price_ranges(sales: DataFrame, times_spread: int) -> DataFrame:
    """``place, range, times, low, middle, outer``: each store's price ranges with their number of purchases and lowest price.

    Only ``middle`` ranges hold different prices of which one can decide on the median or the spread. Only ``outer`` ranges can
    hold a price that is more than ``times_spread`` times the spread away from the median.
    """
    ranges = sales.groupBy("place", _range_of("price").alias("range")).agg(
        F.count(F.lit(1)).alias("times"), F.min("price").try_cast(EXACT).alias("low"), F.max("price").try_cast(EXACT).alias("high")
    )
    ranges = ranges.withColumn("all", F.sum("times").over(Window.partitionBy("place")))
    ranges = _with_bounds(ranges, "low", "high", "median")
    # The least and the greatest difference from the median that a price of the range can have.
    nearest = F.greatest(F.col("low") - F.col("median_to"), F.col("median_from") - F.col("high"), F.lit(0))
    farthest = F.greatest(F.col("high") - F.col("median_from"), F.col("median_to") - F.col("low"))
    ranges = _with_bounds(ranges.withColumns({"nearest": nearest, "farthest": farthest}), "nearest", "farthest", "spread")
    middle = F.expr("low < high AND (nearest = 0 OR nearest <= spread_to AND farthest >= spread_from)")
    outer = F.col("farthest") > F.col("spread_from") * times_spread
    return ranges.select("place", "range", "times", "low", middle.alias("middle"), outer.alias("outer"))


def _medians(counted: DataFrame, value: str, name: str) -> DataFrame:
    """``place`` and the exact median of the values that ``times`` counts, the mean of the middle two if their number is even."""
    ranged = counted.withColumn("range", _range_of(value))
    by_range = Window.partitionBy("place").orderBy("range")
    middle = (
        ranged.groupBy("place", "range")
        .agg(F.sum("times").alias("held"))
        .withColumns({"upto": F.sum("held").over(by_range), "all": F.sum("held").over(Window.partitionBy("place"))})
        .withColumn("before", F.col("upto") - F.col("held"))
        .where("2 * before <= all AND 2 * upto >= all")
        .select("place", "range", "before", "all")
    )
    upto = F.col("before") + F.sum("times").over(Window.partitionBy("place", "range").orderBy(value))
    near = ranged.join(middle, ["place", "range"]).withColumn("upto", upto)
    # The first value that half of all reach, and the first that more than half reach.
    low = F.min(F.when(F.col("upto") * 2 >= F.col("all"), F.col(value)))
    high = F.min(F.when(F.col("upto") * 2 > F.col("all"), F.col(value)))
    half = F.lit("0.5").cast("decimal(1,1)")
    middle_two = near.groupBy("place").agg(low.alias("low"), high.alias("high"))
    return middle_two.select("place", ((F.col("low") + F.col("high")) * half).alias(name))


def price_outliers(purchases: DataFrame, times_spread: int = 5) -> DataFrame:
    """``date, time, place, price, median_price, spread`` of every purchase whose price differs from the median of its store by
    more than ``times_spread`` times the median of those differences.

    Rows without a store or price are left out. Differences are taken between decimal numbers.
    """
    checkpoint_dir(purchases.sparkSession)
    sales = purchases.select("date", "time", store_key("place").alias("place"), "price").where("place IS NOT NULL")
    exact = F.col("price").try_cast(EXACT)
    sales = sales.where(exact.isNotNull())
    ranges = _price_ranges(sales, times_spread).checkpoint()
    single = ranges.where("middle OR outer").select("place", "range", "middle", "outer")
    sales = sales.withColumn("range", _range_of("price")).join(single.hint("shuffle_hash"), ["place", "range"]).drop("range").checkpoint()
    prices = sales.where("middle").groupBy("place", "price").agg(F.count(F.lit(1)).alias("times"))
    # In each other range, the lowest price stands for all: they are equal, or on the same side of the median and of the spread.
    others = ranges.where("NOT middle").select("place", F.col("low").alias("exact"), "times")
    counted = prices.select("place", exact.alias("exact"), "times").unionByName(others).checkpoint()
    medians = _medians(counted, "exact", "median_price")
    apart = counted.join(medians, "place").select("place", "median_price", F.abs(F.col("exact") - F.col("median_price")).alias("apart"), "times").checkpoint()
    usual = _medians(apart, "apart", "spread").join(apart.select("place", "median_price").distinct(), "place")
    # Doubles rule out nearly all purchases, and decimal numbers decide on the others.
    about = F.abs(F.col("price") - F.col("median_price").cast("double")) > F.col("spread").cast("double") * (times_spread * 0.999)
    # A busy store's purchases are dealt to several tasks, each of which gets the store's medians.
    share = F.pmod(F.xxhash64("date", "time", "price"), F.lit(SHARES)).cast("int")
    usual = usual.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    far = sales.where("outer").withColumn("share", share).join(usual, ["place", "share"]).where(about).where(F.abs(exact - F.col("median_price")) > F.col("spread") * times_spread)
    return far.select("date", "time", "place", "price", F.col("median_price").cast("double"), F.col("spread").cast("double"))
