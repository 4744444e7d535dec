"""When stores stopped sending sales, and when they resumed.

Time is cut into slices as long as the shortest gap looked for. No such gap fits inside a slice, so a store's first and
last sale of each slice tell all of its gaps. Spark combines them before the shuffle, and a busy store counts no more
rows than a quiet one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import moment_of, sale_second, store_key


def store_sales_gaps(purchases: DataFrame, min_hours: int = 24) -> DataFrame:
    """Stretches of at least ``min_hours`` without a sale of a store: ``place, last_sale, next_sale, minutes``.

    A store that has not resumed by ``min_hours`` before the latest sale of all stores has an open gap, with a NULL
    ``next_sale`` and the minutes up to that latest sale. Rows without a store or a real moment are left out.
    """
    least = min_hours * 3600
    slices = (
        purchases.select(store_key("place").alias("place"), sale_second().alias("at"))
        .groupBy("place", F.floor(F.col("at") / least).alias("slice"))
        .agg(F.min("at").alias("first"), F.max("at").alias("last"))
        .where("place IS NOT NULL AND slice IS NOT NULL")
    )
    latest = slices.groupBy().agg(F.max("last").alias("latest"))
    following = F.lead("first").over(Window.partitionBy("place").orderBy("slice"))
    # The latest sale is a single row, whatever the size of the log.
    gaps = slices.withColumn("next", following).join(F.broadcast(latest), F.lit(True))
    length = F.coalesce("next", "latest") - F.col("last")
    return gaps.where(length >= least).select(
        "place", moment_of("last").alias("last_sale"), moment_of("next").alias("next_sale"), F.floor(length / 60).alias("minutes")
    )
