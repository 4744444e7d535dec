"""Which earlier purchase each refund cancels.

In a store's sales of one amount, a refund takes back the latest purchase that no refund before it has taken back. That
makes purchases and refunds opening and closing brackets, and a refund's purchase is the bracket that opened its level:
the latest purchase after which as many were open as before the refund. Levels are running balances, so no sale is
compared with another.

Purchases of an amount that the store never refunded are left out first, before sales are put in order. Refunded amounts are
few beside the sales, so they are looked up in a hash table and no sale is sorted for it.

A busy store's sales of one amount can be very many. Their balance is therefore formed for each day alone, and the days'
balances, one row for each, are added up before they are joined back. No task has to hold more than a day of one amount,
or one level of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import moment_of, sale_second, store_key
from tillroll.session import checkpoint_dir

KEY = ("place", "amount")


def refund_matches(purchases: DataFrame) -> DataFrame:
    """One row for every refund: ``place, amount, refunded_at, purchased_at``, the last NULL if nothing is left to cancel.

    Rows without a store, a price other than zero or a real moment are left out. A purchase made at the moment of a refund
    counts as made before it.
    """
    checkpoint_dir(purchases.sparkSession)
    sales = purchases.select(
        store_key("place").alias("place"), F.abs("price").alias("amount"), F.signum("price").cast("int").alias("step"), sale_second().alias("at")
    ).where("place IS NOT NULL AND amount > 0 AND NOT isnan(amount)")
    refunded = sales.where("step < 0").select(*KEY).distinct()
    sales = sales.join(refunded.hint("shuffle_hash"), [*KEY], "left_semi")
    sales = sales.withColumn("day", F.floor(F.col("at") / 86400)).where("day IS NOT NULL").checkpoint()

    in_order = [F.col("at"), F.desc("step")]
    so_far = Window.partitionBy(*KEY, "day").orderBy(*in_order).rowsBetween(Window.unboundedPreceding, 0)
    within = sales.withColumn("balance", F.sum("step").over(so_far)).withColumn("lowest", F.min("balance").over(so_far))
    days = within.groupBy(*KEY, "day").agg(F.sum("step").alias("sum"), F.min("balance").alias("low"))
    earlier = Window.partitionBy(*KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        days.withColumn("before", F.coalesce(F.sum("sum").over(earlier), F.lit(0)))
        .withColumn("low_before", F.least(F.lit(0), F.min(F.col("before") + F.col("low")).over(earlier)))
        .select(*KEY, "day", "before", "low_before")
    )

    # Refunds that find nothing to cancel pull the balance to a new low; the level counts from the lowest point so far.
    balance = F.col("before") + F.col("balance")
    level = balance - F.least("low_before", F.col("before") + F.col("lowest"))
    levels = within.join(days, [*KEY, "day"]).select(*KEY, "at", "step", (level + F.when(F.col("step") < 0, 1).otherwise(0)).alias("level"))
    previous = Window.partitionBy(*KEY, "level").orderBy(*in_order)
    opened = F.when(F.lag("step").over(previous) > 0, F.lag("at").over(previous))
    matched = levels.withColumn("opened", opened).where("step < 0")
    return matched.select(*KEY, moment_of("at").alias("refunded_at"), moment_of("opened").alias("purchased_at"))
