"""How much hour, store, product group and way of payment each explain of the purchase amount.

A least-squares estimate adds up a constant and one effect for each value of each attribute. It needs only sums: how
often two values meet, and the total amount of each value. Spark forms those in one pass over the purchases. The
attribute with the most values, in practice the store, is solved for within Spark, value by value, so its number of
values does not matter. What is left is one small system of equations over the values of the other three.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import hour_prefix, store_key
from tillroll.session import checkpoint_dir

ATTRIBUTES = ("hour", "place", "type", "payment_type")

# Values that the three smaller attributes may have together; the equations then take up to 130 MB.
MOST_VALUES = 4_000


def _explained(products: np.ndarray, totals: np.ndarray) -> float:
    """Squared error that the best effects remove, given the products of the columns and their totals."""
    scale = np.sqrt(np.maximum(np.diag(products), 1e-300))
    values, vectors = np.linalg.eigh(products / np.outer(scale, scale))
    # Directions without weight belong to effects that others already express.
    kept = values > 1e-9 * max(values.max(initial=0.0), 1.0)
    along = vectors[:, kept].T @ (totals / scale)
    return float(along @ (along / values[kept]))


def _dense(pairs: DataFrame, size: int) -> np.ndarray:
    """The symmetric matrix of (a, b, weight); at most MOST_VALUES squared rows."""
    found = pairs.toPandas()
    matrix = np.zeros((size, size))
    matrix[found["a"].to_numpy(int), found["b"].to_numpy(int)] = found["weight"].to_numpy(float)
    return matrix


def price_drivers(purchases: DataFrame) -> DataFrame:
    """``attribute, values, share_alone, share_added`` for each of the four attributes.

    ``share_alone`` is the share of the variance of the price that the attribute explains alone, ``share_added`` what
    all four explain less what the other three do. Purchases without a price or a readable hour are left out; a
    missing value counts as a value. The shares are NULL if all prices are equal or there are none. The three
    attributes with the fewest values may have ``MOST_VALUES`` values together; more raise an error.
    """
    spark = purchases.sparkSession
    checkpoint_dir(spark)
    known = purchases.withColumns({"hour": hour_prefix("time"), "place": store_key("place")})
    # An equals sign before every value tells the missing one from the empty text.
    named = [F.coalesce(F.concat(F.lit("="), F.col(name).cast("string")), F.lit("")).alias(name) for name in ATTRIBUTES]
    cells = (
        known.where("hour IS NOT NULL AND price IS NOT NULL")
        .select(*named, "price")
        .groupBy(*ATTRIBUTES)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("price").alias("mean"),
            F.var_pop("price").alias("variance"),
            F.min("price").alias("low"),
            F.max("price").alias("high"),
        )
        .checkpoint()
    )
    whole = cells.agg(
        F.sum("n").alias("n"), (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("mean"), F.min("low").alias("low"), F.max("high").alias("high"),
        *[F.count_distinct(name).alias(name) for name in ATTRIBUTES],
    ).first()
    counts = {name: int(whole[name]) for name in ATTRIBUTES}
    if not whole["n"] or whole["low"] == whole["high"]:
        return _rows(spark, [(name, counts[name], None, None) for name in ATTRIBUTES])
    # Amounts are taken from the overall mean, so the constant needs no column of its own.
    cells = cells.withColumn("total", F.col("n") * (F.col("mean") - F.lit(whole["mean"])))
    spread = cells.agg(F.sum(F.col("n") * F.col("variance") + F.col("total") * F.col("total") / F.col("n"))).first()[0]
    alone = {
        name: cells.groupBy(name).agg(F.sum("n").alias("n"), F.sum("total").alias("total")).agg(F.sum(F.col("total") * F.col("total") / F.col("n"))).first()[0]
        for name in ATTRIBUTES
    }
    largest = max(ATTRIBUTES, key=counts.get)
    others = [name for name in ATTRIBUTES if name != largest]
    size = sum(counts[name] for name in others)
    if size > MOST_VALUES:
        raise ValueError(f"{', '.join(others)} have {size} values together, more than {MOST_VALUES}")

    listed = [(name, row[0]) for name in others for row in cells.select(name).distinct().orderBy(name).collect()]
    column_of = np.array([others.index(name) for name, _ in listed])
    numbers = spark.createDataFrame([(name, value, i) for i, (name, value) in enumerate(listed)], "attribute string, value string, at int")
    coded = cells
    for name in others:
        own = numbers.where(F.col("attribute") == name).select(F.col("value").alias(name), F.col("at").alias(f"{name}_at"))
        coded = coded.join(F.broadcast(own), name)
    coded = coded.select(largest, "n", "total", F.array(*[f"{name}_at" for name in others]).alias("held"))

    met = coded.select("n", "held", F.explode("held").alias("a")).select("n", "a", F.explode("held").alias("b"))
    plain = _dense(met.groupBy("a", "b").agg(F.sum("n").alias("weight")), size)
    totals = np.zeros(size)
    for row in coded.select(F.explode("held").alias("a"), "total").groupBy("a").agg(F.sum("total")).collect():
        totals[row[0]] = row[1]

    # Within each value of the largest attribute, its own effect takes up the mean of everything else.
    by_value = coded.select(largest, F.explode("held").alias("a"), "n").groupBy(largest, "a").agg(F.sum("n").alias("n"))
    of_value = coded.groupBy(largest).agg(F.sum("n").alias("all"), F.sum("total").alias("total"))
    by_value = by_value.groupBy(largest).agg(F.collect_list(F.struct("a", "n")).alias("met")).join(of_value, largest).checkpoint()
    first = by_value.select("all", "total", "met", F.explode("met").alias("x"))
    shared = first.select("all", "x", F.explode("met").alias("y")).groupBy(F.col("x.a").alias("a"), F.col("y.a").alias("b"))
    within = plain - _dense(shared.agg(F.sum(F.col("x.n") * F.col("y.n") / F.col("all")).alias("weight")), size)
    rest = totals.copy()
    for row in first.groupBy("x.a").agg(F.sum(F.col("x.n") * F.col("total") / F.col("all"))).collect():
        rest[row[0]] -= row[1]

    everything = alone[largest] + _explained(within, rest)
    without = {largest: _explained(plain, totals)}
    for i, name in enumerate(others):
        kept = column_of != i
        without[name] = alone[largest] + _explained(within[np.ix_(kept, kept)], rest[kept])
    share = lambda part: float(min(1.0, max(0.0, part / spread)))
    return _rows(spark, [(name, counts[name], share(alone[name]), share(everything - without[name])) for name in ATTRIBUTES])


def _rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "attribute string, values bigint, share_alone double, share_added double")
