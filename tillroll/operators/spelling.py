"""Store names that are probably misspellings of a commoner one.

Names at most two edits apart have a text in common once up to two characters are deleted from each. Such texts are the
candidate index: names that share one are compared by their edit distance, and no others. Deletions in the first
characters are enough, since two names' beginnings of equal length are as near to each other as the names, so a long name
has no more index entries than one of PREFIX characters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import store_key

PREFIX = 24
MOST_EDITS = 2


def _shortened(name: str) -> str:
    """SQL for the hashes of a name's beginning without up to two of its characters, each once."""
    # Deleting place 0 deletes nothing, so pairs of places cover all numbers of deletions.
    without = f"concat(substr({name}, 1, i - 1), substr({name}, i + 1, j - i - 1), substr({name}, j + 1))"
    one_or_none = f"IF(j = 0, {name}, concat(substr({name}, 1, j - 1), substr({name}, j + 1)))"
    places = f"sequence(0, length({name}))"
    deleted = f"transform({places}, i -> transform(sequence(i, length({name})), j -> xxhash64(IF(i = 0 OR i = j, {one_or_none}, {without}))))"
    return f"array_distinct(flatten({deleted}))"


def store_typo_groups(purchases: DataFrame, rarer: int = 10) -> DataFrame:
    """``place, rows, likely_place, likely_rows, distance`` for every name within two edits of one with ``rarer`` times its
    rows or more.

    The nearest such name is given; of equally near ones that with most rows, then the first in binary order. Rows without
    a store name are left out.
    """
    names = (
        purchases.select(store_key("place").alias("place"))
        .where("place != ''")
        .groupBy("place")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("start", F.substring("place", 1, PREFIX))
        .select("place", "rows", F.explode(F.expr(_shortened("start"))).alias("text"))
    )
    others = names.select(F.col("place").alias("likely_place"), F.col("rows").alias("likely_rows"), "text")
    near = names.join(others, "text").where(F.col("rows") * rarer <= F.col("likely_rows")).drop("text").distinct()
    near = near.withColumn("distance", F.levenshtein("place", "likely_place", MOST_EDITS)).where("distance > 0")
    best = F.min(F.struct("distance", (-F.col("likely_rows")).alias("fewer"), "likely_place")).alias("best")
    return near.groupBy("place", "rows").agg(best).select("place", "rows", "best.likely_place", (-F.col("best.fewer")).alias("likely_rows"), "best.distance")
