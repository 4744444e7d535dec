"""Connected components of a link table, as repeated joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _lowest(pairs: DataFrame) -> DataFrame:
    """For every a, the smallest of itself and its partners b."""
    return pairs.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component): every linked node with the smallest node it can reach.

    Alternates two steps until the links stop changing: each node ties its larger partners to its smallest
    one, then its smaller partners. The links shrink to one star per component in about log(n) rounds, and
    no step gathers a component in one task's memory. Each round is written to the checkpoint folder. Null
    ends and self-links are ignored; an empty table gives an empty result.
    """
    edges = (
        links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"), F.col(left).isNotNull().alias("l"), F.col(right).isNotNull().alias("r"))
        .where("l and r and a > b")
        .select("a", "b")
        .distinct()
        .checkpoint()
    )
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_lowest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        down = large.where("a > b").distinct()
        low = _lowest(down)
        small = down.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(low.select("a", F.col("low").alias("b")))
        edges = small.where("a > b").distinct().checkpoint()
        seen = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    hubs = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(hubs.select("node", F.col("node").alias("component")))
