"""Numbering rows 1..n in a global order without gathering them into one partition.

A window with ``orderBy`` and no ``partitionBy`` moves every row to a single task. Instead the rows are range
partitioned and sorted (``orderBy``), each row is tagged with its partition and its index inside it, and a
tiny table of per-partition counts — one row per partition, so its size is bounded by the partition count —
is broadcast to turn local indexes into global positions.

The tagged rows are checkpointed to the session's shared checkpoint folder first: the partition ids and
indexes then stay fixed even if a stage is recomputed after an executor loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import checkpoint_dir


def number_rows(df: DataFrame, order_by: list[Column], name: str = "position") -> DataFrame:
    """Prepend a bigint column ``name`` numbering the rows from 1 in ``order_by`` order."""
    checkpoint_dir(df.sparkSession)
    tagged = (
        df.orderBy(*order_by)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_rows"), F.min("_row_id").alias("_first_id"))
        .withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
        .select("_part", "_first_id", "_offset")
    )
    position = (F.col("_offset") + F.col("_row_id") - F.col("_first_id") + 1).cast("bigint")
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(name, position)
    return numbered.select(name, *df.columns)


def rank_top(df: DataFrame, order_by: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order_by`` order with an int column ``name`` from 1 to k.

    ``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: each task keeps only its best k rows, so at
    most k rows per task are shuffled and the final numbering window sees at most k rows.
    """
    top = df.orderBy(*order_by).limit(k)
    ranked = top.withColumn(name, F.row_number().over(Window.orderBy(*order_by)))
    return ranked.select(name, *df.columns)
