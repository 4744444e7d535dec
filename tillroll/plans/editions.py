"""Nightly editions of the sales reports: every night's log files are loaded once and both reports published anew.

An edition stands for a day on which files arrived. It covers all good lines received up to then and is never
changed. A run reads only the new files: their lines go to the typed table or the quarantine, and their totals are
added to those of the last edition. If several nights are due, their editions are made together. Rows, totals and
reports are committed together in a ``LedgerTable``, so a rerun or a restart after a crash publishes no edition twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import exact_amount, format_amount, hour_label, hour_prefix, store_key
from tillroll.plans.ingest import BROADCAST_FILES, FILES_SCHEMA, checked_rows, write_checked_rows
from tillroll.session import checkpoint_dir
from tillroll.sinks.ledger import LedgerTable
from tillroll.sinks.text import key_value_line, write_range_ordered, write_single_file
from tillroll.sources.lines import fields_of, reject_reason

TOTALS_SCHEMA = "place string, hour bigint, revenue decimal(38,10), purchases bigint"
REPORTS_SCHEMA = "edition date, report string, position bigint, place string, value double"


def _sales(lines: DataFrame) -> DataFrame:
    """The good lines as single sales with their exact revenue: ``batch, place, hour, revenue, purchases``."""
    fields = fields_of("line")
    return lines.where(reject_reason("line", "hour").isNull()).select(
        "batch",
        store_key(F.get(fields, 2)).alias("place"),
        hour_prefix(F.get(fields, 1)).alias("hour"),
        exact_amount(F.get(fields, 4)).alias("revenue"),
        F.lit(1).cast("bigint").alias("purchases"),
    )


def _sums() -> list[Column]:
    return [F.sum("revenue").cast("decimal(38,10)").alias("revenue"), F.sum("purchases").alias("purchases")]


def _up_to_each_night(totals: DataFrame, key: str, nights: int) -> DataFrame:
    """Revenue and purchases of each ``key`` up to every night since its first sale, nights without a sale included."""
    so_far = Window.partitionBy(key).orderBy("batch")
    running = totals.groupBy("batch", key).agg(*_sums()).select(
        key,
        F.sum("revenue").over(so_far).alias("revenue"),
        F.sum("purchases").over(so_far).alias("purchases"),
        F.col("batch").alias("first"),
        (F.lead("batch", 1, nights).over(so_far) - 1).alias("last"),
    )
    return running.select(F.explode(F.sequence("first", "last")).alias("batch"), key, "revenue", "purchases")


def nightly_sales_reports(lines: DataFrame, table_root: str, k: int = 10) -> DataFrame:
    """Load the new files of ``lines`` and publish an edition for each day on which some arrived.

    Returns every edition so far: ``edition, report, position, place, value``. ``hourly_average`` has the mean price
    of each hour (position), ``top_stores`` the k stores with the highest exact revenue by rank. Each edition also
    lies as text files ``hourly_average`` and ``top_stores`` in its commit folder. A file that turns up after the
    edition of its day was published counts from the next edition on.
    """
    spark = lines.sparkSession
    checkpoint_dir(spark)
    table = LedgerTable(spark, table_root)
    files = lines.groupBy("file_name").agg(F.max("received_at").alias("received_at"))
    loaded = table.read_all("files", FILES_SCHEMA).select("file_name")
    pending = files.join(loaded, "file_name", "left_anti").checkpoint()
    published = table.last_key()
    nights = [row[0] for row in pending.select(F.to_date("received_at").alias("night")).distinct().orderBy("night").collect()]
    nights = [night for night in nights if published is None or night.isoformat() > published]
    if nights:
        _publish(table, lines, pending, nights, k)
    return table.read_all("reports", REPORTS_SCHEMA)


def _publish(table: LedgerTable, lines: DataFrame, files: DataFrame, nights: list[dt.date], k: int) -> None:
    """Commit the editions of ``nights``: the files and reports of each, and the rows and totals of all.

    However many nights are due, the lines are read once for the rows and once for the totals. ``batch`` is a night's
    place in ``nights``.
    """
    night = F.greatest(F.to_date("received_at"), F.lit(nights[0]))
    files = files.withColumn("batch", (F.array_position(F.lit(nights), night) - 1).cast("int")).checkpoint()
    names = files.select("file_name", "batch")
    new = lines.join(F.broadcast(names) if files.count() <= BROADCAST_FILES else names, "file_name")
    before = table.read_latest("totals", TOTALS_SCHEMA).withColumn("batch", F.lit(0))
    totals = _sales(new).unionByName(before).groupBy("batch", "place", "hour").agg(*_sums()).checkpoint()

    edition = F.element_at(F.lit(nights), F.col("batch") + 1).alias("edition")
    mean = F.col("revenue").cast("double") / F.col("purchases")
    hourly = _up_to_each_night(totals, "hour", len(nights)).select("batch", "hour", mean.alias("value")).checkpoint()
    rank = F.row_number().over(Window.partitionBy("batch").orderBy(F.desc("revenue"), F.asc("place")))
    top = _up_to_each_night(totals, "place", len(nights)).withColumn("rank", rank).where(F.col("rank") <= k)
    top = top.select("batch", "rank", "place", F.col("revenue").cast("double").alias("value")).checkpoint()
    reports = hourly.select("batch", edition, F.lit("hourly_average").alias("report"), F.col("hour").alias("position"), F.lit(None).cast("string").alias("place"), "value")
    reports = reports.union(top.select("batch", edition, F.lit("top_stores"), F.col("rank").cast("bigint"), "place", "value"))
    hour_line = key_value_line(hour_label("hour"), format_amount("value"))
    store_line = key_value_line("place", format_amount("value"))
    table.commit_series(
        [night.isoformat() for night in nights],
        each={
            "files": lambda path: files.repartition("batch").write.partitionBy("batch").parquet(path),
            "reports": lambda path: reports.repartition("batch").write.partitionBy("batch").parquet(path),
            "hourly_average": lambda path: write_range_ordered(hourly, path, "hour", hour_line, by="batch"),
            "top_stores": lambda path: write_single_file(top, path, store_line, [F.col("rank")], by="batch"),
        },
        last={
            "totals": lambda path: totals.groupBy("place", "hour").agg(*_sums()).write.parquet(path),
            "rows": lambda path: write_checked_rows(checked_rows(new, time_rule="hour"), path),
        },
    )
