"""Loading raw log files into tables exactly once, and keeping a store revenue table current.

Both jobs keep their output in a ``LedgerTable`` (see ``tillroll.sinks.ledger``), so a rerun or a restart
after a crash at any point gives the same table: a file is never loaded twice and a day is never merged
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillroll.functions.columns import store_key
from tillroll.session import checkpoint_dir
from tillroll.sinks.ledger import LedgerTable, path_exists
from tillroll.sources.lines import TimeRule, fields_of, reject_reason, typed_fields

TYPED_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("date", StringType()),
        StructField("time", StringType()),
        StructField("place", StringType()),
        StructField("type", StringType()),
        StructField("price", DoubleType()),
        StructField("payment_type", StringType()),
        StructField("received_at", TimestampNTZType()),
    ]
)

QUARANTINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("received_at", TimestampNTZType()),
        StructField("line", StringType()),
        StructField("reason", StringType()),
    ]
)

# Both kinds of checked line in one table, partitioned by ``kind``.
GOOD_KIND = "purchases"
BAD_KIND = "quarantine"

# File names sent to every task at most; about 20 MB.
BROADCAST_FILES = 100_000
FILES_SCHEMA = StructType([StructField("file_name", StringType()), StructField("received_at", TimestampNTZType())])

STORE_TABLE_SCHEMA = StructType(
    [
        StructField("place", StringType()),
        StructField("revenue", DoubleType()),
        StructField("purchases", LongType()),
        StructField("last_received", TimestampNTZType()),
    ]
)


def split_good_and_bad(lines: DataFrame, time_rule: TimeRule = "hour") -> tuple[DataFrame, DataFrame]:
    """Typed rows of the good lines (``TYPED_SCHEMA``) and the malformed lines with their reason."""
    checked = lines.withColumn("reason", reject_reason("line", time_rule))
    good = checked.where(F.col("reason").isNull()).select(
        "file_name", "line_no", *typed_fields("line"), "received_at"
    )
    bad = checked.where(F.col("reason").isNotNull()).select(*[f.name for f in QUARANTINE_SCHEMA.fields])
    return good, bad


def checked_rows(lines: DataFrame, time_rule: TimeRule = "hour") -> DataFrame:
    """Good and malformed lines in one DataFrame told apart by ``kind``: typed columns
    filled for good lines, ``line`` and ``reason`` for malformed ones. Written partitioned by ``kind``, it
    stores both parts in one pass over the lines."""
    fields = F.col("fields")
    checked = lines.withColumn("fields", fields_of("line")).withColumn("reason", reject_reason("line", time_rule, fields))
    good = F.col("reason").isNull()
    typed = [F.when(good, c) for c in typed_fields("line", fields)]
    names = [f.name for f in TYPED_SCHEMA.fields if f.name not in ("file_name", "line_no", "received_at")]
    return checked.select(
        "file_name",
        "line_no",
        *[c.alias(n) for c, n in zip(typed, names)],
        "received_at",
        F.when(~good, F.col("line")).alias("line"),
        "reason",
        F.when(good, F.lit(GOOD_KIND)).otherwise(F.lit(BAD_KIND)).alias("kind"),
    )


def write_checked_rows(rows: DataFrame, path: str) -> None:
    """Write ``checked_rows`` output under ``path``, one sub-folder per kind."""
    rows.write.mode("error").partitionBy("kind").parquet(path)


def read_checked_rows(table: LedgerTable, kind: str, schema: StructType) -> DataFrame:
    """One kind of row over every committed batch, reduced to ``schema``'s columns. Each batch's folder of
    that kind is read directly; a batch without rows of the kind has no such folder."""
    paths = [path for path in (f"{p}/kind={kind}" for p in table.part_paths("rows")) if path_exists(table.spark, path)]
    if not paths:
        return table.spark.createDataFrame([], schema)
    return table.spark.read.schema(schema).parquet(*paths)


def _file_list(lines: DataFrame) -> DataFrame:
    return lines.groupBy("file_name").agg(F.max("received_at").alias("received_at"))


def lines_of_files(lines: DataFrame, wanted: DataFrame, files: DataFrame) -> DataFrame:
    """The lines of the wanted files, without moving lines between tasks where that can be avoided: no join if
    all files are wanted, and a broadcast of their names up to ``BROADCAST_FILES`` of them."""
    count = wanted.count()
    if count == files.count():
        return lines
    names = wanted.select("file_name")
    return lines.join(F.broadcast(names) if count <= BROADCAST_FILES else names, "file_name", "left_semi")


def ingest_purchase_lines(
    lines: DataFrame, table_root: str, max_files_per_load: int | None = None
) -> DataFrame:
    """Load the files of ``lines`` not loaded yet into the typed purchases table under ``table_root``.

    Good lines (five fields, a decimal price, digits and a colon at the start of field 2) become typed rows
    identified by file name and line number; malformed lines go to the quarantine part. Files are taken in
    ``received_at`` order; with ``max_files_per_load`` set, they are committed in loads of that many files,
    otherwise all new files form one load, which reads the lines once. Each smaller load reads the lines
    again (a table partitioned by arrival day lets that read be pruned), so loads of bounded size suit
    backfills with a known number of files. Returns the typed table after the job.
    """
    spark = lines.sparkSession
    checkpoint_dir(spark)
    table = LedgerTable(spark, table_root)
    # One scan lists the files (one row each); every load then works from that list.
    files = _file_list(lines).checkpoint(eager=True)
    while True:
        loaded = table.read_all("files", FILES_SCHEMA).select("file_name")
        pending = files.join(loaded, "file_name", "left_anti")
        if max_files_per_load is not None:
            pending = pending.orderBy("received_at", "file_name").limit(max_files_per_load)
        pending = pending.checkpoint(eager=True)
        first = pending.orderBy("received_at", "file_name").limit(1).collect()
        if not first:
            break
        batch = lines_of_files(lines, pending, files)
        rows = checked_rows(batch, time_rule="hour")
        key = f"load:{first[0]['received_at'].isoformat()}:{first[0]['file_name']}"
        table.commit(key, {"files": pending}, text_parts={"rows": lambda path: write_checked_rows(rows, path)})
        if max_files_per_load is None:
            break
    return read_ingested(table)


def read_ingested(table: LedgerTable) -> DataFrame:
    """The typed purchases loaded so far."""
    return read_checked_rows(table, GOOD_KIND, TYPED_SCHEMA)


def read_quarantine(table: LedgerTable) -> DataFrame:
    """The malformed lines set aside so far."""
    return read_checked_rows(table, BAD_KIND, QUARANTINE_SCHEMA)


def store_totals(lines: DataFrame) -> DataFrame:
    """Per store, over good lines (time not checked): ``place, revenue, purchases, last_received``."""
    good = lines.where(reject_reason("line", "none").isNull())
    fields = F.split(F.col("line"), "\t", -1)
    return (
        good.select(
            store_key(F.get(fields, 2)).alias("place"),
            F.get(fields, 4).cast("double").alias("price"),
            "received_at",
        )
        .groupBy("place")
        .agg(
            F.sum("price").alias("revenue"),
            F.count(F.lit(1)).alias("purchases"),
            F.max("received_at").alias("last_received"),
        )
    )


def merge_store_totals(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert batch totals into the store table: add to existing stores, insert new ones."""
    joined = current.alias("c").join(batch.alias("b"), F.col("c.place").eqNullSafe(F.col("b.place")), "full_outer")
    return joined.select(
        F.coalesce(F.col("c.place"), F.col("b.place")).alias("place"),
        (F.coalesce(F.col("c.revenue"), F.lit(0.0)) + F.coalesce(F.col("b.revenue"), F.lit(0.0))).alias("revenue"),
        (F.coalesce(F.col("c.purchases"), F.lit(0)) + F.coalesce(F.col("b.purchases"), F.lit(0)))
        .cast("bigint")
        .alias("purchases"),
        F.greatest(F.col("c.last_received"), F.col("b.last_received")).alias("last_received"),
    )


def store_revenue_upsert(lines: DataFrame, table_root: str) -> DataFrame:
    """Merge the files not merged yet into the store revenue table under ``table_root``.

    The merged files are recorded with each commit, so a file that arrives on a day already merged is still
    added, and merging again or restarting leaves the table unchanged. Only the new files' lines are
    aggregated, in one commit. Returns ``place, revenue, purchases, last_received`` after the merge.
    """
    spark = lines.sparkSession
    checkpoint_dir(spark)
    table = LedgerTable(spark, table_root)
    files = _file_list(lines).checkpoint(eager=True)
    merged = table.read_all("files", FILES_SCHEMA).select("file_name")
    pending = files.join(merged, "file_name", "left_anti").checkpoint(eager=True)
    first = pending.orderBy("received_at", "file_name").limit(1).collect()
    if first:
        totals = store_totals(lines_of_files(lines, pending, files))
        current = table.read_latest("stores", STORE_TABLE_SCHEMA)
        key = f"merge:{first[0]['received_at'].isoformat()}:{first[0]['file_name']}"
        table.commit(key, {"stores": merge_store_totals(current, totals), "files": pending})
    return table.read_latest("stores", STORE_TABLE_SCHEMA)
