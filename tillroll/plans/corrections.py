"""Corrected log files: a file sent again under its old name replaces the earlier version in every table.

A version is a file name with the time it was received. New versions are added beside the old ones, and a list tells
which version of each file counts, so nothing already written is rewritten or deleted. Reading the typed purchases or
the quarantine keeps the rows of the versions that count. The store revenue table is corrected by exact sums: the
totals of the replaced versions are taken off and those of the new ones added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.columns import exact_amount, store_key
from tillroll.plans.ingest import BAD_KIND, FILES_SCHEMA, GOOD_KIND, QUARANTINE_SCHEMA, TYPED_SCHEMA, checked_rows, read_checked_rows, write_checked_rows
from tillroll.session import checkpoint_dir
from tillroll.sinks.ledger import LedgerTable
from tillroll.sources.lines import fields_of, reject_reason

VERSION = ["file_name", "received_at"]
FILE_TOTALS_SCHEMA = "file_name string, received_at timestamp_ntz, place string, purchases bigint, revenue decimal(38,10)"
STORES_SCHEMA = "place string, purchases bigint, revenue decimal(38,10)"


def _file_totals(lines: DataFrame) -> DataFrame:
    """Exact revenue and number of good lines of each store in each version of a file."""
    fields = fields_of("line")
    good = lines.where(reject_reason("line", "hour").isNull())
    rows = good.select(*VERSION, store_key(F.get(fields, 2)).alias("place"), exact_amount(F.get(fields, 4)).alias("amount"))
    return rows.groupBy(*VERSION, "place").agg(F.count(F.lit(1)).alias("purchases"), F.sum("amount").cast("decimal(38,10)").alias("revenue"))


def current_versions(table: LedgerTable) -> DataFrame:
    """``file_name, received_at`` of the version of each file that counts, the one received last."""
    return table.read_all("files", FILES_SCHEMA).groupBy("file_name").agg(F.max("received_at").alias("received_at"))


def _current_rows(table: LedgerTable, kind: str, schema: StructType) -> DataFrame:
    return read_checked_rows(table, kind, schema).join(current_versions(table), VERSION, "left_semi").select(*schema.names)


def read_purchases(table: LedgerTable) -> DataFrame:
    """The typed purchases of the versions that count."""
    return _current_rows(table, GOOD_KIND, TYPED_SCHEMA)


def read_quarantine(table: LedgerTable) -> DataFrame:
    """The malformed lines of the versions that count."""
    return _current_rows(table, BAD_KIND, QUARANTINE_SCHEMA)


def replace_corrected_files(lines: DataFrame, table_root: str) -> DataFrame:
    """Take in the versions of files in ``lines`` that are newer than those loaded; returns the store revenue table.

    The table, ``place, purchases, revenue``, has the stores with good lines in the versions that count. Versions of
    one file are taken one after the other, each replacing the one before; different files are loaded together. A
    version older than the loaded one is ignored. A rerun or a restart changes nothing.
    """
    spark = lines.sparkSession
    checkpoint_dir(spark)
    table = LedgerTable(spark, table_root)
    loaded = current_versions(table).withColumnRenamed("received_at", "known")
    newer = F.col("known").isNull() | (F.col("received_at") > F.col("known"))
    turn = F.row_number().over(Window.partitionBy("file_name").orderBy("received_at"))
    versions = lines.select(*VERSION).distinct().join(loaded, "file_name", "left").where(newer).select(*VERSION, turn.alias("turn")).checkpoint()
    for number in range(1, (versions.agg(F.max("turn")).first()[0] or 0) + 1):
        _load(table, lines, versions.where(F.col("turn") == number).select(*VERSION))
    return table.read_latest("stores", STORES_SCHEMA).withColumn("revenue", F.col("revenue").cast("double"))


def _load(table: LedgerTable, lines: DataFrame, versions: DataFrame) -> None:
    """Commit one version of each of several files."""
    batch = lines.join(versions, VERSION, "left_semi")
    totals = _file_totals(batch).checkpoint()
    replaced = current_versions(table).join(versions.select("file_name"), "file_name", "left_semi")
    old = table.read_all("file_totals", FILE_TOTALS_SCHEMA).join(replaced, VERSION, "left_semi")
    stores = (
        table.read_latest("stores", STORES_SCHEMA)
        .unionByName(totals.drop(*VERSION))
        .unionByName(old.select("place", (-F.col("purchases")).alias("purchases"), (-F.col("revenue")).alias("revenue")))
        .groupBy("place")
        .agg(F.sum("purchases").alias("purchases"), F.sum("revenue").cast("decimal(38,10)").alias("revenue"))
        .where("purchases > 0")
    )
    first = versions.orderBy("received_at", "file_name").first()
    table.commit(
        f"version:{first['received_at'].isoformat()}:{first['file_name']}",
        {"files": versions, "file_totals": totals, "stores": stores},
        text_parts={"rows": lambda path: write_checked_rows(checked_rows(batch, time_rule="hour"), path)},
    )
