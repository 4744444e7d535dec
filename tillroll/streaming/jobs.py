"""Structured Streaming jobs over raw log files as they land in a folder.

Source: ``spark.readStream`` over the landing folder (read recursively); ``file_name`` and
``received_at`` come from the file's path and modification time. The ingest job, which identifies rows by
line number, reads each file whole and numbers its lines; the other jobs read files line by line, split
across tasks however large a file is, and their quarantine rows carry no line number. Files are picked up
oldest first; files that arrive late, or carry old purchase dates, count like any other.

Sink: every micro-batch goes through ``foreachBatch``. Malformed lines go to the
batch's quarantine, and good lines are appended: as typed rows (ingest, enrich) or as what they add to running totals
(hourly average, minute curve, store revenue, latest sales). Added or typed rows and quarantine are written together as one dataset
partitioned by ``kind``, in one job. Lines are checked and split into fields as part of the
stream, which is planned once. Each batch is committed to a
``LedgerTable`` under a key made of the checkpoint location and the batch id, so a batch that Spark replays
after a restart is skipped when it was already committed and redone from scratch when it was not. Together with the checkpoint of the
source offsets this gives exactly-once results across stops at any point.

Running totals are kept as sums, counts and latest moments, never as averages, so merging is plain addition or taking
the later one; averages are derived when the table is read. A snapshot of a stream's totals is written every ``FOLD_EVERY`` batches,
and a reader adds to it what came after. So a batch costs what its own lines cost, however many stores there are.

Most of a small batch's time is waiting for files to be written and renamed, one after the other. Where many files arrive, let
them land in several folders and start the job once for each, with a checkpoint of its own and the same ``output``: the
streams run side by side and what is read from ``output`` covers all of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tillroll.functions.columns import hour_prefix, minute_of_day, moment_of, sale_second, store_key, time_decimal
from tillroll.operators.hourly import enrich
from tillroll.operators.numbering import rank_top
from tillroll.plans.ingest import (
    BAD_KIND,
    QUARANTINE_SCHEMA,
    checked_rows,
    read_ingested,
    read_quarantine,
    write_checked_rows,
)
from tillroll.sinks.ledger import LedgerTable, path_exists
from tillroll.sources.csv import ENRICHED_SCHEMA, read_enriched_csv, write_enriched_csv
from tillroll.sources.lines import TimeRule, fields_of, reject_reason, split_lines, typed_fields, whole_files

HOUR_TOTALS_SCHEMA = StructType(
    [
        StructField("hour", LongType()),
        StructField("purchases", LongType()),
        StructField("revenue", DoubleType()),
    ]
)
MINUTE_TOTALS_SCHEMA = StructType(
    [
        StructField("minute_of_day", LongType()),
        StructField("time_decimal", DoubleType()),
        StructField("purchases", LongType()),
        StructField("revenue", DoubleType()),
    ]
)
# Kinds of rows that a micro-batch writes next to its quarantined lines (kind ``BAD_KIND``): what each good line adds to the
# totals and, in some batches, a snapshot of the stream's totals so far.
ADDED_KIND = "added"
TOTALS_KIND = "stream_totals"

# Batches from one snapshot of a stream's totals to the next. Reading the totals adds up at most so many batches of each stream.
FOLD_EVERY = 32

STORE_TOTALS_SCHEMA = StructType(
    [
        StructField("place", StringType()),
        StructField("revenue", DoubleType()),
        StructField("purchases", LongType()),
    ]
)

LAST_SALES_SCHEMA = StructType([StructField("place", StringType()), StructField("last_sale", LongType())])


def stream_log_files(
    spark: SparkSession, landing: str, max_files_per_trigger: int | None = None, line_numbers: bool = True
) -> DataFrame:
    """Streaming DataFrame of ``file_name, line_no, received_at, line`` for files landing under ``landing``.

    ``file_name`` is the path relative to the landing folder and ``received_at`` the file's modification
    time (UTC, no zone). With ``line_numbers`` each file is read whole, so its line numbers are exact;
    without, files are split across tasks however large they are, and ``line_no`` is NULL.
    """
    # By default Spark skips files that are over a week older than the newest one seen.
    reader = spark.readStream.format("text").option("recursiveFileLookup", True).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if line_numbers:
        return whole_files(reader.option("wholetext", True).load(landing), landing)
    return split_lines(reader.load(landing), landing)


def _run(
    lines: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None], once: bool
) -> StreamingQuery:
    writer = lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def batch_key(checkpoint: str, batch_id: int) -> str:
    """Ledger key of a micro-batch: the stream's checkpoint location and the batch id. A replay of the same
    stream finds its key; a stream started afresh with a new checkpoint does not collide with an old one."""
    return f"stream:{checkpoint.rstrip('/')}:batch:{batch_id}"


# Columns of a malformed line, beside those of good ones.
BAD_COLUMNS = [f"bad_{f.name}" for f in QUARANTINE_SCHEMA.fields]


def _checked(lines: DataFrame, time_rule: TimeRule, good: dict[str, Column]) -> DataFrame:
    """Each line as the ``good`` columns, worked out from its ``fields``, or as a row of the quarantine if it is
    malformed; the other columns are NULL.

    This is part of the stream, so it is set up once and not for every micro-batch. Only the quarantine tells where a line
    is from, so that is worked out for malformed lines alone.
    """
    split = lines.withColumn("fields", fields_of("line"))
    checked = split.withColumn("reason", reject_reason("line", time_rule, F.col("fields")))
    is_good = F.col("reason").isNull()
    return checked.select(
        *[F.when(is_good, column).alias(name) for name, column in good.items()],
        *[F.when(~is_good, F.col(f.name)).alias(f"bad_{f.name}") for f in QUARANTINE_SCHEMA.fields],
    )


def _field(place: int) -> Column:
    return F.get(F.col("fields"), place)


def _quarantined() -> list[Column]:
    return [F.col(f"bad_{f.name}").alias(f.name) for f in QUARANTINE_SCHEMA.fields]


def _keep_totals(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None,
    once: bool,
    time_rule: TimeRule,
    measures: dict[str, Column],
    schema: StructType,
) -> StreamingQuery:
    """Per micro-batch, quarantine malformed lines and keep what each good line adds to the totals.

    Both are written by one job without a shuffle. Every ``FOLD_EVERY`` batches, what the stream added since its last snapshot
    is folded into a new one.
    """
    table = LedgerTable(spark, output)
    lines = _checked(stream_log_files(spark, landing, max_files_per_trigger, line_numbers=False), time_rule, measures)
    kind = F.when(F.col("bad_reason").isNotNull(), F.lit(BAD_KIND)).otherwise(F.lit(ADDED_KIND)).alias("kind")
    typed = [F.col(f.name).cast(f.dataType) for f in schema.fields]

    def handle(batch: DataFrame, batch_id: int) -> None:
        key = batch_key(checkpoint, batch_id)
        if table.is_committed(key):
            return
        earlier = table.part_paths_by_series("rows").get(key.rpartition(":")[0], [])

        def write(path: str) -> None:
            write_checked_rows(batch, path)
            if (len(earlier) + 1) % FOLD_EVERY == 0:
                _totals_of(spark, _unfolded(spark, [*earlier, path]), schema).write.parquet(f"{path}/kind={TOTALS_KIND}")

        table.commit(key, {}, text_parts={"rows": write})

    return _run(lines.select(*typed, *_quarantined(), kind), checkpoint, handle, once)


def _added(field: StructField) -> Column:
    """A measure over the rows of one key. Every row of a key has the same time of day; of the latest sales, the later one
    counts."""
    merge = {"time_decimal": F.max, "last_sale": F.max}
    return merge.get(field.name, F.sum)(field.name).cast(field.dataType).alias(field.name)


def _unfolded(spark: SparkSession, batches: list[str]) -> list[str]:
    """Of the folders of one stream's batches so far, the latest snapshot and what was added after it."""
    found = []
    for batch in reversed(batches):
        # A snapshot holds its own batch and all before it in the stream.
        if path_exists(spark, f"{batch}/kind={TOTALS_KIND}"):
            found.append(f"{batch}/kind={TOTALS_KIND}")
            break
        if path_exists(spark, f"{batch}/kind={ADDED_KIND}"):
            found.append(f"{batch}/kind={ADDED_KIND}")
    return found


def _totals_of(spark: SparkSession, folders: list[str], schema: StructType) -> DataFrame:
    """The totals over snapshots and added rows. The first column is the key."""
    if not folders:
        return spark.createDataFrame([], schema)
    key, *measures = schema.fields
    return spark.read.schema(schema).parquet(*folders).groupBy(key.name).agg(*[_added(f) for f in measures])


def read_totals(table: LedgerTable, schema: StructType) -> DataFrame:
    """The running totals as of the latest committed micro-batch of every stream."""
    streams = table.part_paths_by_series("rows").values()
    return _totals_of(table.spark, [folder for batches in streams for folder in _unfolded(table.spark, batches)], schema)


def streaming_hourly_average(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    once: bool = True,
) -> StreamingQuery:
    """Keep purchases and revenue per hour of day current as files land; read with ``read_hourly_average``."""
    measures = {"hour": hour_prefix(_field(1)), "purchases": F.lit(1), "revenue": _field(4).cast("double")}
    return _keep_totals(
        spark, landing, output, checkpoint, max_files_per_trigger, once, "hour", measures, HOUR_TOTALS_SCHEMA
    )


def read_hourly_average(spark: SparkSession, output: str) -> DataFrame:
    """Current ``hour, purchases, avg_price``."""
    totals = read_totals(LedgerTable(spark, output), HOUR_TOTALS_SCHEMA)
    return totals.select("hour", "purchases", F.try_divide("revenue", "purchases").alias("avg_price"))


def streaming_minute_curve(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    once: bool = True,
) -> StreamingQuery:
    """Keep the per-minute price curve current as files land; read with ``read_minute_curve``."""
    measures = {
        "minute_of_day": minute_of_day(_field(1)),
        "time_decimal": time_decimal(_field(1)),
        "purchases": F.lit(1),
        "revenue": _field(4).cast("double"),
    }
    return _keep_totals(
        spark, landing, output, checkpoint, max_files_per_trigger, once, "clock", measures, MINUTE_TOTALS_SCHEMA
    )


def read_minute_curve(spark: SparkSession, output: str) -> DataFrame:
    """Current ``minute_of_day, time_decimal, purchases, avg_price`` in time order."""
    totals = read_totals(LedgerTable(spark, output), MINUTE_TOTALS_SCHEMA)
    return totals.select(
        "minute_of_day", "time_decimal", "purchases", F.try_divide("revenue", "purchases").alias("avg_price")
    ).orderBy("minute_of_day")


def streaming_store_revenue(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    once: bool = True,
) -> StreamingQuery:
    """Upsert store totals per micro-batch as files land; read with ``read_store_revenue_table`` or
    ``read_top_stores``."""
    measures = {"place": store_key(_field(2)), "revenue": _field(4).cast("double"), "purchases": F.lit(1)}
    return _keep_totals(
        spark, landing, output, checkpoint, max_files_per_trigger, once, "none", measures, STORE_TOTALS_SCHEMA
    )


def read_store_revenue_table(spark: SparkSession, output: str) -> DataFrame:
    """Current ``place, revenue, purchases``."""
    return read_totals(LedgerTable(spark, output), STORE_TOTALS_SCHEMA)


def read_top_stores(spark: SparkSession, output: str, k: int = 10) -> DataFrame:
    """Current top-k stores: ``rank, place, revenue``, ties by place in binary order."""
    stores = read_store_revenue_table(spark, output).select("place", "revenue")
    return rank_top(stores, [F.desc_nulls_last("revenue"), F.asc_nulls_last("place")], k)


def streaming_silent_stores(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    once: bool = True,
) -> StreamingQuery:
    """Keep every store's latest sale current as files land; read who has gone silent with ``read_silent_stores``.

    Moments are compared with each other and never with the clock or the order of arrival, so a file that arrives late
    neither silences a store nor wakes one that has sold since.
    """
    measures = {"place": store_key(_field(2)), "last_sale": sale_second(_field(0), _field(1))}
    return _keep_totals(
        spark, landing, output, checkpoint, max_files_per_trigger, once, "moment", measures, LAST_SALES_SCHEMA
    )


def read_silent_stores(spark: SparkSession, output: str, hours: int = 2) -> DataFrame:
    """Stores whose latest sale lies ``hours`` or more before the latest of all stores: ``place, last_sale, silent_minutes``."""
    last_sales = read_totals(LedgerTable(spark, output), LAST_SALES_SCHEMA)
    latest = last_sales.groupBy().agg(F.max("last_sale").alias("latest"))
    silence = F.col("latest") - F.col("last_sale")
    # The latest sale is a single row.
    silent = last_sales.join(F.broadcast(latest), F.lit(True)).where(silence >= hours * 3600)
    return silent.select("place", moment_of("last_sale").alias("last_sale"), F.floor(silence / 60).alias("silent_minutes"))


def read_stream_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Malformed lines set aside by a streaming job so far."""
    table = LedgerTable(spark, output)
    plain = [path for path in table.part_paths("quarantine") if path_exists(spark, path)]
    if plain:
        return spark.read.schema(QUARANTINE_SCHEMA).parquet(*plain)
    return read_quarantine(table)


def streaming_ingest_purchase_lines(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    once: bool = True,
) -> StreamingQuery:
    """Append the good lines of landing files to a typed purchases table, exactly once per line; read with
    ``read_stream_purchases``."""
    table = LedgerTable(spark, output)

    def handle(batch: DataFrame, batch_id: int) -> None:
        key = batch_key(checkpoint, batch_id)
        if table.is_committed(key):
            return
        table.commit(key, {}, text_parts={"rows": lambda path: write_checked_rows(batch, path)})

    lines = stream_log_files(spark, landing, max_files_per_trigger)
    return _run(checked_rows(lines, time_rule="hour"), checkpoint, handle, once)


def read_stream_purchases(spark: SparkSession, output: str) -> DataFrame:
    """The typed purchases appended so far."""
    return read_ingested(LedgerTable(spark, output))


def streaming_enrich_purchases(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    once: bool = True,
) -> StreamingQuery:
    """Write the good lines of each landing file as enriched CSV with a header; read with
    ``read_stream_enriched``."""
    table = LedgerTable(spark, output)
    bad = _quarantined()

    def handle(batch: DataFrame, batch_id: int) -> None:
        key = batch_key(checkpoint, batch_id)
        if table.is_committed(key):
            return
        batch.persist()
        quarantine = batch.where(F.col("bad_reason").isNotNull()).select(*bad)
        rows = batch.where(F.col("bad_reason").isNull())
        table.commit(key, {"quarantine": quarantine}, text_parts={"csv": lambda path: write_enriched_csv(rows, path)})
        batch.unpersist()

    lines = stream_log_files(spark, landing, max_files_per_trigger, line_numbers=False)
    good = dict(zip([f.name for f in ENRICHED_SCHEMA.fields], typed_fields(fields=F.col("fields"))))
    return _run(enrich(_checked(lines, "clock", good)), checkpoint, handle, once)


def read_stream_enriched(spark: SparkSession, output: str) -> DataFrame:
    """The enriched CSV rows written so far, read with their explicit schema."""
    table = LedgerTable(spark, output)
    paths = table.part_paths("csv")
    if not paths:
        return spark.createDataFrame([], ENRICHED_SCHEMA)
    return read_enriched_csv(spark, paths)
