"""End-to-end jobs that turn a log into written reports, exports and saved tables.

Each job returns the DataFrame it wrote. Jobs that read raw lines take ``on_bad``: ``"fail"`` (the
default) stops on the first malformed line and writes nothing; ``"skip"`` drops malformed
lines. Strict aggregate jobs check lines inside the aggregation itself and checkpoint the small result
before writing, so a malformed line fails the job in one pass over the log and before any output exists.

Output folders follow Spark's save modes: ``"error"`` (the default) refuses an existing folder and
``"overwrite"`` replaces it; saved tables replace the previous version by default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import (
    mean_of,
    amount_as_text,
    format_amount,
    hour_label,
    hour_of_time,
    hour_prefix,
)
from tillroll.operators.handover import merge_revenue_handovers, rank_handover
from tillroll.operators.hourly import enrich, hourly_stats, price_curve_by_minute
from tillroll.operators.stores import revenue_by_store, revenue_history
from tillroll.session import checkpoint_dir
from tillroll.sinks.text import key_value_line, write_key_sharded, write_range_ordered, write_single_file
from tillroll.sources.csv import read_enriched_csv, write_enriched_csv
from tillroll.sources.lines import (
    OnBad,
    fields_of,
    good_lines,
    parse_purchase_lines,
    purchases_from_lines,
    require_well_formed,
)


def _settle(df: DataFrame) -> DataFrame:
    """Compute a small result once, into the shared checkpoint folder, before anything is written."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _hourly_report(hour_prices: DataFrame) -> DataFrame:
    return (
        hour_prices.groupBy("hour")
        .agg(mean_of("price").alias("avg_price"))
        .select(hour_label("hour").alias("label"), "hour", "avg_price", format_amount("avg_price").alias("amount"))
    )


def hourly_average_report(
    lines: DataFrame, dst: str, on_bad: OnBad = "fail", mode: str = "error", n: int = 4
) -> DataFrame:
    """Raw log to ``Stunde: H<TAB>amount`` lines, files in name order ascending by hour.

    A good line has five fields, a decimal price and digits before a colon in field 2; all 24 hours (and any
    other number) are kept. Returns ``label, hour, avg_price, amount``.
    """
    good = good_lines(lines, on_bad=on_bad, time_rule="hour")
    fields = fields_of("line")
    hour_prices = good.select(
        hour_prefix(F.get(fields, 1)).alias("hour"), F.get(fields, 4).cast("double").alias("price")
    )
    report = _settle(_hourly_report(hour_prices))
    write_range_ordered(report, dst, "hour", key_value_line("label", "amount"), n=n, mode=mode)
    return report


def hourly_average_report_from_table(purchases: DataFrame, dst: str, mode: str = "error", n: int = 4) -> DataFrame:
    """The hourly report from typed purchases; rows without an hour or a price are left out."""
    hour_prices = purchases.select(hour_of_time("time").alias("hour"), "price").where(
        F.col("hour").isNotNull() & F.col("price").isNotNull()
    )
    report = _settle(_hourly_report(hour_prices))
    write_range_ordered(report, dst, "hour", key_value_line("label", "amount"), n=n, mode=mode)
    return report.select("hour", "label", "avg_price", "amount")


def _export_store_revenue(revenue: DataFrame, dst: str, mode: str, n: int) -> DataFrame:
    settled = _settle(revenue)
    write_key_sharded(settled, dst, "place", key_value_line("place", amount_as_text("revenue")), n=n, mode=mode)
    return settled


def store_revenue_export(
    lines: DataFrame, dst: str, on_bad: OnBad = "fail", mode: str = "error", n: int = 4
) -> DataFrame:
    """Raw log to the store revenue handover: unrounded ``place<TAB>revenue`` lines, each store in one of at
    most ``n`` files and every file sorted by store. Time is not looked at. Returns ``place, revenue``."""
    revenue = revenue_by_store(purchases_from_lines(lines, on_bad=on_bad, time_rule="none"))
    return _export_store_revenue(revenue, dst, mode, n)


def store_revenue_export_from_table(purchases: DataFrame, dst: str, mode: str = "error", n: int = 4) -> DataFrame:
    """The store revenue handover from typed purchases; the NULL store and stores without a price are left
    out, since a text line cannot show a NULL."""
    revenue = revenue_by_store(purchases).where(F.col("place").isNotNull() & F.col("revenue").isNotNull())
    return _export_store_revenue(revenue, dst, mode, n)


def _write_ranking(ranking: DataFrame, dst: str, mode: str) -> DataFrame:
    settled = _settle(ranking)
    write_single_file(settled, dst, key_value_line("place", "amount"), [F.col("rank")], mode=mode)
    return settled


def top_stores_report(revenue_rows: DataFrame, dst: str, k: int = 10, mode: str = "error") -> DataFrame:
    """Handover rows to one file of the k highest ``place<TAB>amount`` lines in rank order.

    Rows are ranked, not re-summed. Returns ``rank, place, revenue, amount``.
    """
    return _write_ranking(rank_handover(revenue_rows, k), dst, mode)


def top_stores_report_from_log(
    lines: DataFrame, dst: str, on_bad: OnBad = "fail", k: int = 10, mode: str = "error"
) -> DataFrame:
    """Raw log straight to the top-k report, with no handover files in between; equal to the revenue export
    followed by the ranking of its output."""
    revenue = revenue_by_store(purchases_from_lines(lines, on_bad=on_bad, time_rule="none"))
    return _write_ranking(rank_handover(revenue, k), dst, mode)


def top_stores_report_from_table(purchases: DataFrame, dst: str, k: int = 10, mode: str = "error") -> DataFrame:
    """The top-k report from typed purchases; the NULL store and stores without a price are left out."""
    revenue = revenue_by_store(purchases).where(F.col("place").isNotNull() & F.col("revenue").isNotNull())
    return _write_ranking(rank_handover(revenue, k), dst, mode)


def minute_curve_export(purchases: DataFrame, dst: str, n: int = 4, mode: str = "error") -> DataFrame:
    """The per-minute price curve as ``time_decimal<TAB>avg_price`` lines in at most ``n`` files that are
    ascending by time of day in file-name order. Rows without a clock time or a price are left out.
    Returns ``minute_of_day, time_decimal, avg_price, purchases`` with ``purchases`` counting prices."""
    priced = purchases.where(F.col("price").isNotNull())
    curve = (
        price_curve_by_minute(priced)
        .where(F.col("minute_of_day").isNotNull())
        .select("minute_of_day", "time_decimal", "avg_price", "purchases")
    )
    settled = _settle(curve)
    line = key_value_line(amount_as_text("time_decimal"), amount_as_text("avg_price"))
    write_range_ordered(settled, dst, "minute_of_day", line, n=n, mode=mode)
    return settled


def enrich_purchases(lines: DataFrame, dst: str, on_bad: OnBad = "fail", mode: str = "error") -> DataFrame:
    """Raw log to a reusable CSV with a header and both time columns; returns the CSV read back.

    Good lines need a clock time (hours, colon, minutes, optional seconds). In strict mode every line is
    checked before the CSV is written, so a malformed log leaves no output.
    """
    if on_bad == "fail":
        require_well_formed(lines, time_rule="clock")
    typed = parse_purchase_lines(lines, on_bad="skip" if on_bad == "fail" else on_bad, time_rule="clock", keep=())
    write_enriched_csv(enrich(typed), dst, mode=mode)
    return read_enriched_csv(lines.sparkSession, dst)


def enriched_csv_roundtrip(purchases: DataFrame, dst: str, mode: str = "error") -> DataFrame:
    """Save the enriched purchase table as CSV and reload it with the explicit schema."""
    write_enriched_csv(enrich(purchases), dst, mode=mode)
    return read_enriched_csv(purchases.sparkSession, dst)


def enrich_purchase_table(purchases: DataFrame, dst: str, mode: str = "overwrite") -> DataFrame:
    """Add both time columns to typed purchases and save them as Parquet; returns the saved table."""
    enrich(purchases).write.mode(mode).parquet(dst)
    return purchases.sparkSession.read.parquet(dst)


def hourly_stats_table(purchases: DataFrame, dst: str, mode: str = "overwrite") -> DataFrame:
    """All hourly price statistics in one pass, saved as Parquet; returns the saved table."""
    hourly_stats(purchases).write.mode(mode).parquet(dst)
    return purchases.sparkSession.read.parquet(dst)


def hourly_stats_from_enriched_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Hourly price statistics from a saved enriched CSV, read with its explicit schema."""
    return hourly_stats(read_enriched_csv(spark, csv_path))


def merged_revenue_table(revenue_rows: DataFrame, dst: str, mode: str = "error") -> DataFrame:
    """Handover lines of several runs added up per store and saved as Parquet; returns the saved table."""
    merge_revenue_handovers(revenue_rows).write.mode(mode).parquet(dst)
    return revenue_rows.sparkSession.read.parquet(dst)


def revenue_history_table(lines: DataFrame, dst: str, mode: str = "overwrite") -> DataFrame:
    """Save how each store's revenue of a day grew as files arrived; malformed lines are skipped."""
    purchases = parse_purchase_lines(lines, on_bad="skip", time_rule="none", keep=("received_at",))
    revenue_history(purchases).write.mode(mode).parquet(dst)
    return lines.sparkSession.read.parquet(dst)
