"""The whole analysis notebook as one Spark job graph.

Steps, in the notebook's order: enrich the raw log and save it as CSV, reload the CSV with its schema,
preview the first rows, compute the hourly statistics, rank the top ten stores, and build both price curves
and the revenue bar-chart series. Each result is saved as its own small Parquet table under ``dst``; charts
are left to the reader of those tables.

The statistics are computed from the typed purchase table when one is given (the usual case once logs
have been loaded), otherwise from the reloaded CSV.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.hourly import hourly_stats, price_curve_by_minute
from tillroll.operators.preview import preview_purchase_lines, preview_time_split_price
from tillroll.operators.stores import stores_by_revenue, top_of_revenue
from tillroll.plans.reports import enrich_purchases
from tillroll.sources.lines import OnBad


def notebook_report(
    lines: DataFrame,
    dst: str,
    purchases: DataFrame | None = None,
    on_bad: OnBad = "skip",
    mode: str = "error",
) -> DataFrame:
    """Run every notebook step and save each result under ``dst/<section>``.

    Returns one row per section: ``section, rows, path``.
    """
    spark = lines.sparkSession
    enriched = enrich_purchases(lines, f"{dst}/enriched_csv", on_bad=on_bad, mode=mode)
    source = purchases if purchases is not None else enriched
    saved: dict[str, DataFrame] = {}

    def save(name: str, result: DataFrame) -> None:
        result.write.mode(mode).parquet(f"{dst}/{name}")
        saved[name] = spark.read.parquet(f"{dst}/{name}")

    save("preview", preview_purchase_lines(lines, 10, on_bad="skip"))
    save("preview_time_split_price", preview_time_split_price(lines, 5, on_bad="skip"))
    save("hourly_stats", hourly_stats(source))
    save("price_curve_by_minute", price_curve_by_minute(source))
    save("stores_by_revenue", stores_by_revenue(source))
    # The hour curve and the top ten are selections from what is saved already.
    curve = saved["hourly_stats"].select("time_split", "avg_time_decimal", "avg_price")
    save("price_curve_by_hour", curve.orderBy(F.asc_nulls_last("time_split")))
    save("top_stores", top_of_revenue(saved["stores_by_revenue"].select("place", "revenue"), 10))
    counts = []
    for name, table in {"enriched_csv": enriched, **saved}.items():
        counts.append(table.select(F.lit(name).alias("section"), F.lit(f"{dst}/{name}").alias("path")).groupBy("section", "path").count())
    result = counts[0]
    for more in counts[1:]:
        result = result.unionByName(more)
    return result.select("section", F.col("count").alias("rows"), "path")
