"""One entry point per query, each taking a session and a folder of tables.

The folder holds one Parquet table per name (``<root>/purchases.parquet`` and so on):

* ``purchases``: typed purchases ``date, time, place, type, price, payment_type``;
* ``purchase_lines``: raw log lines ``file_name, line_no, received_at, line``;
* ``revenue_lines``: store revenue handover lines ``file_name, line_no, line``.

Jobs that write files or tables write them into a fresh folder under the session's shared checkpoint folder
and return what they wrote (or read back). Strict-mode jobs are run lenient here (``on_bad="skip"``), since
real logs contain malformed lines; the strict default of each job is available through its own function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import daily, drivers, gaps, handover, hourly, leaders, outliers, preview, refunds, resends, sampling, scorecard, spelling, stores, validation
from tillroll.plans import editions, ingest, notebook, reports
from tillroll.session import scratch_path
from tillroll.sources.handover import parse_store_revenue, read_store_revenue
from tillroll.sources.lines import parse_purchase_lines


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _purchases(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "purchases")


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "purchase_lines")


def _handover(spark: SparkSession, root: str) -> DataFrame:
    return parse_store_revenue(load_table(spark, root, "revenue_lines"))


# Typed purchase table


def avg_price_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Average purchase per hour of day."""
    return hourly.avg_price_by_hour(_purchases(spark, root))


def avg_price_by_hour_exact(spark: SparkSession, root: str) -> DataFrame:
    """Average purchase per hour of day from exact cent sums."""
    return hourly.avg_price_by_hour_exact(_purchases(spark, root))


def revenue_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Total revenue per store."""
    return stores.revenue_by_store(_purchases(spark, root))


def revenue_by_store_exact(spark: SparkSession, root: str) -> DataFrame:
    """Store revenue summed exactly in cents."""
    return stores.revenue_by_store_exact(_purchases(spark, root))


def top_stores(spark: SparkSession, root: str) -> DataFrame:
    """The ten stores with the highest revenue."""
    return stores.top_stores(_purchases(spark, root), 10)


def top_stores_exact(spark: SparkSession, root: str) -> DataFrame:
    """The ten stores with the highest exact cent revenue."""
    return stores.top_stores_exact(_purchases(spark, root), 10)


def approx_top_stores(spark: SparkSession, root: str) -> DataFrame:
    """Approximate top ten stores with bounded memory per task."""
    return stores.approx_top_stores(_purchases(spark, root), 10)


def stores_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """All stores from lowest to highest revenue, numbered."""
    return stores.stores_by_revenue(_purchases(spark, root))


def avg_price_by_store_hour(spark: SparkSession, root: str) -> DataFrame:
    """Purchases, revenue and average purchase per store and hour of day."""
    return stores.avg_price_by_store_hour(_purchases(spark, root))


def store_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Raw store spellings merged by trimming."""
    return stores.store_name_variants(_purchases(spark, root))


def numeric_means_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Mean price and time of day per hour key."""
    return hourly.numeric_means_by_hour(hourly.enrich(_purchases(spark, root)))


def max_price_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Largest purchase per hour key."""
    return hourly.max_price_by_hour(_purchases(spark, root))


def min_price_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Smallest purchase per hour key."""
    return hourly.min_price_by_hour(_purchases(spark, root))


def stddev_price_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Sample standard deviation of purchases per hour key."""
    return hourly.stddev_price_by_hour(_purchases(spark, root))


def price_curve_by_minute(spark: SparkSession, root: str) -> DataFrame:
    """Intraday price curve per minute of day."""
    return hourly.price_curve_by_minute(_purchases(spark, root))


def price_curve_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Hourly price curve: mean purchase time and amount per hour key."""
    return hourly.price_curve_by_hour(_purchases(spark, root))


def hourly_stats_table(spark: SparkSession, root: str) -> DataFrame:
    """All hourly statistics in one pass, saved as a table."""
    return reports.hourly_stats_table(_purchases(spark, root), scratch_path(spark, "hourly_stats_table"))


def enrich_purchase_table(spark: SparkSession, root: str) -> DataFrame:
    """Typed purchases with both time columns, saved as a table."""
    return reports.enrich_purchase_table(_purchases(spark, root), scratch_path(spark, "enrich_purchase_table"))


def enriched_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """The enriched table saved as CSV and reloaded with its schema."""
    return reports.enriched_csv_roundtrip(_purchases(spark, root), scratch_path(spark, "enriched_csv"))


def hourly_stats_from_enriched_csv(spark: SparkSession, root: str) -> DataFrame:
    """Hourly statistics from a saved enriched CSV."""
    path = scratch_path(spark, "enriched_csv")
    reports.enriched_csv_roundtrip(_purchases(spark, root), path)
    return reports.hourly_stats_from_enriched_csv(spark, path)


def minute_curve_export(spark: SparkSession, root: str) -> DataFrame:
    """Per-minute price curve exported as time-ordered text files."""
    return reports.minute_curve_export(_purchases(spark, root), scratch_path(spark, "minute_curve"))


def hourly_average_report_from_table(spark: SparkSession, root: str) -> DataFrame:
    """Hourly average report written from the typed table."""
    return reports.hourly_average_report_from_table(_purchases(spark, root), scratch_path(spark, "hourly_report"))


def top_stores_report_from_table(spark: SparkSession, root: str) -> DataFrame:
    """Top-ten store report written from the typed table."""
    return reports.top_stores_report_from_table(_purchases(spark, root), scratch_path(spark, "top_stores_report"))


def store_revenue_export_from_table(spark: SparkSession, root: str) -> DataFrame:
    """Store revenue handover written from the typed table, read back."""
    path = scratch_path(spark, "store_revenue")
    reports.store_revenue_export_from_table(_purchases(spark, root), path)
    return read_store_revenue(spark, path).select("place", "revenue")


# Raw purchase log lines


def read_purchase_lines(spark: SparkSession, root: str) -> DataFrame:
    """Good raw lines typed into the six purchase columns."""
    return parse_purchase_lines(_lines(spark, root), on_bad="skip", time_rule="none")


def purchase_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every malformed raw line with its reason."""
    return validation.purchase_line_rejects(_lines(spark, root))


def validate_purchase_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per-file counts of good lines and of each validation failure."""
    return validation.validate_purchase_lines(_lines(spark, root))


def preview_purchase_lines(spark: SparkSession, root: str) -> DataFrame:
    """First ten purchases of the log in file order, with both time columns."""
    return preview.preview_purchase_lines(_lines(spark, root), 10)


def preview_time_split_price(spark: SparkSession, root: str) -> DataFrame:
    """Hour key and amount of the first five purchases of the log."""
    return preview.preview_time_split_price(_lines(spark, root), 5)


def hourly_average_report(spark: SparkSession, root: str) -> DataFrame:
    """Hourly average report from the raw log, malformed lines skipped."""
    return reports.hourly_average_report(_lines(spark, root), scratch_path(spark, "hourly_report"), on_bad="skip")


def store_revenue_export(spark: SparkSession, root: str) -> DataFrame:
    """Store revenue handover from the raw log, read back."""
    path = scratch_path(spark, "store_revenue")
    reports.store_revenue_export(_lines(spark, root), path, on_bad="skip")
    return read_store_revenue(spark, path).select("place", "revenue")


def top_stores_report_from_log(spark: SparkSession, root: str) -> DataFrame:
    """Top-ten store report straight from the raw log."""
    return reports.top_stores_report_from_log(_lines(spark, root), scratch_path(spark, "top_stores"), on_bad="skip")


def enrich_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Raw log saved as enriched CSV, read back."""
    return reports.enrich_purchases(_lines(spark, root), scratch_path(spark, "enriched_csv"), on_bad="skip")


def ingest_purchase_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw files loaded once into a typed table, malformed lines quarantined."""
    return ingest.ingest_purchase_lines(_lines(spark, root), scratch_path(spark, "purchases_table"))


def store_revenue_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Store revenue table kept current by merging each day of files."""
    return ingest.store_revenue_upsert(_lines(spark, root), scratch_path(spark, "store_revenue_table"))


def notebook_report(spark: SparkSession, root: str) -> DataFrame:
    """Every step of the analysis notebook, each result saved; one row per saved section."""
    return notebook.notebook_report(
        _lines(spark, root), scratch_path(spark, "notebook"), purchases=_purchases(spark, root)
    )


# Store revenue handover lines


def read_store_revenue_lines(spark: SparkSession, root: str) -> DataFrame:
    """Handover lines as store and revenue rows, nothing summed."""
    return _handover(spark, root)


def top_stores_report(spark: SparkSession, root: str) -> DataFrame:
    """Top-ten report ranked from the handover lines."""
    return reports.top_stores_report(_handover(spark, root), scratch_path(spark, "top_stores"))


def merge_revenue_handovers(spark: SparkSession, root: str) -> DataFrame:
    """One revenue per store text, added up over all handover lines and files, saved as a table."""
    return reports.merged_revenue_table(_handover(spark, root), scratch_path(spark, "merged_revenue"))


def handover_duplicate_stores(spark: SparkSession, root: str) -> DataFrame:
    """Stores on more than one handover line."""
    return handover.handover_duplicate_stores(_handover(spark, root)).select(
        "place", "lines", "files", "spellings", "max_revenue", "min_revenue"
    )


def hourly_stats(spark: SparkSession, root: str) -> DataFrame:
    """All hourly statistics in one pass, not saved."""
    return hourly.hourly_stats(_purchases(spark, root)).select(*hourly.HOURLY_STATS_COLUMNS)


def revenue_by_store_day(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and purchases per store and calendar day."""
    return stores.revenue_by_store_day(_purchases(spark, root))


def late_purchase_lines(spark: SparkSession, root: str) -> DataFrame:
    """Log lines dated before their file's day, with the delay."""
    return validation.late_purchase_lines(_lines(spark, root))


def price_hour_dependence(spark: SparkSession, root: str) -> DataFrame:
    """How far the hour of day explains the purchase amount."""
    return hourly.price_hour_dependence(_purchases(spark, root))


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    """Sales by month, product group and way of payment, with all subtotals."""
    return stores.sales_cube(_purchases(spark, root))


def store_name_mapping(spark: SparkSession, root: str) -> DataFrame:
    """A proposed store name for every raw spelling."""
    return stores.store_name_mapping(_purchases(spark, root))


def reconcile_store_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The log's revenue per store against the handover's."""
    purchases = parse_purchase_lines(_lines(spark, root), on_bad="skip", time_rule="none")
    return handover.reconcile_store_revenue(stores.revenue_by_store(purchases), _handover(spark, root))


def restate_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """How each store's revenue of a purchase day grew as files arrived, saved as a table."""
    return reports.revenue_history_table(_lines(spark, root), scratch_path(spark, "revenue_history"))


# What the purchases of a store tell


def refund_matches(spark: SparkSession, root: str) -> DataFrame:
    """The purchase that each refund cancels."""
    return refunds.refund_matches(_purchases(spark, root))


def store_sales_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of a day or more without a sale of a store."""
    return gaps.store_sales_gaps(_purchases(spark, root))


def store_typo_groups(spark: SparkSession, root: str) -> DataFrame:
    """Store names that are probably misspellings of a commoner one."""
    return spelling.store_typo_groups(_purchases(spark, root))


def store_revenue_breaks(spark: SparkSession, root: str) -> DataFrame:
    """The runs of days on which a store's daily revenue kept its level."""
    return daily.store_revenue_breaks(_purchases(spark, root))


def store_revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each store's expected revenue on the seven days after the log."""
    return daily.store_revenue_forecast(_purchases(spark, root))


def price_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Purchases whose amount is far from the median of their store."""
    return outliers.price_outliers(_purchases(spark, root))


def leading_stores(spark: SparkSession, root: str) -> DataFrame:
    """Stores that no other beats in revenue, purchases and mean price together."""
    return leaders.leading_stores(_purchases(spark, root))


def sampled_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by way of payment, estimated from a sample of at most 10,000 purchases that is saved first."""
    path = scratch_path(spark, "sampled_purchases")
    # A row of the saved table is told by its file and its place in it.
    sampling.save_sample(_purchases(spark, root), path, [F.col("_metadata.file_name"), F.col("_metadata.row_index")])
    return sampling.sampled_revenue(spark, path)


def store_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, rank, refunds, busiest hour and best-selling product group of each store."""
    return scorecard.store_scorecard(_purchases(spark, root))


def price_drivers(spark: SparkSession, root: str) -> DataFrame:
    """How much hour, store, product group and way of payment each explain of the purchase amount."""
    return drivers.price_drivers(_purchases(spark, root))


def nightly_sales_reports(spark: SparkSession, root: str) -> DataFrame:
    """Every nightly edition of the hourly average and top-ten reports."""
    return editions.nightly_sales_reports(_lines(spark, root), scratch_path(spark, "nightly_reports"))
