"""Checks on raw log lines: the list of rejected lines and a per-file summary.

The rules and their order are those of ``tillroll.sources.lines``: empty, too few fields, bad price, bad
time (field 2 must start with digits and a colon).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import calendar_day
from tillroll.sources.lines import REJECT_REASONS, TimeRule, reject_reason


def purchase_line_rejects(lines: DataFrame, time_rule: TimeRule = "hour") -> DataFrame:
    """Every malformed line with the first rule it breaks: ``file_name, line_no, line, reason``."""
    return (
        lines.select("file_name", "line_no", "line", reject_reason("line", time_rule).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def validate_purchase_lines(lines: DataFrame, time_rule: TimeRule = "hour") -> DataFrame:
    """Per raw file: line count, good lines, lines failing each rule first, and repeated lines.

    ``file_name, received_at, lines, good, empty, too_few_fields, bad_price, bad_time, repeated``;
    ``repeated`` counts lines whose text equals an earlier line of the same file. The lines are first
    grouped by (file, text), which both counts repeats and evaluates the rules once per distinct text; the
    second grouping then has one small row per distinct line.
    """
    per_text = (
        lines.groupBy("file_name", "line")
        .agg(F.count(F.lit(1)).alias("n"), F.max("received_at").alias("received_at"))
        .withColumn("reason", reject_reason("line", time_rule))
    )
    counts = [
        F.sum(F.when(F.col("reason") == r, F.col("n")).otherwise(F.lit(0))).cast("bigint").alias(r)
        for r in REJECT_REASONS
    ]
    return per_text.groupBy("file_name").agg(
        F.max("received_at").alias("received_at"),
        F.sum("n").cast("bigint").alias("lines"),
        F.sum(F.when(F.col("reason").isNull(), F.col("n")).otherwise(F.lit(0))).cast("bigint").alias("good"),
        *counts,
        F.sum(F.col("n") - 1).cast("bigint").alias("repeated"),
    )


def late_purchase_lines(lines: DataFrame) -> DataFrame:
    """Lines whose purchase date lies before the day their file's folders name, with the delay in days."""
    folders = r"(?:^|/)([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]*\z"
    parts = [F.regexp_extract("file_name", folders, k) for k in (1, 2, 3)]
    days = lines.select(
        "file_name",
        "line_no",
        calendar_day(F.concat_ws("-", *parts)).alias("file_day"),
        calendar_day(F.substring_index("line", "\t", 1)).alias("purchase_date"),
    )
    return days.where("purchase_date < file_day").withColumn("days_late", F.date_diff("file_day", "purchase_date"))
