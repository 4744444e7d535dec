"""Raw purchase log lines: reading the files, checking each line, and typing the good ones.

A raw log is tab-separated text with no header and no quoting, one purchase per line, six fields:
date, time, place, type, price, payment_type. The jobs work on a DataFrame of lines with the columns
``file_name, line_no, received_at, line`` — a catalog table in that shape, or the result of
``read_log_files`` over the text files themselves.

Each line is checked against rules applied in a fixed order, and the first that fails names the reason:

* ``empty``: the line has no characters;
* ``too_few_fields``: fewer than five tab-separated fields (five is enough: payment may be missing);
* ``bad_price``: field 5 is not a decimal number (this also catches header lines);
* ``bad_time``: field 2 does not fit the time rule the job needs (see ``TimeRule``).

Strict jobs (``on_bad="fail"``, the default) stop on the first malformed line; lenient ones
(``on_bad="skip"``) drop them, and the ingest jobs send them to a quarantine table.
"""

from __future__ import annotations

import os
import re
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import CLOCK_TIME, HOUR_PREFIX, is_decimal_text, sale_second
from tillroll.session import checkpoint_dir

# Which time check a job applies to field 2:
#   "none"  - time is not looked at (store revenue jobs);
#   "hour"  - digits followed by a colon, so an hour can be read (hourly jobs, rejects listing);
#   "clock" - hours, colon, minutes and optional ':seconds' (jobs that derive the time of day);
#   "moment" - a real time of day on a real date in field 1 (jobs that need to know when a sale was made).
TimeRule = Literal["none", "hour", "clock", "moment"]
OnBad = Literal["fail", "skip"]

REJECT_REASONS = ["empty", "too_few_fields", "bad_price", "bad_time"]


def fields_of(line: str | Column = "line") -> Column:
    """The line split at every tab, keeping empty fields."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(c, "\t", -1)


def reject_reason(line: str | Column = "line", time_rule: TimeRule = "hour", fields: Column | None = None) -> Column:
    """Reason a raw line is malformed, or NULL for a good line. ``fields`` is the line already split, if it is at hand."""
    c = F.col(line) if isinstance(line, str) else line
    fields = fields_of(c) if fields is None else fields
    reason = (
        F.when(F.length(c) == 0, F.lit("empty"))
        .when(F.size(fields) < 5, F.lit("too_few_fields"))
        .when(~is_decimal_text(F.get(fields, 4)), F.lit("bad_price"))
    )
    if time_rule == "hour":
        reason = reason.when(~F.get(fields, 1).rlike(HOUR_PREFIX), F.lit("bad_time"))
    elif time_rule == "clock":
        reason = reason.when(~F.get(fields, 1).rlike(CLOCK_TIME), F.lit("bad_time"))
    elif time_rule == "moment":
        reason = reason.when(sale_second(F.get(fields, 0), F.get(fields, 1)).isNull(), F.lit("bad_time"))
    return reason


def _fail_on_bad(reason: Column) -> Column:
    """A filter condition that is true for good lines and raises on the first malformed one."""
    message = F.concat(
        F.lit("malformed purchase line ("),
        reason,
        F.lit(") at "),
        F.coalesce(F.col("file_name"), F.lit("?")),
        F.lit(":"),
        F.coalesce(F.col("line_no").cast("string"), F.lit("?")),
    )
    return F.when(reason.isNull(), F.lit(True)).otherwise(F.raise_error(message))


def good_lines(lines: DataFrame, on_bad: OnBad = "fail", time_rule: TimeRule = "hour") -> DataFrame:
    """Keep the well-formed lines. With ``on_bad="fail"`` the first malformed line fails the job when it
    runs; the check sits in a filter, so column pruning cannot drop it."""
    reason = reject_reason("line", time_rule)
    if on_bad == "fail":
        return lines.where(_fail_on_bad(reason))
    if on_bad == "skip":
        return lines.where(reason.isNull())
    raise ValueError(f"on_bad must be 'fail' or 'skip', not {on_bad!r}")


def require_well_formed(lines: DataFrame, time_rule: TimeRule = "hour") -> None:
    """Raise ``ValueError`` naming the first malformed line, if any. Runs one job that stops as soon as a
    malformed line is found; used before writes that must leave nothing behind on failure."""
    bad = (
        lines.select("file_name", "line_no", reject_reason("line", time_rule).alias("reason"))
        .where(F.col("reason").isNotNull())
        .limit(1)
        .collect()
    )
    if bad:
        row = bad[0]
        raise ValueError(f"malformed purchase line ({row['reason']}) at {row['file_name']}:{row['line_no']}")


def typed_fields(line: str | Column = "line", fields: Column | None = None) -> list[Column]:
    """The six purchase columns of a good line: fields as written, price as a double, payment NULL when the
    line has only five fields, fields after the sixth ignored. ``fields`` is the line already split, if it is at hand."""
    fields = fields_of(line) if fields is None else fields
    return [
        F.get(fields, 0).alias("date"),
        F.get(fields, 1).alias("time"),
        F.get(fields, 2).alias("place"),
        F.get(fields, 3).alias("type"),
        F.get(fields, 4).cast("double").alias("price"),
        F.get(fields, 5).alias("payment_type"),
    ]


def parse_purchase_lines(
    lines: DataFrame,
    on_bad: OnBad = "fail",
    time_rule: TimeRule = "none",
    keep: tuple[str, ...] = ("file_name", "line_no"),
) -> DataFrame:
    """Type the good lines of a raw log: the ``keep`` columns, then the six purchase columns."""
    good = good_lines(lines, on_bad=on_bad, time_rule=time_rule)
    return good.select(*keep, *typed_fields("line"))


def purchases_from_lines(lines: DataFrame, on_bad: OnBad = "fail", time_rule: TimeRule = "none") -> DataFrame:
    """The six typed purchase columns of the good lines, without line identity."""
    return parse_purchase_lines(lines, on_bad=on_bad, time_rule=time_rule, keep=())


def split_text_lines(text: Column) -> Column:
    """Lines of a whole file's text. Line breaks are LF, CRLF or CR; a final break ends the last line
    instead of starting an empty one, and an empty file has no lines."""
    body = F.regexp_replace(text, r"(\r\n|\r|\n)\z", "")
    return F.when(F.length(text) == 0, F.array().cast("array<string>")).otherwise(
        F.split(body, r"\r\n|\r|\n", -1)
    )


def relative_name(path: Column, root: str | None) -> Column:
    """A file's path as it is written on disk, relative to ``root`` when it starts with it. ``path`` is the
    URI that Spark gives, with spaces and other characters escaped."""
    if not root:
        return path
    scheme = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"
    plain = F.url_decode(F.replace(F.regexp_replace(path, scheme, ""), F.lit("+"), F.lit("%2B")))
    stem = re.sub(scheme, "", root).rstrip("/") + "/"
    if not stem.startswith("/"):
        stem = os.path.abspath(stem) + "/"
    return F.when(F.startswith(plain, F.lit(stem)), F.substr(plain, F.lit(len(stem) + 1))).otherwise(path)


def file_lines(files: DataFrame, root: str | None = None) -> DataFrame:
    """Explode whole-file rows (``path``, ``modified``, ``content``) into one row per line with its number.
    ``received_at`` is the file's modification time as UTC wall-clock time without a zone."""
    # Name and time are worked out before the lines come apart, once for each file.
    named = files.select(
        relative_name(F.col("path"), root).alias("file_name"),
        utc_wall_clock(F.col("modified")).alias("received_at"),
        split_text_lines(F.col("content")).alias("lines"),
    )
    return named.select("file_name", "received_at", F.posexplode("lines").alias("pos", "line")).select(
        "file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "received_at", "line"
    )


def utc_wall_clock(ts: Column) -> Column:
    """A TIMESTAMP as UTC wall-clock time without a zone, whatever the session time zone."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))


def split_lines(raw: DataFrame, root: str | None = None) -> DataFrame:
    """Rows of a line-by-line text scan as ``file_name, line_no, received_at, line`` with ``line_no`` NULL:
    a large file is split across many tasks, at the price of line numbers."""
    return raw.select(
        relative_name(F.col("_metadata.file_path"), root).alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        utc_wall_clock(F.col("_metadata.file_modification_time")).alias("received_at"),
        F.col("value").alias("line"),
    )


def numbered_lines(raw: DataFrame, root: str | None = None) -> DataFrame:
    """Rows of a line-by-line text scan as ``file_name, line_no, received_at, line`` with exact line numbers, though many tasks
    may read one file.

    A task numbers the lines of each block of a file, and the lines of the file's earlier blocks are added. The lines are
    checkpointed in between, so that both steps see the same blocks.
    """
    checkpoint_dir(raw.sparkSession)
    lines = raw.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_modification_time").alias("modified"),
        F.monotonically_increasing_id().alias("id"),
        F.col("value").alias("line"),
    ).checkpoint()
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        lines.groupBy("path", "block")
        .agg(F.count(F.lit(1)).alias("held"), F.min("id").alias("first"))
        .select("path", "block", (F.coalesce(F.sum("held").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    )
    return lines.join(blocks, ["path", "block"]).select(
        relative_name(F.col("path"), root).alias("file_name"),
        (F.col("id") + F.col("shift")).alias("line_no"),
        utc_wall_clock(F.col("modified")).alias("received_at"),
        "line",
    )


def whole_files(raw: DataFrame, root: str | None = None) -> DataFrame:
    """Rows of a whole-file text scan as numbered lines (see ``file_lines``)."""
    return file_lines(
        raw.select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_modification_time").alias("modified"),
            F.col("value").alias("content"),
        ),
        root,
    )


def read_log_files(
    spark: SparkSession, path: str, root: str | None = None, line_numbers: bool = True
) -> DataFrame:
    """Read raw log files (a folder, read recursively, or a glob) into ``file_name, line_no, received_at,
    line``; ``file_name`` is relative to ``root`` when given.

    Files are split across tasks whatever their size. Exact line numbers take one more pass; without
    ``line_numbers`` they are NULL, and aggregations need nothing more.
    """
    raw = spark.read.option("recursiveFileLookup", True).text(path)
    return numbered_lines(raw, root) if line_numbers else split_lines(raw, root)


def read_purchases(
    spark: SparkSession,
    path: str,
    on_bad: OnBad = "fail",
    price_type: Literal["double", "decimal"] = "double",
) -> DataFrame:
    """Read raw log files straight into the six typed purchase columns.

    ``price_type="decimal"`` gives prices as decimal(18,2), rounded half-up to cents, for sums that do not
    depend on partitioning; sub-cent amounts change, so doubles are the default.
    """
    # No line identity is kept, so files are read line by line and split across tasks whatever their size.
    lines = read_log_files(spark, path, line_numbers=False)
    typed = purchases_from_lines(lines, on_bad=on_bad, time_rule="none")
    if price_type == "decimal":
        return typed.withColumn("price", F.col("price").cast("decimal(18,2)"))
    if price_type != "double":
        raise ValueError(f"price_type must be 'double' or 'decimal', not {price_type!r}")
    return typed
