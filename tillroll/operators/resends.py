"""Log files that largely repeat another file under a new name.

A file that shares more than half of its lines with another must share one of its rarest lines, those that make up half of
it: the rest would be too few. Only files that meet in such a line are compared. Lines that very many files hold, such as
headers, are rarely among them, so they bring no files together; they are counted only between files that rarer lines have
brought together. How rare a file's lines must be follows from a small histogram for each file.

Lines are told apart by 96 bits of hashes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import checkpoint_dir

LINE = ["long_hash", "short_hash"]


def resent_log_files(lines: DataFrame) -> DataFrame:
    """``file_name, repeats, lines, shared_lines`` for every file with more than half of its lines in another one.

    Every line of the other file is matched at most once, wherever it stands. Two equal files give two rows.
    """
    checkpoint_dir(lines.sparkSession)
    held = (
        lines.groupBy("file_name", F.xxhash64("line").alias(LINE[0]), F.hash("line").alias(LINE[1]))
        .agg(F.count(F.lit(1)).alias("times"))
        .withColumn("files", F.count(F.lit(1)).over(Window.partitionBy(*LINE)))
        .checkpoint()
    )
    by_rarity = Window.partitionBy("file_name").orderBy("files")
    whole = Window.partitionBy("file_name")
    # Lines in as many files as the middle line of the file or fewer are at least half of it.
    histogram = held.groupBy("file_name", "files").agg(F.sum("times").alias("times"))
    limits = (
        histogram.withColumns({"upto": F.sum("times").over(by_rarity), "lines": F.sum("times").over(whole)})
        .where("2 * upto >= lines")
        .groupBy("file_name", "lines")
        .agg(F.min("files").alias("most_files"))
    )
    own = held.join(limits, "file_name")
    others = held.select(*LINE, F.col("file_name").alias("repeats"), F.col("times").alias("other_times"))
    shared = F.sum(F.least("times", "other_times"))
    pair = ["file_name", "repeats"]

    rare = own.where("files <= most_files AND files > 1").join(others, LINE).where("file_name != repeats")
    rare = rare.groupBy(*pair, "lines", "most_files").agg(shared.alias("rare"), F.lit(0).alias("common")).checkpoint()
    common = own.where("files > most_files").drop("lines", "most_files").join(rare.select(*pair), "file_name").join(others, [*LINE, "repeats"])
    common = common.groupBy(*pair).agg(shared.alias("more"))
    total = F.col("rare") + F.coalesce("more", F.lit(0))
    return rare.join(common, pair, "left").withColumn("shared_lines", total).where("2 * shared_lines > lines").select(*pair, "lines", "shared_lines")
