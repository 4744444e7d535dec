"""Store revenue handover files: text part files of ``store<TAB>revenue`` lines passed between jobs.

The revenue export writes them; the ranking and the merge jobs read them back. A handover can be read from
its files (a folder or a glob) or taken as a DataFrame of lines ``file_name, line_no, line`` such as a
catalog table. The store is kept exactly as written, leading spaces included; only the merge audit compares
trimmed names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import DECIMAL_TEXT
from tillroll.sources.lines import numbered_lines


def read_handover_lines(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Lines of handover part files (folder, read recursively, or glob): ``file_name, line_no, line``."""
    raw = spark.read.option("recursiveFileLookup", True).text(path)
    return numbered_lines(raw, root).select("file_name", "line_no", "line")


def parse_store_revenue(lines: DataFrame) -> DataFrame:
    """One ``file_name, line_no, place, revenue`` row per handover line; nothing is summed.

    Field 1 is the store as written, field 2 the revenue (E notation allowed); later fields are ignored. A
    line without both, or with a field 2 that is not a number, fails the job when it runs.
    """
    fields = F.split(F.col("line"), "\t", -1)
    well_formed = (F.size(fields) >= 2) & F.get(fields, 1).rlike(DECIMAL_TEXT)
    message = F.concat(
        F.lit("malformed revenue line at "),
        F.coalesce(F.col("file_name"), F.lit("?")),
        F.lit(":"),
        F.coalesce(F.col("line_no").cast("string"), F.lit("?")),
    )
    checked = lines.where(F.when(well_formed, F.lit(True)).otherwise(F.raise_error(message)))
    return checked.select(
        "file_name",
        "line_no",
        F.get(fields, 0).alias("place"),
        F.get(fields, 1).cast("double").alias("revenue"),
    )


def read_store_revenue(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Read handover part files into ``file_name, line_no, place, revenue``."""
    return parse_store_revenue(read_handover_lines(spark, path, root))
