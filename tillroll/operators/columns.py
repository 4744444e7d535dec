"""Column derivations as DataFrame transforms, for chaining with ``DataFrame.transform``.

Each adds or replaces columns using the expressions of ``tillroll.functions``:

    purchases.transform(clean_store_names).transform(with_time_split).transform(with_time_decimal)
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import (
    HOUR_LABEL_PREFIX,
    amount_as_text,
    format_amount,
    hour_label,
    hour_of_time,
    store_key,
    time_decimal,
    time_split,
)


def split_fields(df: DataFrame, names: list[str], required: int, column: str = "line") -> DataFrame:
    """Split ``column`` at every tab into named columns by position, with no quoting.

    The first ``required`` fields must exist: a shorter line fails the job when it runs. Later fields are
    NULL when missing, and fields past ``names`` are ignored.
    """
    fields = F.split(F.col(column), "\t", -1)
    picked = []
    for i, name in enumerate(names):
        value = F.get(fields, i)
        if i < required:
            message = F.concat(F.lit(f"line has fewer than {required} fields: "), F.col(column))
            value = F.when(F.size(fields) > i, value).otherwise(F.raise_error(message).cast("string"))
        picked.append(value.alias(name))
    return df.select(*[c for c in df.columns if c != column], *picked)


def parse_amounts(df: DataFrame, column: str = "price", dtype: str = "double") -> DataFrame:
    """Cast a text column to a number. Under ANSI mode (Spark's default) text that is not a number fails
    the job rather than becoming NULL."""
    return df.withColumn(column, F.col(column).cast(dtype))


def clean_store_names(df: DataFrame, column: str = "place") -> DataFrame:
    """Strip U+0000 to U+0020 from both ends of the store name; case, quotes and Unicode form are kept."""
    return df.withColumn(column, store_key(column))


def with_hour(df: DataFrame) -> DataFrame:
    """Add ``hour``: the digits before the first colon of ``time`` as a number, else NULL."""
    return df.withColumn("hour", hour_of_time("time"))


def with_time_split(df: DataFrame) -> DataFrame:
    """Add ``time_split``: the first two characters of ``time``."""
    return df.withColumn("time_split", time_split("time"))


def with_time_decimal(df: DataFrame) -> DataFrame:
    """Add ``time_decimal``: hours plus minutes over 60 for a clock time, seconds ignored; else NULL."""
    return df.withColumn("time_decimal", time_decimal("time"))


def with_hour_label(df: DataFrame, prefix: str = HOUR_LABEL_PREFIX) -> DataFrame:
    """Add ``label``: the prefix and the unpadded hour (``Stunde: 9``)."""
    return df.withColumn("label", hour_label("hour", prefix))


def format_amounts(df: DataFrame, column: str) -> DataFrame:
    """Add ``amount``: ``column`` as report text (two decimals, apostrophes between thousands)."""
    return df.withColumn("amount", format_amount(column))


def revenue_as_text(df: DataFrame, column: str = "revenue") -> DataFrame:
    """Add ``revenue_text``: the unrounded double as text, in E notation from ten million up."""
    return df.withColumn(f"{column}_text", amount_as_text(column))
