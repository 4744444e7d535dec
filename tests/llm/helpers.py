"""Small tables of documents for the tests."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def documents(spark: SparkSession, texts: Iterable[str | None], extra: str = "component_id") -> DataFrame:
    """doc_id from 0 on, the text, and one more column whose name an operator might use itself."""
    return spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], f"doc_id long, text string, {extra} string")
