"""Building small inputs in the shapes the jobs read."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

PURCHASES_SCHEMA = StructType(
    [
        StructField("date", StringType()),
        StructField("time", StringType()),
        StructField("place", StringType()),
        StructField("type", StringType()),
        StructField("price", DoubleType()),
        StructField("payment_type", StringType()),
    ]
)
LINES_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("received_at", TimestampNTZType()),
        StructField("line", StringType()),
    ]
)
HANDOVER_LINES_SCHEMA = StructType(
    [StructField("file_name", StringType()), StructField("line_no", LongType()), StructField("line", StringType())]
)

# Thirteen invented purchases: twelve stores, a tie for tenth place, two dates in one hour, a one-row hour
# and an amount below one.
SMALL_LOG = [
    ("2024-01-01", "09:00", "Alder", "Books", 100.00, "Cash"),
    ("2024-01-02", "09:00", "Birch", "Toys", 200.00, "Card"),
    ("2024-01-01", "09:30", "Cedar", "Books", 300.00, "Card"),
    ("2024-01-02", "09:30", "Alder", "Garden", 1400.00, "Card"),
    ("2024-01-01", "10:15", "Dogwood", "Garden", 1200.50, "Cash"),
    ("2024-01-01", "10:45", "Elm", "Music", 800.25, "Card"),
    ("2024-01-01", "12:00", "Fir Hill", "Toys", 700.00, "Cash"),
    ("2024-01-01", "12:20", "Ginkgo", "Music", 600.00, "Card"),
    ("2024-01-02", "12:40", "Hazel", "Books", 500.00, "Cash"),
    ("2024-01-01", "14:06", "Ivy", "Garden", 400.00, "Card"),
    ("2024-01-02", "14:54", "Katsura", "Toys", 150.00, "Cash"),
    ("2024-01-02", "14:06", "Juniper", "Music", 150.00, "Card"),
    ("2024-01-01", "17:59", "Larch", "Books", 0.50, "Cash"),
]


def small_log_text() -> list[str]:
    """The small log as raw tab-separated lines."""
    return ["\t".join([d, t, p, ty, f"{price:.2f}", pay]) for d, t, p, ty, price, pay in SMALL_LOG]


def purchases(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, PURCHASES_SCHEMA)


def lines(spark: SparkSession, texts: list[str], file_name: str = "incoming/2024/01/02/a.tsv", received=None) -> DataFrame:
    """Raw lines of one file, numbered from 1."""
    received = received or dt.datetime(2024, 1, 2, 23, 0)
    return spark.createDataFrame(
        [(file_name, i + 1, received, text) for i, text in enumerate(texts)], LINES_SCHEMA
    )


def many_files(spark: SparkSession, files: dict[str, tuple[dt.datetime, list[str]]]) -> DataFrame:
    rows = []
    for name, (received, texts) in files.items():
        rows.extend((name, i + 1, received, text) for i, text in enumerate(texts))
    return spark.createDataFrame(rows, LINES_SCHEMA)


def handover_lines(spark: SparkSession, files: dict[str, list[str]]) -> DataFrame:
    rows = [(name, i + 1, text) for name, texts in files.items() for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, HANDOVER_LINES_SCHEMA)


def part_files(folder: str) -> list[str]:
    """Part files of a written folder, in name order."""
    return sorted(glob.glob(os.path.join(folder, "part-*")))


def read_parts(folder: str) -> list[list[str]]:
    """Lines of every part file, in file-name order."""
    out = []
    for path in part_files(folder):
        with open(path, encoding="utf-8", newline="") as fh:
            text = fh.read()
        out.append(text.split("\n")[:-1] if text else [])
    return out
