"""The enriched purchase table as CSV with a header, written and read so that it round-trips exactly.

Options are set on both sides so that every string comes back byte for byte:

* leading and trailing spaces are kept (the writer trims them by default);
* quotes inside a value are doubled, as in RFC 4180, instead of backslash-escaped, and the quote also
  escapes itself, so the parser never treats U+0000 or a backslash as an escape character;
* NULL is written as nothing and the empty string as ``""``. On reading, the parser reports an unquoted
  empty field as ``NULL_MARKER`` and a quoted one as the empty string, so the two stay apart (Spark would
  otherwise read both as NULL);
* the schema is given explicitly, never inferred: ``time_split`` stays text (``'09'``), ``time`` stays
  text, and doubles are read as doubles.

Quoted values may hold line breaks, so a file can only be read by one task. Large tables are therefore written as many
files of at most ``ROWS_PER_FILE`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

ENRICHED_SCHEMA = StructType(
    [
        StructField("date", StringType()),
        StructField("time", StringType()),
        StructField("place", StringType()),
        StructField("type", StringType()),
        StructField("price", DoubleType()),
        StructField("payment_type", StringType()),
        StructField("time_split", StringType()),
        StructField("time_decimal", DoubleType()),
    ]
)

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
}

# About 40 MB of ordinary purchases.
ROWS_PER_FILE = 500_000

# What the reader reports for an unquoted empty field, which Spark then turns into NULL. A stored string
# equal to it would also read as NULL, so it is made of control characters no log field carries.
NULL_MARKER = "\u0000\u0001null\u0001\u0000"

READ_OPTIONS = {**CSV_OPTIONS, "nullValue": NULL_MARKER, "emptyValue": "", "mode": "FAILFAST"}


def write_enriched_csv(df: DataFrame, path: str, mode: str = "error") -> None:
    """Save the enriched table as CSV with a header and no index column."""
    rows = df.select(*[f.name for f in ENRICHED_SCHEMA.fields])
    rows.write.mode(mode).option("maxRecordsPerFile", ROWS_PER_FILE).options(**CSV_OPTIONS).csv(path)


def read_enriched_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Reload an enriched CSV (one folder or several) with its explicit eight-column schema."""
    return spark.read.schema(ENRICHED_SCHEMA).options(**READ_OPTIONS).csv(path)
