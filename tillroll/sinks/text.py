"""Plain text exports of ``key<TAB>value`` lines.

Spark's CSV writer trims spaces and quotes empty or quoted strings; these writers use the text writer, so
store names reach the file exactly as they are. A NULL field, or a tab or line break inside a field, cannot
be written as one unambiguous line, so it fails the job instead.

Layouts:

* ``write_range_ordered``: files that, concatenated in name order, are sorted by the key. The rows are
  range partitioned into at most ``n`` partitions and sorted within each; part files are named in partition
  order, so name order is key order.
* ``write_key_sharded``: each key in exactly one file and every file sorted, like a hash-partitioned
  reducer output.
* ``write_single_file``: one file in the given row order, for small reports.

Range ordered and single files can also be written for many reports at once: with ``by``, each value of that column
gets a folder ``<by>=<value>`` in the same layout.

``mode`` is Spark's save mode: ``"error"`` (the default) refuses an existing folder and ``"overwrite"``
replaces it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_value_line(key: str | Column, value: str | Column) -> Column:
    """``key<TAB>value`` text; raises when a field is NULL or holds a tab or line break."""
    k = _col(key).cast("string")
    v = _col(value).cast("string")
    unsafe = k.isNull() | v.isNull() | k.rlike("[\t\r\n]") | v.rlike("[\t\r\n]")
    message = F.concat(
        F.lit("cannot write a NULL field or a field with a tab or line break as a text line: "),
        F.coalesce(k, F.lit("NULL")),
    )
    return F.when(unsafe, F.raise_error(message).cast("string")).otherwise(F.concat(k, F.lit("\t"), v))


def write_range_ordered(
    df: DataFrame, path: str, key: str, line: str | Column, n: int = 4, mode: str = "error", by: str | None = None
) -> None:
    """Write ``line`` so that the files, read in name order, are ascending by ``key``; at most ``n`` files."""
    folders = [by] if by else []
    order = [F.asc_nulls_last(c) for c in (*folders, key)]
    rows = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    rows.select(_col(line).alias("value"), *folders).write.mode(mode).partitionBy(*folders).text(path)


def write_key_sharded(
    df: DataFrame, path: str, key: str, line: str | Column, n: int = 4, mode: str = "error"
) -> None:
    """Write ``line`` with every ``key`` in exactly one of at most ``n`` files, each file sorted by key."""
    (
        df.repartition(n, key)
        .sortWithinPartitions(key)
        .select(_col(line).alias("value"))
        .write.mode(mode)
        .text(path)
    )


def write_single_file(
    df: DataFrame, path: str, line: str | Column, order_by: list[Column], mode: str = "error", by: str | None = None
) -> None:
    """Write a small result as one file of ``line`` in ``order_by`` order."""
    folders = [by] if by else []
    rows = (df.repartition(by) if by else df.coalesce(1)).sortWithinPartitions(*folders, *order_by)
    rows.select(_col(line).alias("value"), *folders).write.mode(mode).partitionBy(*folders).text(path)


def write_key_value(df: DataFrame, path: str, key: str, value: str, mode: str = "error") -> None:
    """Write unquoted ``key<TAB>value`` lines, in no particular file layout."""
    df.select(key_value_line(key, value).alias("value")).write.mode(mode).text(path)
