"""The first rows of a log in file order, as the analysis notebook shows them.

A DataFrame has no row order of its own, so "first" is made explicit: file order is by file name, then line
number. ``orderBy(...).limit(n)`` plans as TakeOrderedAndProject, so each task keeps only its first n rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.hourly import enrich
from tillroll.operators.numbering import rank_top
from tillroll.sources.lines import OnBad, parse_purchase_lines

PREVIEW_ORDER = ["file_name", "line_no"]


def preview(df: DataFrame, n: int, order_by: list[str], columns: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order with an int ``position`` from 1, optionally reduced to
    ``columns``."""
    ranked = rank_top(df, [F.asc_nulls_last(c) for c in order_by], n, "position")
    keep = columns if columns is not None else [c for c in df.columns if c not in order_by]
    return ranked.select("position", *keep)


def preview_purchase_lines(lines: DataFrame, n: int = 10, on_bad: OnBad = "skip") -> DataFrame:
    """The first ``n`` good lines of the log with both time columns: ``position`` and the enriched columns."""
    good = enrich(parse_purchase_lines(lines, on_bad=on_bad, time_rule="clock"))
    return preview(good, n, PREVIEW_ORDER)


def preview_time_split_price(lines: DataFrame, n: int = 5, on_bad: OnBad = "skip") -> DataFrame:
    """Hour key and amount of the first ``n`` good lines: ``position, time_split, price``."""
    good = enrich(parse_purchase_lines(lines, on_bad=on_bad, time_rule="clock"))
    return preview(good, n, PREVIEW_ORDER, ["time_split", "price"])
