"""Delete runs of lines that occur earlier in the corpus, by winnowing over line hashes.

In every window of run_lines neighbouring lines, the line with the smallest hash is a fingerprint. Two equal
runs of that length therefore hold the same fingerprint at the same place, and no repeated run is missed.
Only fingerprints that occur elsewhere are extended, both ways, to the runs of run_lines lines around them.
A run that also starts at a smaller (doc_id, line) is deleted, and overlapping runs join into longer ones.
Fewer neighbouring lines, or a single one, are a run too if they hold long_line_words words or more together.

All steps are DataFrame functions, and only 64-bit hashes are compared and shuffled. Blank lines are skipped
when runs are compared and stay in the text. Null texts stay null, and a text may end up empty. Rows that
share a doc_id lose the lines that any of them loses; rows without one keep their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _lines(text: Column) -> Column:
    """The non-blank lines of a text: at (place from 0), h (hash), words (their number)."""

    def line(part: Column, at: Column) -> Column:
        words = F.length(part) - F.length(F.replace(part, F.lit(" "), F.lit(""))) + 1
        return F.struct(at.alias("at"), F.xxhash64(part).alias("h"), words.alias("words"))

    blank = F.xxhash64(F.lit(""))
    return F.filter(F.transform(F.split(text, "\n"), line), lambda x: x["h"] != blank)


def _runs(lines: DataFrame, run_lines: int) -> DataFrame:
    """(doc_id, run, at): the runs around fingerprints that occur in more than one place."""
    places = f"""array_distinct(transform(sequence(1, size(lines) - {run_lines - 1}), s ->
        s - 1 + transform(array(slice(lines.h, s, {run_lines})), w -> array_position(w, array_min(w)))[0]))"""
    marks = (
        lines.where(F.size("lines") >= run_lines)
        .select("doc_id", "lines", F.explode(F.expr(places)).alias("place"))
        .selectExpr(
            "doc_id",
            "lines[int(place) - 1].h AS mark",
            f"slice(lines, int(greatest(1, place - {run_lines - 1})), int(least(place, {run_lines}) + {run_lines - 1})) AS near",
        )
    )
    repeated = marks.groupBy("mark").count().where("count > 1").select("mark")
    windows = f"""transform(sequence(1, size(near) - {run_lines - 1}), s ->
        transform(array(slice(near, s, {run_lines})), w -> struct(xxhash64(w.h) AS run, w.at AS at))[0])"""
    return marks.join(repeated, "mark", "left_semi").select("doc_id", F.inline(F.expr(windows)))


def _wordy_runs(lines: DataFrame, run_lines: int, long_line_words: int) -> DataFrame:
    """(doc_id, run, at): the runs of fewer than run_lines lines that hold long_line_words words or more."""

    def runs(size: int) -> str:
        near = [f"lines[i + {k}]" for k in range(size)]
        hashes, places, words = (sep.join(f"{x}.{name}" for x in near) for name, sep in (("h", ", "), ("at", ", "), ("words", " + ")))
        return f"""filter(transform(slice(lines, {size}, size(lines)), (x, i) ->
            if({words} >= {long_line_words}, struct(xxhash64({hashes}, {size}) AS run, array({places}) AS at), NULL)), x -> x IS NOT NULL)"""

    return lines.select("doc_id", F.inline(F.expr(f"concat({', '.join(map(runs, range(1, run_lines)))})")))


def repeated_lines(documents: DataFrame, run_lines: int = 3, long_line_words: int = 50) -> DataFrame:
    """(doc_id, repeated): the places, from 0, of the lines that belong to a later repeated run."""
    lines = (
        documents.where("doc_id IS NOT NULL AND text IS NOT NULL")
        .select("doc_id", _lines(F.col("text")).alias("lines"))
        .checkpoint()
    )
    runs = _runs(lines, run_lines)
    if run_lines > 1:
        runs = runs.union(_wordy_runs(lines, run_lines, long_line_words))
    runs = runs.checkpoint()
    start = F.struct("doc_id", F.col("at")[0].alias("line"))
    first = runs.groupBy("run").agg(F.min(start).alias("first"), F.max(start).alias("last")).where("last > first").select("run", "first").checkpoint()
    return (
        runs.join(first, "run")
        .where(start > F.col("first"))
        .select("doc_id", F.explode("at").alias("line"))
        .groupBy("doc_id")
        .agg(F.collect_set("line").alias("repeated"))
    )


def drop_repeated_lines(documents: DataFrame, run_lines: int = 3, long_line_words: int = 50) -> DataFrame:
    """The documents without the lines of later repeated runs; a column lines_removed (long) counts them.

    All other columns stay as they are; a column of that name in the input is replaced.
    """
    # Longer than any name in the input, so it clashes with none.
    unused = "_" * (1 + max(map(len, documents.columns)))
    of, places = f"{unused}of", f"{unused}repeated"
    repeated = repeated_lines(documents, run_lines, long_line_words).withColumnsRenamed({"doc_id": of, "repeated": places})
    kept = F.expr(
        rf"""transform(array(split(text, '\n')), parts ->
            array_join(transform(array_except(sequence(0, size(parts) - 1), {places}), i -> parts[i]), '\n'))[0]"""
    )
    return (
        documents.join(repeated, documents["doc_id"] == repeated[of], "left")
        .withColumns(
            {
                "text": F.when(F.col(places).isNull(), F.col("text")).otherwise(kept),
                "lines_removed": F.when(F.col(places).isNull(), 0).otherwise(F.size(places)).cast("long"),
            }
        )
        .drop(of, places)
    )
