"""Remove every run of 20 words or more that occurs earlier in the corpus, by Rabin-Karp hashes of all windows.

Every window of 20 neighbouring words of a document is hashed, and Spark counts the hashes: equal ones meet in one group,
where all but the earliest are repeats. The repeated windows of a document are then merged into maximal ranges of words.

The corpus has as many windows as words, so they travel packed: one row holds all windows that a block of documents sends
to one group. A block sends of equal windows only its earliest and marks the others itself. A passage that very many
documents share therefore counts once a block, and no group fills up with its copies. Hashes have 64 bits besides the
number of the group, which comes from a second polynomial.

A window is earlier if its doc_id is smaller, or its start in the same document. Rows that share a doc_id are not earlier
than each other, and lose the places that any of them loses. Rows without a doc_id lose nothing. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.packing import pack, unpack
from tillroll.llm.words import mix, run_hashes, slices, word_hashes

OTHER_BASE = 0xD6E8FEB86659FD93
#: Characters of the texts that make a block, and characters of the corpus for each group of windows.
BLOCK, GROUP = 8_000_000, 16_000_000
PACKED = "target long, repeats boolean, places binary, hashes binary"
RANGES = "doc_id long, starts array<int>, ends array<int>"
KEPT = "doc_id long, n_words long, kept string, removed array<struct<start: int, end: int>>"


def _rows(target: np.ndarray, repeats: bool, columns: list[np.ndarray], hashes: np.ndarray | None = None) -> pd.DataFrame:
    """One row for each target with its share of the numbers."""
    order = np.argsort(target, kind="stable")
    target, columns = target[order], [column[order] for column in columns]
    bounds = np.flatnonzero(np.r_[True, target[1:] != target[:-1], True]) if len(target) else np.zeros(1, int)
    parts = list(zip(bounds, bounds[1:]))
    hashes = hashes[order] if hashes is not None else np.zeros(0, np.uint64)
    places = [pack(*[column[a:b] for column in columns]) for a, b in parts]
    return pd.DataFrame({"target": target[bounds[:-1]], "repeats": repeats, "places": places, "hashes": [hashes[a:b].tobytes() for a, b in parts]})


def _unpacked(places: pd.Series, columns: int) -> np.ndarray:
    return np.concatenate([np.zeros((columns, 0), np.int64), *[unpack(p, columns) for p in places]], axis=1)


def _home(doc: np.ndarray, groups: int) -> np.ndarray:
    """The group that gathers a document's repeats."""
    return (mix(doc.astype(np.uint64)) % np.uint64(groups)).astype(np.int64)


def _runs(doc: np.ndarray, start: np.ndarray) -> list[np.ndarray]:
    """Windows in order, as document, first start and number of neighbouring ones."""
    first = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)]) if len(doc) else np.zeros(0, int)
    return [doc[first], start[first], np.diff(np.r_[first, len(doc)])]


def _dealt(frame: pd.DataFrame, length: int, groups: int) -> list[pd.DataFrame]:
    """A block's earliest windows for the groups of their hashes, and its own repeats for those of their documents."""
    frame = frame.sort_values("doc_id", kind="stable")
    words, bounds = word_hashes([(text or "").encode("utf-8", "surrogatepass") for text in frame["text"]])
    row = np.repeat(np.arange(len(frame)), np.diff(bounds))
    at = np.arange(max(0, len(words) - length + 1))
    at = at[row[at] == row[at + length - 1]]
    doc, start = frame["doc_id"].to_numpy(np.int64)[row[at]], at - bounds[row[at]]
    hashes = run_hashes(words, at, at + length)
    target = (run_hashes(words, at, at + length, OTHER_BASE) % np.uint64(groups)).astype(np.int64)
    order = np.argsort(hashes, kind="stable")
    new = np.r_[True, hashes[order[1:]] != hashes[order[:-1]]] if len(order) else np.zeros(0, bool)
    earliest = np.zeros(len(order), int)
    earliest[order] = order[new][np.cumsum(new) - 1]
    repeated = (doc > doc[earliest]) | (start > start[earliest])
    own = _runs(doc[repeated], start[repeated])
    sent = earliest == np.arange(len(order))
    return [_rows(_home(own[0], groups), True, own), _rows(target[sent], False, [doc[sent], start[sent]], hashes[sent])]


def repeated_ranges(documents: DataFrame, length: int = 20) -> DataFrame:
    """(doc_id, starts, ends): the maximal ranges of words, from 0 and with ends exclusive, that windows of so many words which
    also start earlier cover. Documents without any are left out."""
    rows = documents.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    groups = 1 + (rows.agg(F.sum(F.length("text"))).first()[0] or 0) // GROUP

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part in slices(frame, BLOCK):
                yield from _dealt(part, length, groups)

    def count(frame: pd.DataFrame) -> pd.DataFrame:
        known, sent = frame[frame["repeats"]], frame[~frame["repeats"]]
        doc, start = _unpacked(sent["places"], 2)
        hashes = np.frombuffer(b"".join(sent["hashes"]), np.uint64)
        order = np.argsort(hashes)
        new = np.flatnonzero(np.r_[True, hashes[order[1:]] != hashes[order[:-1]]]) if len(order) else order
        times = np.diff(np.r_[new, len(order)])
        earliest = np.repeat(np.minimum.reduceat(doc[order], new), times) if len(order) else order
        later = order[doc[order] > earliest]
        later = later[np.lexsort((start[later], doc[later]))]
        found = _runs(doc[later], start[later])
        return pd.concat([known, _rows(_home(found[0], groups), True, found)])

    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        doc, start, times = _unpacked(frame["places"], 3)
        order = np.lexsort((start, doc))
        ids, number = np.unique(doc[order], return_inverse=True)
        # All documents on one line, so that no range reaches from one into the next.
        first = (number << 32) + start[order]
        last = np.maximum.accumulate(first + times[order] + length - 1)
        new = np.flatnonzero(np.r_[True, first[1:] > last[:-1]])
        first, last, number = first[new], last[np.r_[new[1:], len(last)] - 1], number[new]
        bounds = np.searchsorted(number, np.arange(1, len(ids)))
        return pd.DataFrame({"doc_id": ids, **{name: np.split((x & 0xFFFFFFFF).astype(np.int32), bounds) for name, x in (("starts", first), ("ends", last))}})

    counted = rows.mapInPandas(deal, PACKED).groupBy("target").applyInPandas(count, PACKED)
    return counted.groupBy("target").applyInPandas(merge, RANGES)


def without_repeated_words(documents: DataFrame, length: int = 20) -> DataFrame:
    """(doc_id, n_words, kept, removed) for every document: the words that stay, joined by single spaces, and the ranges
    of words that go."""
    ranges = repeated_ranges(documents, length).withColumnRenamed("doc_id", "of")
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for doc, text, starts, ends in zip(frame["doc_id"].array, frame["text"], frame["starts"], frame["ends"]):
                words = (text or "").encode("utf-8", "surrogatepass").split()
                removed = [] if starts is None else [(a, min(b, len(words))) for a, b in zip(starts.tolist(), ends.tolist()) if a < len(words)]
                kept = [words[a:b] for a, b in zip([0, *[b for _, b in removed]], [*[a for a, _ in removed], len(words)])] if removed else [words]
                text = b" ".join([word for part in kept for word in part] if removed else words)
                out.append((len(words), text.decode("utf-8", "surrogatepass"), [{"start": a, "end": b} for a, b in removed]))
            found = pd.DataFrame(out, columns=["n_words", "kept", "removed"])
            found.insert(0, "doc_id", frame["doc_id"].astype("Int64").array)
            yield found

    joined = texts.join(ranges, texts["doc_id"] == ranges["of"], "left").drop("of")
    # Ids as text, since pandas would round whole numbers that stand beside a null.
    return joined.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(cut, KEPT)
