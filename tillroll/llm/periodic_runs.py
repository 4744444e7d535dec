"""Find stretches of words that repeat themselves with a period, by enumerating maximal pairs.

A pair of equal stretches is maximal if neither the words before nor those after them agree. A run with period q is
the maximal pair of stretches that start q words apart and overlap. So no stretch has to be extended:

1. The suffixes of each text are sorted by doubling the length of the beginnings that are compared, for many texts at once,
   and the common lengths of neighbours are read off the same rankings.
2. Suffixes with a common beginning form an interval of that order, and the intervals form a tree. It is walked from the
   leaves up. Every interval lists the places of its suffixes in order, with the class of the word to their left.
3. Where two intervals join, a place of the smaller is compared with its neighbours in the larger. They make a maximal pair
   if their left words differ, and the pair is a run if the places are near enough for its length.

A farther place than the neighbour gives a multiple of the period at best. Only texts in which some stretch of the shortest
length that a pair can have occurs twice are sorted at all; hashes tell which. Null and empty texts have no words.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import chain, compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import run_hashes, slices, word_hashes

AT_ONCE = 2_000_000
FOUND = "doc_id long, n_words long, runs array<struct<start: int, length: int, period: int>>, collapsed string"


def _may_repeat(words: np.ndarray, text: np.ndarray, length: int, texts: int) -> np.ndarray:
    """Which texts hold some stretch of so many words twice."""
    at = np.arange(max(0, len(words) - length + 1))
    at = at[text[at] == text[at + length - 1]]
    # The text takes part in the hash, so equal hashes lie in one text.
    hashes = run_hashes(words, at, at + length) ^ (text[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(hashes)
    twice = order[1:][hashes[order[1:]] == hashes[order[:-1]]]
    return np.bincount(text[at[twice]], minlength=texts) > 0


def _ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1]


def _sorted_suffixes(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes in order, those of one text together, and how many words each shares with the one before it."""
    n = len(words)
    levels = [_ranks(text * (np.int64(1) << 32) + _ranks(words))]
    while levels[-1].max() < n - 1:
        step = 1 << len(levels) - 1
        rank = levels[-1]
        # Past the end of its text a suffix is smaller than any other.
        following = np.zeros(n, np.int64)
        inside = np.flatnonzero(text[: n - step] == text[step:]) if step < n else np.zeros(0, int)
        following[inside] = rank[inside + step] + 1
        levels.append(_ranks(rank * np.int64(n + 1) + following))
    order = np.argsort(levels[-1])
    a, b, shared = order[:-1].copy(), order[1:].copy(), np.zeros(n - 1, np.int64)
    for k in range(len(levels) - 1, -1, -1):
        step = 1 << k
        # Equal ranks of a level mean that so many words agree, or that both texts end, which two suffixes of one text never do.
        agree = np.flatnonzero(np.maximum(a, b) < n)
        agree = agree[levels[k][a[agree]] == levels[k][b[agree]]]
        a[agree] += step
        b[agree] += step
        shared[agree] += step
    return order, np.r_[0, shared]


def _join(under: list[int], top: list[int], common: int, left: np.ndarray, holds: Callable[[int, int], bool], found: list[tuple[int, int, int]]) -> list[int]:
    """The places of two intervals, whose suffixes share so many words, in order; adds the runs between them to found."""
    small, large = sorted((under, top), key=len)
    near = [bisect_left(large, place) for place in small]
    for place, at in zip(small, near):
        for other in large[max(0, at - 1) : at + 1]:
            start, period = min(place, other), abs(place - other)
            if left[place] != left[other] and holds(common + period, period):
                found.append((start, common + period, period))
    for added, (place, at) in enumerate(zip(small, near)):
        large.insert(at + added, place)
    return large


def _runs(words: np.ndarray, text: np.ndarray, least: int, repeats: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of the runs of all texts, starts counted through, in order."""
    order, shared = _sorted_suffixes(words, text)
    shortest = _shortest_pair(least, repeats)
    shared[shared < shortest] = 0
    inside = (shared > 0) | np.r_[shared[1:] > 0, False]
    # Before the first word of a text stands one that occurs nowhere else.
    left = np.r_[0, np.unique(words, return_inverse=True)[1][:-1] + 1]
    first = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
    left[first] = -1 - first
    left = left.tolist()

    found: list[tuple[int, int, int]] = []
    # Open intervals: how many words they share with the one below, and the places of their suffixes in order.
    stack: list[tuple[int, list[int]]] = []
    for place, common in chain(zip(order[inside].tolist(), shared[inside].tolist()), [(0, 0)]):
        while stack and stack[-1][0] > common:
            depth, top = stack.pop()
            below, under = stack.pop()
            stack.append((below, _join(under, top, depth, left, lambda n, q: n >= max(least, repeats * q), found)))
        if not common:
            stack.clear()
        stack.append((common, [place]))
    # A run is also periodic with multiples of its period.
    periods: dict[tuple[int, int], int] = {}
    for start, length, period in found:
        periods[start, length] = min(period, periods.get((start, length), period))
    return sorted((start, length, period) for (start, length), period in periods.items())


def _shortest_pair(least: int, repeats: int) -> int:
    """The fewest words that the two equal stretches of a run can have: all but one period of it."""
    return -(-least * (repeats - 1) // repeats)


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that follow the first period of a run."""
    kept = bytearray(b"\1") * len(words)
    for start, length, period in runs:
        kept[start + period : start + length] = bytes(length - period)
    return list(compress(words, kept))


def find_runs(documents: DataFrame, least: int = 24, repeats: int = 3) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) for every document.

    runs holds the longest possible stretches that repeat their first ``period`` words, the smallest such number, ``repeats``
    times or more and have ``least`` words or more, ordered by start and then period. collapsed is the text without the
    words after the first period of each, joined by single spaces.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for rows in slices(frame, AT_ONCE):
                texts = [(text or "").encode("utf-8", "surrogatepass") for text in rows["text"]]
                words, bounds = word_hashes(texts)
                text = np.repeat(np.arange(len(texts)), np.diff(bounds))
                sorted_too = _may_repeat(words, text, _shortest_pair(least, repeats), len(texts))[text]
                runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
                if sorted_too.any():
                    places = np.flatnonzero(sorted_too)
                    for start, length, period in _runs(words[places], text[places], least, repeats):
                        owner = text[places[start]]
                        runs[owner].append((int(places[start] - bounds[owner]), length, period))
                collapsed = [b" ".join(_collapsed(t.split(), r) if r else t.split()).decode("utf-8", "surrogatepass") for t, r in zip(texts, runs)]
                found = [[{"start": a, "length": n, "period": q} for a, n, q in r] for r in runs]
                out = pd.DataFrame({"n_words": np.diff(bounds), "runs": found, "collapsed": collapsed})
                out.insert(0, "doc_id", rows["doc_id"].astype("Int64").array)
                yield out

    # Ids as text, since pandas would round whole numbers that stand beside a null.
    return documents.select(F.col("doc_id").cast("string"), F.col("text").cast("string")).mapInPandas(run, FOUND)
