"""Words of many texts at once, as 64-bit hashes.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return. The hash is
a polynomial of its bytes: the sums of all beginnings of the joined texts are formed once, and a word is the
difference of two of them. Runs of neighbouring words are hashed in the same way from the hashes of their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

BASE = 0x9E3779B97F4A7C15


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread every bit over all others."""
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def _powers(base: int, n: int) -> np.ndarray:
    """1, base, base squared and so on, modulo 2 to the 64th."""
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(n, base, np.uint64)])


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = BASE) -> np.ndarray:
    """Hashes of the stretches of values between starts and ends."""
    before = np.r_[np.uint64(0), np.cumsum(values * _powers(base, len(values))[:-1])] if len(values) else np.zeros(1, np.uint64)
    return mix((before[ends] - before[starts]) * _powers(pow(base, -1, 1 << 64), len(values))[starts])


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, and where the words of each text begin; one more entry tells the end."""
    joined = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    inside = (joined != 32) & ((joined < 9) | (joined > 13))
    turns = np.flatnonzero(np.diff(np.r_[False, inside, False].view(np.int8)))
    starts, ends = turns[::2], turns[1::2]
    places = np.cumsum([0, *[len(text) + 1 for text in texts]])
    return run_hashes(joined.astype(np.uint64) + np.uint64(1), starts, ends), np.searchsorted(starts, places)


def slices(frame: pd.DataFrame, characters: int) -> Iterator[pd.DataFrame]:
    """The rows in parts of about so many characters of text; a row is never cut."""
    for _, rows in frame.groupby(frame["text"].str.len().fillna(0).cumsum() // characters, sort=False):
        yield rows
