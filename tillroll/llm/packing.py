"""Columns of numbers as one compressed binary value, for rows that carry very many of them."""

from __future__ import annotations

import numpy as np
import zstandard


def pack(*columns: np.ndarray) -> bytes:
    """Columns of equal length, of numbers that mostly rise slowly. The steps between them are stored, bytes of equal weight
    together, so that the many zeros take no space."""
    steps = np.stack([np.diff(column.astype(np.int64), prepend=0) for column in columns])
    return zstandard.compress(steps.reshape(-1).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack(data: bytes, columns: int) -> np.ndarray:
    """The columns that ``pack`` was given, as 64-bit numbers."""
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.cumsum(planes.T.copy().view(np.int64).reshape(columns, -1), axis=1)
