"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

A fingerprint's bit is set if more than half of the shingle hashes have it set. Two fingerprints differ in
at least as many bits as their population counts differ. So fingerprints are tiled by the population count
of each 16-bit quarter, and only tiles whose counts are within the radius of each other are compared, with
numpy exclusive-or and bit counts. No pair within the radius is missed.

Null and empty texts have the fingerprint zero, linked like any other. Rows that repeat a doc_id are
fingerprinted one by one; rows without a doc_id take no part.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components

QUARTERS = 4
#: A tile's expected share of all fingerprints is at most the fourth power of the middle binomial(16) term.
LARGEST_TILE = 0.1964**4


def fingerprint_of(text: str | None, words: int = 3, seed: int = 42) -> int:
    """SimHash of the lower-cased word shingles; fewer words than a shingle are one shingle."""
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    n = max(1, len(tokens) - words + 1)
    joined, ends = b" ".join(tokens), np.cumsum([len(t) + 1 for t in tokens]).tolist()
    starts, stops = [0, *ends[: n - 1]], ends[len(tokens) - n :]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        part = [digest(joined[a : b - 1], seed) for a, b in zip(starts[at : at + (1 << 16)], stops[at : at + (1 << 16)])]
        bits = np.unpackbits(np.array(part, np.uint64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, words: int = 3, seed: int = 42) -> DataFrame:
    """(doc_id, fp): the fingerprint as a signed 64-bit number."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint_of(t, words, seed) for t in texts], np.uint64).view(np.int64))

    return documents.where(F.col("doc_id").isNotNull()).select("doc_id", simhash("text").alias("fp"))


def _neighbours(radius: int) -> np.ndarray:
    """Differences of the quarters' counts within the radius: the first is zero, then one of each opposite pair."""
    steps = [s for s in product(range(-radius, radius + 1), repeat=QUARTERS) if sum(map(abs, s)) <= radius]
    return np.array([(0,) * QUARTERS, *(s for s in steps if s > (0,) * QUARTERS)])


def close_pairs(nodes: DataFrame, radius: int, tile_rows: int = 1_000_000) -> DataFrame:
    """(a, b): the nodes (fp, node) whose distinct fingerprints differ in at most radius bits, each pair once.

    Tiles expected to hold over tile_rows fingerprints are cut into blocks, and every two blocks meet.
    """
    total = nodes.count()
    blocks = max(1, int(np.ceil(total * LARGEST_TILE / tile_rows)))
    steps = _neighbours(radius)
    tasks = max(int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")), total * len(steps) * blocks // 4_000_000)

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            fp, node = frame["fp"].to_numpy(np.int64), frame["node"].to_numpy()
            counts = np.bitwise_count(fp.view(np.uint16).reshape(-1, QUARTERS)).astype(np.int64)
            own = (fp % blocks + blocks) % blocks
            for k, step in enumerate(steps):
                cell = counts + step
                inside = ((cell >= 0) & (cell <= 16)).all(1)
                key = (cell * 17 ** np.arange(QUARTERS)).sum(1)
                for block in range(blocks):
                    at = inside if k else own <= block
                    home = (own == block) & (k == 0)
                    yield pd.DataFrame({"tile": key[at] * blocks + block, "home": home[at], "fp": fp[at], "node": node[at]})

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["tile", "home", "fp"], ascending=[True, False, True])
        fp, node = frame["fp"].to_numpy(np.int64).view(np.uint64), frame["node"].to_numpy()
        tile, home = frame["tile"].to_numpy(), frame["home"].to_numpy()
        edges = np.flatnonzero(np.diff(tile)) + 1
        found_a, found_b = [node[:0]], [node[:0]]
        for start, stop in zip([0, *edges], [*edges, len(tile)]):
            owners = start + int(home[start:stop].sum())
            for top in range(start, owners, 512):
                for left in range(top, stop, 1 << 15):
                    rows, cols = fp[top : min(top + 512, owners)], fp[left : min(left + (1 << 15), stop)]
                    i, j = np.nonzero(np.bitwise_count(rows[:, None] ^ cols[None, :]) <= radius)
                    keep = i + top < j + left
                    found_a.append(node[i[keep] + top])
                    found_b.append(node[j[keep] + left])
        return pd.DataFrame({"a": np.concatenate(found_a), "b": np.concatenate(found_b)})

    return (
        nodes.mapInPandas(deal, "tile long, home boolean, fp long, node long")
        .groupBy(F.pmod(F.xxhash64("tile"), F.lit(tasks)).alias("task"))
        .applyInPandas(compare, "a long, b long")
    )


def near_duplicates(documents: DataFrame, words: int = 3, radius: int = 2, seed: int = 42) -> DataFrame:
    """(doc_id, fp, component_id): component_id is the smallest doc_id reachable over close fingerprints."""
    prints = fingerprints(documents, words, seed).checkpoint()
    nodes = prints.groupBy("fp").agg(F.min("doc_id").alias("node")).checkpoint()
    groups = connected_components(close_pairs(nodes, radius), "a", "b")
    classes = nodes.join(groups, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id")).checkpoint()
    return prints.join(classes, "fp").select("doc_id", "fp", "component_id")
