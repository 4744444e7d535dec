"""Approximate nearest neighbours by inner product: NN-descent builds a graph, greedy search walks it.

NN-descent rests on one idea: a neighbour of a neighbour is likely a neighbour. Vectors first meet those next
to them along random directions. Then, in every round, a Spark join brings each vector the neighbours of its
neighbours in both directions, and it keeps the nearest of them.

The index is dealt at random into shards of a bounded size, each with a graph of its own, so a task holds one
shard and never the whole index. A query walks every shard's graph from a few random entries, always on to the
neighbours of the nearest vectors found, and the shards' finds are ranked together. Equal vectors are one
vertex of the graph that stands for all their ids.

Vectors that are null, zero, or hold null or non-finite numbers take no part, nor do rows without an id. A
repeated id with equal vectors counts once. Ties go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINKS = "shard long, id long, other long, score double"


def usable_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """(id, v): the rows that take part, in double precision."""
    finite = "forall(v, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf')) AND exists(v, x -> x != 0)"
    return vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).cast("array<double>").alias("v")).where(f"id IS NOT NULL AND {finite}")


def _nearest(places: np.ndarray, others: np.ndarray, matrix: np.ndarray, degree: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all pairs (place, other), the degree highest inner products of each place."""
    pairs = np.unique(places * np.int64(len(matrix)) + others)
    places, others = np.divmod(pairs, len(matrix))
    places, others = places[places != others], others[places != others]
    scores = np.empty(len(places))
    for at in range(0, len(places), 1 << 16):
        part = slice(at, at + (1 << 16))
        scores[part] = np.einsum("ij,ij->i", matrix[places[part]], matrix[others[part]])
    order = np.lexsort((others, -scores, places))
    places, others, scores = places[order], others[order], scores[order]
    starts = np.flatnonzero(np.r_[True, places[1:] != places[:-1]]) if len(places) else places
    rank = np.arange(len(places)) - np.repeat(starts, np.diff(np.r_[starts, len(places)]))
    return places[rank < degree], others[rank < degree], scores[rank < degree]


def _matrix(index: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(index["id"].to_numpy())
    return index["id"].to_numpy()[order], np.stack(index["v"].to_numpy()[order])


def _numbered(n: int) -> Column:
    """A copy of the row for each number from 0 to n - 1."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))


def neighbour_graph(index: DataFrame, degree: int = 24, rounds: int = 4, parts: int = 4, seed: int = 11) -> DataFrame:
    """(shard, id, other, score): about the degree nearest vertices of every vertex of its shard (shard, id, v)."""

    def meet(frame: pd.DataFrame) -> pd.DataFrame:
        ids, matrix = _matrix(frame)
        order = np.argsort(matrix @ np.random.default_rng(seed).standard_normal((matrix.shape[1], degree)), axis=0)
        steps = [(order[:-gap, d], order[gap:, d]) for d in range(degree) for gap in (1, 2) if gap < len(ids)]
        left = np.concatenate([np.zeros(0, int), *[x for a, b in steps for x in (a, b)]])
        right = np.concatenate([np.zeros(0, int), *[x for a, b in steps for x in (b, a)]])
        place, other, score = _nearest(left, right, matrix, degree)
        return pd.DataFrame({"shard": frame["shard"].iloc[0], "id": ids[place], "other": ids[other], "score": score})

    def compare(hops: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if not len(hops):
            return pd.DataFrame({"shard": [], "id": [], "other": [], "score": []})
        ids, matrix = _matrix(vectors)
        others = np.searchsorted(ids, np.concatenate(hops["near"].to_numpy()))
        places = np.repeat(np.searchsorted(ids, hops["id"].to_numpy()), hops["near"].map(len))
        place, other, score = _nearest(places, others, matrix, degree)
        return pd.DataFrame({"shard": hops["shard"].iloc[0], "id": ids[place], "other": ids[other], "score": score})

    links = index.groupBy("shard").applyInPandas(meet, LINKS).checkpoint()
    part = F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part")
    dealt = index.withColumn("part", _numbered(parts))
    # A vertex that many others are close to hands on only its nearest ones.
    nearest = Window.partitionBy("shard", "id").orderBy(F.desc("score"), "other")
    for _ in range(rounds):
        back = links.select("shard", F.col("other").alias("id"), F.col("id").alias("other"), "score")
        back = back.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= degree).drop("rank")
        both = links.union(back)
        near = both.groupBy("shard", "id").agg(F.collect_set("other").alias("near")).checkpoint()
        hops = both.select("shard", "id", F.col("other").alias("_via")).join(near.withColumnRenamed("id", "_via"), ["shard", "_via"]).select("shard", "id", "near")
        pairs = hops.union(near).withColumn("part", part)
        links = pairs.groupBy("shard", "part").cogroup(dealt.groupBy("shard", "part")).applyInPandas(compare, LINKS).checkpoint()
    return links


def greedy_search(matrix: np.ndarray, graph: np.ndarray, queries: np.ndarray, k: int, width: int, entries: int, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the k nearest vertices found for every query.

    graph lists each vertex's neighbours, -1 where it has fewer. Each step opens the neighbours of the nearest
    8 vertices not opened yet; the search ends when the nearest width vertices found are all open.
    """
    n, rows = len(matrix), np.arange(len(queries))[:, None]
    seen, width = np.zeros((len(queries), n), bool), min(width, n)
    start = np.random.default_rng(seed).permutation(n)[: max(entries, width)]
    seen[:, start] = True
    scores = queries @ matrix[start].T
    order = np.argsort(-scores, axis=1, kind="stable")[:, :width]
    places, scores = start[order], np.take_along_axis(scores, order, 1)
    opened = np.zeros(places.shape, bool)
    while not opened.all():
        next_up = np.argsort(np.where(opened, np.inf, -scores), axis=1, kind="stable")[:, :8]
        fresh = ~np.take_along_axis(opened, next_up, 1)
        np.put_along_axis(opened, next_up, True, 1)
        found = np.where(fresh[:, :, None], graph[np.take_along_axis(places, next_up, 1)], -1).reshape(len(queries), -1)
        found = np.sort(found, axis=1)
        new = (found >= 0) & ~seen[rows, found] & np.c_[np.ones(len(found), bool), found[:, 1:] != found[:, :-1]]
        seen[np.broadcast_to(rows, found.shape)[new], found[new]] = True
        at, _ = np.nonzero(new)
        gained = np.full(found.shape, -np.inf)
        gained[new] = np.einsum("ij,ij->i", matrix[found[new]], queries[at])
        all_scores = np.c_[scores, gained]
        best = np.argsort(-all_scores, axis=1, kind="stable")[:, :width]
        scores = np.take_along_axis(all_scores, best, 1)
        places = np.take_along_axis(np.c_[places, np.maximum(found, 0)], best, 1)
        opened = np.take_along_axis(np.c_[opened, ~new], best, 1)
    return places[:, :k], scores[:, :k]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, shard_rows: int = 10_000, width: int = 200, query_rows: int = 1_000) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest vectors found for every query (id, v), without its own id.

    Both tables come from usable_vectors. All vectors of a table have one length.
    """
    # k + 1 ids are enough: one may be the query's own.
    vertices = vectors.groupBy("v").agg(F.slice(F.array_sort(F.collect_set("id")), 1, k + 1).alias("ids")).select(F.col("ids")[0].alias("id"), "ids", "v").checkpoint()
    shards = max(1, -(-vertices.count() // shard_rows))
    index = vertices.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)))
    links = neighbour_graph(index.select("shard", "id", "v"))
    graph = links.groupBy("shard", "id").agg(F.collect_list("other").alias("near"))
    blocks = max(1, -(-queries.count() // query_rows))
    asked = queries.select("id", "v", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")).withColumn("shard", _numbered(shards))
    walked = index.select("shard", "id", "v").join(graph, ["shard", "id"], "left").withColumn("block", _numbered(blocks))

    def search(shard: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(shard) or not len(asked):
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        shard = shard.sort_values("id", ignore_index=True)
        ids, matrix = _matrix(shard)
        graph = np.full((len(ids), max([1, *(len(x) for x in shard["near"] if x is not None)])), -1)
        for i, near in enumerate(shard["near"]):
            if near is not None:
                graph[i, : len(near)] = np.searchsorted(ids, near)
        places, scores = greedy_search(matrix, graph, np.stack(asked["v"].to_numpy()), k + 1, width, 4 * width)
        return pd.DataFrame({"query_id": np.repeat(asked["id"].to_numpy(), places.shape[1]), "id": ids[places.ravel()], "score": scores.ravel()})

    found = asked.groupBy("shard", "block").cogroup(walked.groupBy("shard", "block"))
    found = found.applyInPandas(lambda a, s: search(s, a), "query_id long, id long, score double")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.join(vertices.select("id", "ids"), "id")
        .select("query_id", F.explode("ids").alias("vec_id"), "score")
        .where("vec_id != query_id")
        .distinct()
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
