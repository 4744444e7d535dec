"""Align the tokens of two tokenizers over the same texts, and count which of them cover each other.

Both tokenizers cut one string of bytes, so a token of one side overlaps those of the other that hold some of its
bytes. ``merge_asof``, keyed by document, finds for every token the token of the other side that covers its first
byte. Of two tokens that overlap, the later one starts inside the other, so both directions together give every
overlap. Where tokens of both sides start together, a group of tokens that spell the same bytes begins.

How often two ids are linked in the whole corpus is counted in two steps. A task numbers the pairs of ids that occur in
a block of documents and keeps each document's links as numbers; Spark then adds up the blocks' pairs and hands every
block the totals of its own. No task holds the pairs of the corpus, and a pair that is everywhere counts once a block.

Texts that are null or empty, or that either tokenizer does not give back byte for byte, have no tokens. Rows that
share a doc_id are aligned one by one.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillroll.llm.packing import pack, unpack
from tillroll.llm.words import slices
from tillroll.session import checkpoint_dir

#: How the byte-level tokenizer parts a text before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that are aligned at once, and links that make a block.
AT_ONCE, BLOCK_LINKS = 500_000, 1_500_000
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, block long, place int, held int, links binary, pairs array<long>, times array<long>"


class ByteLevelTokenizer:
    """Byte-level BPE from the JSON file of a tokenizer; a space goes before every text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self.source = file.read()
        told = json.loads(self.source)
        special = {token["content"] for token in told["added_tokens"]}
        # Printable bytes stand for themselves, all others for the characters from 256 on.
        own = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*own}))}
        self.ranks = {bytes(map(letters.__getitem__, t)): i for t, i in told["model"]["vocab"].items() if t not in special}
        self.pieces = [b""] * (max(self.ranks.values()) + 1)
        for piece, i in self.ranks.items():
            self.pieces[i] = piece
        self.tool = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"tool": None}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        from tiktoken import Encoding

        self.tool = self.tool or Encoding("bytes", pat_str=WORDS, mergeable_ranks=self.ranks, special_tokens={})
        found = []
        for text in texts:
            try:
                ids = self.tool.encode_to_numpy(" " + text, disallowed_special=())
            except ValueError:  # very long runs of white space
                ids = self._encode_slowly(" " + text)
            found.append(np.asarray(ids, np.int64))
        return found

    def _encode_slowly(self, text: str) -> list[int]:
        from tokenizers import Tokenizer

        tool = Tokenizer.from_str(self.source)
        tool.encode_special_tokens = True
        return tool.encode(text, add_special_tokens=False).ids


class PieceTokenizer:
    """A SentencePiece model, which puts a space before every text itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.source = model.serialized_model_proto()
        ids = range(model.get_piece_size())
        self.pieces = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids, map(model.id_to_piece, ids))]
        self.tool = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"tool": None}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        from sentencepiece import SentencePieceProcessor

        self.tool = self.tool or SentencePieceProcessor(model_proto=self.source)
        return [np.array(ids, np.int64) for ids in self.tool.encode(texts, num_threads=1)]


def load_tokenizers(folder: str | None = None) -> tuple[ByteLevelTokenizer, PieceTokenizer]:
    """byte_bpe_50k.json and piece_bpe_32k.model of a folder, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return ByteLevelTokenizer(os.path.join(folder, "byte_bpe_50k.json")), PieceTokenizer(os.path.join(folder, "piece_bpe_32k.model"))


def _joined(table: pa.Array, at: np.ndarray) -> tuple[np.ndarray, memoryview]:
    """The strings of a table at these places: where each starts and ends in the joined bytes, and those bytes."""
    taken = table.take(pa.array(at))
    _, offsets, data = taken.buffers()
    return np.frombuffer(offsets, np.int32)[: len(at) + 1].astype(np.int64), memoryview(data or b"").cast("B")


def _tokens(ids: list[np.ndarray], table: pa.Array, wanted: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, id and length of every token, and which documents the joined tokens give back."""
    counts = np.array([len(x) for x in ids])
    flat = np.concatenate(ids)
    offsets, data = _joined(table, flat)
    ends = offsets[np.r_[0, np.cumsum(counts)]].tolist()
    same = np.array([data[a:b] == text for a, b, text in zip(ends, ends[1:], wanted)])
    return np.repeat(np.arange(len(ids)), counts), flat, np.diff(offsets), same


def _covering(starts: pd.DataFrame, others: pd.DataFrame) -> np.ndarray:
    """For every start the row of the other side's token that covers it."""
    return pd.merge_asof(starts, others.assign(row=np.arange(len(others))), on="start", by="doc")["row"].to_numpy()


def _spelled(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, doc_of_group: np.ndarray, ids: pa.Array) -> pa.Array:
    """Per document its groups as ``a1,a2|b1;a3|b2``, from the ids in order and the number of the group of each."""
    n = len(doc_of_group)
    size_a, size_b = np.bincount(group_a, minlength=n), np.bincount(group_b, minlength=n)
    codes = np.zeros(len(a) + len(b), np.int64)
    at_a = np.arange(len(a)) + (np.cumsum(size_b) - size_b)[group_a]
    at_b = np.arange(len(b)) + np.cumsum(size_a)[group_b]
    codes[at_a], codes[at_b] = 4 * a, 4 * b
    # After an id comes a comma, a bar at the end of one side, a semicolon at the end of a group, or nothing.
    ends = np.cumsum(size_a + size_b)
    codes[ends - size_b - 1] += 1
    codes[ends - 1] += 2 + np.r_[doc_of_group[1:] != doc_of_group[:-1], True]
    offsets, data = _joined(ids, codes)
    bounds = offsets[np.r_[0, ends[np.flatnonzero(np.r_[doc_of_group[1:] != doc_of_group[:-1], True])]]]
    return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data))


def _aligned(texts: list[str], a: ByteLevelTokenizer, b: PieceTokenizer, tables: list[pa.Array]) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """Counts and groups of some texts, and of every link the text and the pair of ids, as one number."""
    out = pd.DataFrame({name: np.zeros(len(texts), np.int64) for name in ("n_a", "n_b", "n_groups", "n_links")}).assign(groups="")
    whole = [(" " + text).encode("utf-8", "surrogatepass") for text in texts]
    sides = [_tokens(tool.encode(texts), table, whole) for tool, table in zip((a, b), tables)]
    good = sides[0][3] & sides[1][3]
    if not good.any():
        return out, np.zeros(0, np.int64), np.zeros(0, np.int64)
    (doc_a, id_a, length_a), (doc_b, id_b, length_b) = ([x[good[side[0]]] for x in side[:3]] for side in sides)
    # Both sides spell the same bytes, so places in the joined texts agree.
    starts_a, starts_b = (pd.DataFrame({"doc": doc, "start": np.cumsum(n) - n}) for doc, n in ((doc_a, length_a), (doc_b, length_b)))
    over_a, over_b = _covering(starts_a, starts_b), _covering(starts_b, starts_a)
    new_a = starts_a["start"].to_numpy() == starts_b["start"].to_numpy()[over_a]
    new_b = starts_b["start"].to_numpy() == starts_a["start"].to_numpy()[over_b]
    # Tokens that start together were found in both directions.
    doc = np.r_[doc_a, doc_b[~new_b]]
    pair = np.r_[id_a << 32 | id_b[over_a], (id_a[over_b] << 32 | id_b)[~new_b]]
    for name, docs in (("n_a", doc_a), ("n_b", doc_b), ("n_groups", doc_a[new_a]), ("n_links", doc)):
        out[name] = np.bincount(docs, minlength=len(texts))
    out.loc[good, "groups"] = _spelled(id_a, id_b, np.cumsum(new_a) - 1, np.cumsum(new_b) - 1, doc_a[new_a], tables[2]).to_pylist()
    return out, doc, pair


def _block(parts: list[tuple[pd.DataFrame, np.ndarray, np.ndarray]], number: int) -> pd.DataFrame:
    """The rows of some documents. The first also holds the block's pairs of ids and, packed, every document's links."""
    out = pd.concat([rows for rows, _, _ in parts], ignore_index=True)
    before = np.cumsum([0, *[len(rows) for rows, _, _ in parts]])
    code, pairs = pd.factorize(np.concatenate([pair for _, _, pair in parts]))
    owner = np.concatenate([doc + n for (_, doc, _), n in zip(parts, before)])
    held, times = np.unique(owner * max(1, len(pairs)) + code, return_counts=True)
    owner, code = np.divmod(held, max(1, len(pairs)))
    totals = np.bincount(code, times, len(pairs)).astype(np.int64)
    empty = [None] * (len(out) - 1)
    return out.assign(
        block=number,
        place=np.arange(len(out)),
        held=np.bincount(owner, minlength=len(out)),
        links=[pack(code, times), *empty],
        pairs=[pairs, *empty],
        times=[totals, *empty],
    )


def align(documents: DataFrame, a: ByteLevelTokenizer, b: PieceTokenizer) -> DataFrame:
    """Every document with its numbers of tokens, groups and links, and its groups as ``a1,a2|b1;a3|b2,b3``.

    The further columns hold the links for ``count_links``.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        most = 4 * max(len(a.pieces), len(b.pieces))
        tables = [pa.array(a.pieces, pa.binary()), pa.array(b.pieces, pa.binary()), pa.array([f"{i // 4}{',|;'[i % 4 : i % 4 + 1]}" for i in range(most)])]
        first, blocks, parts, links = TaskContext.get().partitionId() << 32, count(), [], 0
        for frame in frames:
            for rows in slices(frame, AT_ONCE):
                found = _aligned([text or "" for text in rows["text"]], a, b, tables)
                found[0].insert(0, "doc_id", rows["doc_id"].astype("Int64").array)
                parts.append(found)
                links += len(found[1])
                if links >= BLOCK_LINKS:
                    block = _block(parts, first + next(blocks))
                    # Nothing else of the block stays in memory while it is sent.
                    parts, links, found = [], 0, None
                    yield block
        if parts:
            yield _block(parts, first + next(blocks))

    # Ids as text, since pandas would round whole numbers that stand beside a null.
    return documents.select(F.col("doc_id").cast("string"), F.col("text").cast("string")).mapInPandas(run, ALIGNED)


def count_links(aligned: DataFrame) -> DataFrame:
    """What ``align`` returns, less its packed links, with two sums over each document's links.

    A link's count is how many links of the corpus hold its two ids. ``n_best`` counts the links whose count is the highest
    of their second id, ``count_sum`` adds up the counts.
    """
    checkpoint_dir(aligned.sparkSession)
    aligned = aligned.checkpoint()
    pairs = aligned.where("pairs IS NOT NULL").selectExpr("block", "posexplode(arrays_zip(pairs, times)) AS (at, held)").selectExpr("block AS of_block", "at", "held.*")
    totals = pairs.groupBy("pairs").agg(F.sum("times").alias("count"))
    highest = F.max("count").over(Window.partitionBy(F.col("pairs").bitwiseAND(F.lit(0xFFFFFFFF))))
    counted = pairs.select("of_block", "at", "pairs").join(totals.withColumn("best", F.col("count") == highest), "pairs").drop("pairs")
    packed = aligned.drop("pairs", "times").withColumn("doc_id", F.col("doc_id").cast("string"))
    kept = packed.drop("block", "place", "held", "links").schema

    def add(rows: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        rows, counts = rows.sort_values("place"), counts.sort_values("at")
        code, times = unpack(rows["links"].iloc[0], 2)
        owner = np.repeat(np.arange(len(rows)), rows["held"])
        sums = {"n_best": np.zeros(len(rows), np.int64), "count_sum": np.zeros(len(rows), np.int64)}
        for name, values in (("n_best", counts["best"]), ("count_sum", counts["count"])):
            np.add.at(sums[name], owner, values.to_numpy(np.int64)[code] * times)
        return rows[kept.names].assign(**sums)

    schema = StructType([*kept, StructField("n_best", LongType()), StructField("count_sum", LongType())])
    found = packed.groupBy("block").cogroup(counted.groupBy("of_block")).applyInPandas(add, schema)
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))
