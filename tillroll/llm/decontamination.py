"""Find benchmark passages in documents, also paraphrased ones, by latent semantic retrieval.

Documents are cut into blocks of 32 words, and two neighbouring blocks make a passage. Words that occur in no
benchmark item can't make a passage similar to one, so the vocabulary is that of the benchmark. Three steps
follow, each over all documents:

1. A randomised singular value decomposition of the block-by-word TF-IDF matrix gives every word a place in a
   latent space. Its two passes over the corpus only add up one vector for each word.
2. Passages whose cosine to a benchmark passage reaches min_cosine are candidates; short items are also compared
   with single blocks. So are passages that share SEED neighbouring words with an item, whatever their cosine:
   an item of frequent words has a weak direction, and no word-for-word copy may be missed.
3. A candidate counts if the longest common subsequence of words covers min_share of the benchmark passage,
   or paraphrase_share of it together with the whole answer: the last words of the passage.

Benchmark items are searched in groups of a bounded size, so the vocabulary sent to the tasks is bounded too.
Null and empty documents or items match nothing. Items of more than 64 words are searched by equal parts, and a part
that is found leads to the text around it, in which the share of the whole item is taken.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^`{|}~\0"
SPACES = bytes.maketrans(MARKS, b" " * len(MARKS))
BLOCK = 32
PASSAGE = 2 * BLOCK
COMMON = 500
SEED = 5
#: 64-bit numbers in the signature of a set of words, which has a bit for each word.
SIGNATURE = 8
FOUND = "doc_id long, item_id long, cosine double, share double, answer boolean"


def words_of(text: str | None) -> list[bytes]:
    """The lower-cased words, parted by spaces and ASCII marks."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(SPACES).split()


def _blocks(codes: pd.Series, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Word codes of many documents as rows of one block each, and the document (place in codes) of each row."""
    parts = [np.frombuffer(c, kind) for c in codes]
    rows = np.array([-(-len(p) // BLOCK) for p in parts], int)
    out = np.zeros((rows.sum(), BLOCK), kind)
    flat, start = out.reshape(-1), 0
    for part, n in zip(parts, rows):
        flat[start : start + len(part)] = part
        start += n * BLOCK
    return out, np.repeat(np.arange(len(parts)), rows)


def _used(blocks: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of the blocks that are marked as used, and the row of each."""
    keep = used[blocks]
    return np.repeat(np.arange(len(blocks)), keep.sum(1)), blocks[keep]


def _added(values: np.ndarray, at: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every group, which must stand together, the sum of the rows of values at its places. The first rows of all groups
    are added at once, then the second, and so on."""
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]]) if len(group) else np.zeros(0, int)
    sizes = np.diff(np.r_[starts, len(group)])
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    total = values[at[starts]]
    for k in range(1, sizes.max(initial=0)):
        larger = np.searchsorted(-sizes, -k)
        total[:larger] += values[at[starts[:larger] + k]]
    return group[starts], total


def _project(blocks: np.ndarray, places: np.ndarray, used: np.ndarray) -> np.ndarray:
    """For every block, the sum of the places of its used words."""
    out = np.zeros((len(blocks), places.shape[1]), np.float32)
    for at in range(0, len(blocks), 1024):
        rows, words = _used(blocks[at : at + 1024], used)
        held, sums = _added(places, words, rows)
        out[at + held] = sums
    return out


def _values_by_word(blocks: np.ndarray, places: np.ndarray, used: np.ndarray) -> np.ndarray:
    """For every used word, the sum over its occurrences of the projections of their blocks."""
    total = np.zeros((len(used), places.shape[1]))
    for at in range(0, len(blocks), 8192):
        part = blocks[at : at + 8192]
        rows, words = _used(part, used)
        order = np.argsort(words, kind="stable")
        held, sums = _added(_project(part, places, used), rows[order], words[order])
        total[held] += sums
    return total


def _sum_by_word(encoded: DataFrame, kind: np.dtype, size: int, width: int, values: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of what values gives for all blocks: a row for each of so many words. Tasks add up first, then words."""

    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, width))
        for frame in frames:
            total += values(_blocks(frame["codes"], kind)[0])
        held = np.flatnonzero(total.any(1))
        yield pd.DataFrame({"word": held, "sums": [row.tobytes() for row in total[held]]})

    def whole(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for frame in frames:
            for word, sums in zip(frame["word"], frame["sums"]):
                total[word] = total.get(word, 0) + np.frombuffer(sums)
        yield pd.DataFrame({"word": list(total), "sums": [row.tobytes() for row in total.values()]})

    schema = "word long, sums binary"
    out = np.zeros((size, width))
    for row in encoded.mapInPandas(partial, schema).repartition(8, "word").mapInPandas(whole, schema).collect():
        out[row["word"]] = np.frombuffer(row["sums"])
    return out


def latent_places(encoded: DataFrame, kind: np.dtype, size: int, rank: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Each word's place in the latent space, weighted by its inverse frequency, and which words have one.

    Words that make up over 1 in COMMON of the vocabulary's occurrences weigh nothing.
    """
    counts = _sum_by_word(encoded, kind, size, 1, lambda blocks: np.bincount(blocks.reshape(-1), minlength=size)[:, None])[:, 0]
    counts[0] = 0
    weight = np.log(np.maximum(counts.sum(), 1) / np.maximum(counts, 1) / COMMON)
    used = (counts > 0) & (weight > 0)
    if not used.any():
        used = counts > 0
        weight = np.ones(size)
    weight = np.where(used, weight, 0.0)[:, None]
    image = last = np.random.default_rng(seed).standard_normal((size, min(rank, size))) * used[:, None]
    for _ in range(2):
        last = np.linalg.qr(image)[0]
        weighted = (weight * last).astype(np.float32)
        image = weight * _sum_by_word(encoded, kind, size, last.shape[1], lambda blocks, w=weighted: _values_by_word(blocks, w, used))
    _, turn = np.linalg.eigh(last.T @ image)
    return (weight * (last @ turn)).astype(np.float32), used


def common_words(item: list[int], passage: np.ndarray) -> int:
    """Length of the longest common subsequence, by one bit per word of the item."""
    masks: dict[int, int] = {}
    for i, word in enumerate(item):
        masks[word] = masks.get(word, 0) | 1 << i
    full, row = (1 << len(item)) - 1, (1 << len(item)) - 1
    for word in passage.tolist():
        if word in masks:
            hit = row & masks[word]
            row = ((row + hit) | (row - hit)) & full
    return len(item) - row.bit_count()


def _sequences(codes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of so many neighbouring words, by their start."""
    out = np.zeros(max(0, len(codes) - length + 1), np.uint64)
    for k in range(length):
        out = (out + codes[k : k + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
    return out


class _Seeds:
    """Finds where texts share runs of neighbouring words with the parts of items."""

    def __init__(self, parts: list[list[int]]):
        self.tables = {}
        for length in sorted({min(SEED, len(part)) for part in parts}):
            found = [(i, _sequences(np.array(part, np.uint64), length)) for i, part in enumerate(parts) if min(SEED, len(part)) == length]
            hashes = np.concatenate([h for _, h in found])
            owner = np.repeat([i for i, _ in found], [len(h) for _, h in found])
            place = np.concatenate([np.arange(len(h)) for _, h in found])
            order = np.argsort(hashes)
            known = np.zeros(1 << 20, bool)
            known[hashes >> np.uint64(44)] = True
            self.tables[length] = known, hashes[order], owner[order], place[order]

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of every shared run: its place, the part, and where the part would start."""
        out = [np.zeros((3, 0), int)]
        for length, (known, hashes, owner, place) in self.tables.items():
            own = _sequences(codes, length)
            at = np.flatnonzero(known[own >> np.uint64(44)])
            first, last = (np.searchsorted(hashes, own[at], side) for side in ("left", "right"))
            times = last - first
            hit = np.repeat(first, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            at = np.repeat(at, times)
            out.append(np.array([at, owner[hit], at - place[hit]]))
        return tuple(np.concatenate(out, axis=1))


def _search(documents: DataFrame, items: list[tuple[int, list[bytes]]], rank: int, min_cosine: float, min_share: float, paraphrase_share: float, answer_words: int) -> DataFrame:
    code = {w: i + 1 for i, w in enumerate(sorted({w for _, words in items for w in words}))}
    kind = np.min_scalar_type(len(code))

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        get = code.get
        for frame in frames:
            codes = [np.fromiter(map(get, words_of(t), repeat(0)), kind).tobytes() for t in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "codes": codes})

    encoded = documents.where("doc_id IS NOT NULL").select("doc_id", "text").mapInPandas(encode, "doc_id long, codes binary").checkpoint()
    places, used = latent_places(encoded, kind, len(code) + 1, rank)
    wanted = [[code[w] for w in words] for _, words in items]
    cuts = [(k, part) for k, words in enumerate(wanted) for part in np.array_split(np.arange(len(words)), -(-len(words) // PASSAGE))]
    parts = [[wanted[k][i] for i in part] for k, part in cuts]
    seeds = _Seeds(parts)
    aims = np.array([places[words].sum(0) for words in parts])
    aims /= np.maximum(np.linalg.norm(aims, axis=1, keepdims=True), 1e-9)
    # Parts as one padded table, so that a passage's missing words are counted for many parts at once.
    lengths = np.array([len(w) for w in parts])
    table = np.array([w + [0] * (PASSAGE - len(w)) for w in parts])
    short = np.flatnonzero(lengths <= BLOCK)
    bits = np.zeros((len(code) + 1, SIGNATURE), np.uint64)
    words = np.arange(1, len(bits))
    bits[words, words // 64 % SIGNATURE] = np.uint64(1) << (words % 64).astype(np.uint64)
    signs = np.bitwise_or.reduce(bits[table], axis=1)
    spare = (1 - paraphrase_share) * lengths + 1e-9

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            blocks, owner = _blocks(frame["codes"], kind)
            latent = _project(blocks, places, used)
            follows = np.r_[owner[1:] == owner[:-1], False] if len(owner) else np.zeros(0, bool)
            passages = latent.copy()
            passages[follows] += latent[1:][follows[:-1]]
            for vectors in (latent, passages):
                vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
            begin, end = (np.searchsorted(owner, np.arange(len(frame)), side) for side in ("left", "right"))
            place, seeded, start = seeds.find(blocks.reshape(-1))
            # A part whose start is cut off is looked for from the start of the document.
            document = owner[place // BLOCK]
            shared = np.unique(np.clip(start // BLOCK, begin[document], end[document] - 1) * len(parts) + seeded)
            present = np.zeros(len(code) + 1, bool)
            best: dict[tuple[int, int], tuple[float, float, bool]] = {}
            for at in range(0, len(passages), 4096):
                cosines = passages[at : at + 4096] @ aims.T
                cosines[:, short] = np.maximum(cosines[:, short], latent[at : at + 4096] @ aims[short].T)
                near = cosines >= min_cosine
                near.reshape(-1)[shared[slice(*np.searchsorted(shared, [at * len(parts), (at + len(near)) * len(parts)]))] - at * len(parts)] = True
                rows, near_parts = np.nonzero(near)
                # Signatures of the four blocks around each start tell most of the parts that miss too many words.
                reach = np.zeros((len(near) + 3, SIGNATURE), np.uint64)
                low, high = max(0, at - 1), min(len(blocks), at + len(near) + 2)
                reach[low - at + 1 : high - at + 1] = np.bitwise_or.reduce(bits[blocks[low:high]], axis=1)
                reach = reach[:-3] | reach[1:-2] | reach[2:-1] | reach[3:]
                fits = np.bitwise_count(signs[near_parts] & ~reach[rows]).sum(1) <= spare[near_parts]
                rows, near_parts = rows[fits], near_parts[fits]
                starts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]]) if len(rows) else rows
                for start, stop in zip(starts, [*starts[1:], len(rows)]):
                    b, found = at + rows[start], near_parts[start:stop]
                    first, last = begin[owner[b]], end[owner[b]]
                    around = blocks[max(first, b - 1) : min(last, b + 3)].reshape(-1)
                    present[around] = True
                    present[0] = False
                    found = found[present[table[found]].sum(1) >= paraphrase_share * lengths[found]]
                    present[around] = False
                    for part in found:
                        k, inside = cuts[part]
                        words, text = wanted[k], around
                        key = (int(owner[b]), items[k][0])
                        if len(words) > PASSAGE:
                            if best.get(key, (0.0,))[0] == 1:
                                continue
                            before, after = -(-int(inside[0]) // BLOCK), -(-(len(words) - int(inside[0])) // BLOCK)
                            text = blocks[max(first, b - before - 1) : min(last, b + after + 2)].reshape(-1)
                        share = common_words(words, text) / len(words)
                        answer = share >= paraphrase_share and common_words(words[-answer_words:], text) == min(answer_words, len(words))
                        if share >= min_share or answer:
                            best[key] = max(best.get(key, (0.0, 0.0, False)), (share, float(cosines[b - at, part]), answer))
            rows = [(frame["doc_id"].iloc[d], item, cosine, share, answer) for (d, item), (share, cosine, answer) in best.items()]
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "cosine", "share", "answer"])

    return encoded.mapInPandas(search, FOUND)


def benchmark_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rank: int = 64,
    min_cosine: float = 0.2,
    min_share: float = 0.8,
    paraphrase_share: float = 0.65,
    answer_words: int = 5,
    items_at_once: int = 2_000,
) -> DataFrame:
    """(doc_id, item_id, cosine, share, answer) for every benchmark item found in a document.

    share is the part of the item's words found in order; answer tells whether the last answer_words are
    among them. Rows that share a doc_id are searched one by one.
    """
    wanted = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text")
    groups = -(-wanted.count() // items_at_once)
    found = []
    for group in range(groups):
        rows = wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).collect()
        items = [(r["item_id"], words) for r in rows if (words := words_of(r["text"]))]
        if items:
            found.append(_search(documents, items, rank, min_cosine, min_share, paraphrase_share, answer_words))
    if not found:
        return documents.sparkSession.createDataFrame([], FOUND)
    best = F.max(F.struct("share", "cosine", "answer")).alias("best")
    return reduce(DataFrame.union, found).groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.cosine", "best.share", "best.answer")
