"""SentencePiece encoding and decoding with the N best segmentations of every text.

A text is a path through the lattice of all pieces that match it, and its score is the sum of their log
probabilities. Forward Viterbi scores give the best way to every place. They are then the exact remaining
cost of an A* search that walks back from the end, so the search completes paths strictly best first.

No piece holds a space after another character, so a text's lattice is a chain of small ones, one for each
word. New words are solved in batches and kept while a task runs. Only the few with the closest runners-up
are searched for the text's N best. Characters without a piece are spelled in bytes, so decoding gives back the exact text.

Null and empty texts have no pieces.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Parts of a text that no piece may span: spaces with the characters after them, and line breaks.
CHUNK = re.compile(r" *[^ \n]+| +|\n")
KEPT_CHUNKS = 500_000
#: Characters of the texts that are cut into chunks at once.
AT_ONCE = 2_000_000
#: Longer chunks are solved one by one.
BATCHED = 24
BASE = np.uint64(0x9E3779B97F4A7C15)
CHANGES = pa.list_(pa.struct([("at", pa.int32()), ("dropped", pa.int32()), ("pieces", pa.list_(pa.int32()))]))
ALTERNATIVES = pa.list_(pa.struct([("score", pa.float64()), ("changes", CHANGES)]))
SEGMENTED = "doc_id long, pieces array<int>, score double, restored boolean, alternatives array<struct<score: double, changes: array<struct<at: int, dropped: int, pieces: array<int>>>>>"


def chunks_of(text: str | None) -> list[str]:
    """The chunks of a text with the space that the model puts before it."""
    if not text:
        return []
    if "  " in text or "\0" in text or text[0] == " ":
        return CHUNK.findall(" " + text)
    return [c for c in f" {text}".replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0") if c]


class PieceTable:
    """Looks up the pieces at one place of many chunks at once, by a hash of their code points."""

    def __init__(self, scores: dict[str, float]):
        self.longest = max(map(len, scores), default=1)
        self.scores = np.array([-np.inf, *scores.values()])
        self.powers = np.multiply.accumulate(np.r_[np.uint64(1), np.full(self.longest, BASE)])
        self.keys = self.spread(np.array([0, *(int(self.prefixes(np.array([list(map(ord, p))]))[0, -1]) for p in scores)], np.uint64))
        # Pieces that share the first 20 bits go to a second table, dealt by other bits.
        self.tables = []
        rest = np.arange(1, len(self.keys))
        for shift in (44, 24, 4):
            slots = self.slots(self.keys[rest], shift)
            first = np.unique(slots, return_index=True)[1]
            table = np.zeros(1 << 20, np.int32)
            table[slots[first]] = rest[first]
            self.tables.append((shift, table))
            rest = np.delete(rest, first)
            if not len(rest):
                break

    @staticmethod
    def spread(hashes: np.ndarray) -> np.ndarray:
        """Mix the bits: hashes of short pieces differ in few of them."""
        hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return hashes ^ (hashes >> np.uint64(29))

    @staticmethod
    def slots(hashes: np.ndarray, shift: int) -> np.ndarray:
        return (hashes >> np.uint64(shift)) & np.uint64((1 << 20) - 1)

    @staticmethod
    def prefixes(points: np.ndarray) -> np.ndarray:
        """Hashes of every row's beginnings, from the empty one on."""
        out = np.zeros((len(points), points.shape[1] + 1), np.uint64)
        for i in range(points.shape[1]):
            out[:, i + 1] = out[:, i] * BASE + points[:, i].astype(np.uint64)
        return out

    def find(self, prefixes: np.ndarray, start: int, end: int) -> np.ndarray:
        """The number of the piece from start to end in every row, 0 if there is none."""
        hashes = self.spread(prefixes[:, end] - prefixes[:, start] * self.powers[end - start])
        found = np.zeros(len(hashes), np.int32)
        for shift, table in self.tables:
            at = table[self.slots(hashes, shift)]
            found = np.where((self.keys[at] == hashes) & (at > 0), at, found)
        return found


class Solved:
    """Best paths of many chunks in flat arrays: their ids, scores, and gaps to the next best path."""

    def __init__(self) -> None:
        self.rows: dict[str, int] = {}
        self.starts, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.scores, self.gaps, self.ids = np.zeros(0), np.zeros(0), np.zeros(0, np.int32)

    def add(self, parts: list[tuple[list[str], np.ndarray, np.ndarray, np.ndarray, np.ndarray]]) -> None:
        """parts: chunks with their counts of ids, scores, gaps, and all ids."""
        chunks = list(chain.from_iterable(p[0] for p in parts))
        self.rows.update(zip(chunks, range(len(self.counts), len(self.counts) + len(chunks))))
        counts = np.concatenate([p[1] for p in parts])
        self.starts = np.r_[self.starts, len(self.ids) + np.cumsum(counts) - counts]
        self.counts = np.r_[self.counts, counts]
        self.scores, self.gaps, self.ids = (np.concatenate([own, *[p[k] for p in parts]]) for own, k in ((self.scores, 2), (self.gaps, 3), (self.ids, 4)))


class PieceModel:
    """The vocabulary of a SentencePiece model with byte fallback."""

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int]):
        """pieces: text (with spaces for the model's word marks) to id and log probability; byte_ids: of all 256."""
        self.ids = {piece: i for piece, (i, _) in pieces.items()}
        self.scores = {piece: score for piece, (_, score) in pieces.items()}
        self.longest = max(map(len, pieces), default=1)
        self.byte_ids = byte_ids
        self.spelled = min(self.scores.values(), default=0.0) - 10.0
        self.texts = {i: piece.encode() for piece, i in self.ids.items()} | {i: bytes([b]) for b, i in enumerate(byte_ids)}
        self.table = PieceTable(self.scores)
        self.numbers = np.array([0, *self.ids.values()], np.int32)
        self.kept = Solved()
        self.runners_up: dict[tuple[str, int], list[tuple[float, list[int]]]] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"kept": Solved(), "runners_up": {}}

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a .model file on the driver.

        Models of merged pairs score a piece by its rank, not by how likely it is. Ranks become log
        probabilities by Zipf's law. Pieces that span two chunks are left out.
        """
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        own = [i for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        scores = {i: model.get_score(i) for i in own}
        if all(s <= 0 and s == int(s) for s in scores.values()):
            total = sum(1 / (k + 1) for k in range(len(own)))
            order = sorted(own, key=lambda i: (-scores[i], i))
            scores = {i: -math.log((rank + 1) * total) for rank, i in enumerate(order)}
        texts = {i: model.id_to_piece(i).replace("▁", " ") for i in own}
        pieces = {text: (i, scores[i]) for i, text in texts.items() if CHUNK.fullmatch(text)}
        return cls(pieces, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])

    def _forward(self, chunk: str) -> tuple[list[float], list[int], list[float]]:
        """For every place: the best score up to it, where its last piece starts, and the next best way's score."""
        get, longest = self.scores.get, self.longest
        best, back, second = [0.0], [0], [-math.inf]
        for end in range(1, len(chunk) + 1):
            top, start_of, next_top = -math.inf, end - 1, -math.inf
            for start in range(max(0, end - longest), end):
                score = get(chunk[start:end])
                if score is None:
                    if start < end - 1:
                        continue
                    score = self.spelled
                score += best[start]
                if score > top:
                    top, start_of, next_top = score, start, top
                elif score > next_top:
                    next_top = score
            best.append(top)
            back.append(start_of)
            second.append(next_top)
        return best, back, second

    def _ids(self, chunk: str, cuts: list[int]) -> list[int]:
        out: list[int] = []
        for start, end in zip(cuts, cuts[1:]):
            piece = chunk[start:end]
            found = self.ids.get(piece)
            out += [found] if found is not None else [self.byte_ids[b] for b in piece.encode("utf-8", "replace")]
        return out

    def _solve_one(self, chunk: str) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        best, back, second = self._forward(chunk)
        cuts, gap = [len(chunk)], math.inf
        while cuts[-1]:
            gap = min(gap, best[cuts[-1]] - second[cuts[-1]])
            cuts.append(back[cuts[-1]])
        ids = np.array(self._ids(chunk, cuts[::-1]), np.int32)
        return [chunk], np.array([len(ids)]), np.array(best[-1:]), np.array([gap]), ids

    def _rows(self, chunks: list[str]) -> np.ndarray:
        """Each chunk's row among the solved ones; new chunks of equal length are solved together."""
        rows = np.fromiter(map(self.kept.rows.get, chunks, repeat(-1)), np.int64, len(chunks))
        missing = np.flatnonzero(rows < 0).tolist()
        if missing:
            new = {chunks[i] for i in missing}
            if len(self.kept.rows) + len(new) > KEPT_CHUNKS and self.kept.rows:
                self.kept = Solved()
                return self._rows(chunks)
            by_length: dict[int, list[str]] = {}
            for chunk in new:
                by_length.setdefault(len(chunk), []).append(chunk)
            parts = []
            for length, group in by_length.items():
                if length > BATCHED:
                    parts += map(self._solve_one, group)
                else:
                    for at in range(0, len(group), 4096):
                        parts += self._solve_equal(group[at : at + 4096], length)
            self.kept.add(parts)
            get = self.kept.rows.get
            rows[missing] = [get(chunks[i]) for i in missing]
        return rows

    def _solve_equal(self, chunks: list[str], length: int) -> list[tuple[list[str], np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Solve chunks of one length place by place; those with characters to spell are solved one by one."""
        points = np.frombuffer("".join(chunks).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, length)
        prefixes, rows = self.table.prefixes(points), np.arange(len(chunks))
        best, gaps = np.zeros((len(chunks), length + 1)), np.full((len(chunks), length + 1), np.inf)
        back, piece = np.zeros((len(chunks), length + 1), int), np.zeros((len(chunks), length + 1), np.int32)
        for end in range(1, length + 1):
            starts = range(max(0, end - self.longest), end)
            found = np.stack([self.table.find(prefixes, start, end) for start in starts], axis=1)
            ways = self.table.scores[found]
            ways[:, -1] = np.where(found[:, -1] == 0, self.spelled, ways[:, -1])
            ways += best[:, starts.start : end]
            top = ways.argmax(1)
            best[:, end], back[:, end], piece[:, end] = ways[rows, top], top + starts.start, found[rows, top]
            ways[rows, top] = -np.inf
            gaps[:, end] = best[:, end] - ways.max(1)
        place, path, gap, spelled = np.full(len(chunks), length), [], np.full(len(chunks), np.inf), np.zeros(len(chunks), bool)
        while place.any():
            path.append(np.where(place > 0, piece[rows, place], -1))
            spelled |= path[-1] == 0
            gap = np.minimum(gap, gaps[rows, place])
            place = back[rows, place]
        numbers = np.stack(path[::-1], axis=1)[~spelled]
        counts = (numbers >= 0).sum(1)
        whole = [c for c, own in zip(chunks, spelled.tolist()) if not own] if spelled.any() else chunks
        solved = (whole, counts, best[~spelled, -1], gap[~spelled], self.numbers[numbers[numbers >= 0]])
        return [solved, *[self._solve_one(chunks[i]) for i in np.flatnonzero(spelled).tolist()]]

    def n_best(self, chunk: str, n: int) -> list[tuple[float, list[int]]]:
        """The n best paths through one chunk, best first, by A* from its end."""
        found = self.runners_up.get((chunk, n))
        if found is None:
            if len(self.runners_up) >= KEPT_CHUNKS // 10:
                self.runners_up.clear()
            found = self.runners_up[chunk, n] = self._search(chunk, n)
        return found

    def _search(self, chunk: str, n: int) -> list[tuple[float, list[int]]]:
        best = self._forward(chunk)[0]
        # A path is its first cut and the rest of the path; no place lies on more than n of the n best ways to the end.
        agenda: list[tuple[float, int, int, tuple]] = [(-best[-1], len(chunk), 0, (len(chunk), None, 0.0))]
        visits, pushed = [0] * (len(chunk) + 1), 0
        found: list[tuple[float, list[int]]] = []
        while agenda and len(found) < n:
            cost, end, _, path = heapq.heappop(agenda)
            if visits[end] == n:
                continue
            visits[end] += 1
            if not end:
                cuts = []
                while path:
                    cuts.append(path[0])
                    path = path[1]
                found.append((-cost, self._ids(chunk, cuts)))
                continue
            for start in range(max(0, end - self.longest), end):
                score = self.scores.get(chunk[start:end], self.spelled if start == end - 1 else None)
                if score is not None:
                    pushed += 1
                    done = score + path[2]
                    heapq.heappush(agenda, (-(best[start] + done), start, pushed, (start, path, done)))
        return found

    def segment_all(self, texts: list[str | None], n: int = 1) -> list[tuple[np.ndarray, float, list[dict]]]:
        """For every text: ids and score of the best segmentation, and the next n - 1 as changes to it."""
        out, at = [], 0
        while at < len(texts):
            chunks, taken = [], 0
            while at < len(texts) and taken < AT_ONCE:
                chunks.append(chunks_of(texts[at]))
                taken += len(texts[at] or "")
                at += 1
            flat = list(chain.from_iterable(chunks))
            rows = self._rows(flat)
            counts, scores, gaps = self.kept.counts[rows], self.kept.scores[rows], self.kept.gaps[rows]
            ends = np.r_[0, np.cumsum(counts)]
            ids = self.kept.ids[np.repeat(self.kept.starts[rows] - ends[:-1], counts) + np.arange(ends[-1])]
            end = 0
            for own in chunks:
                start, end = end, end + len(own)
                score = float(scores[start:end].sum())
                out.append((ids[ends[start] : ends[end]], score, self._alternatives(own, score, gaps[start:end], ends[start : end + 1] - ends[start], n)))
        return out

    def _alternatives(self, chunks: list[str], score: float, gaps: np.ndarray, ends: np.ndarray, n: int) -> list[dict]:
        if n < 2 or not chunks:
            return []
        # A chunk outside the n - 1 smallest gaps can't differ in any of the n best: as many single changes cost less.
        close = range(len(gaps)) if len(gaps) < n else np.argpartition(gaps, n - 2)[: n - 1].tolist()
        ways: list[tuple[float, list[tuple[int, list[int]]]]] = [(0.0, [])]
        for k in sorted(close):
            options = self.n_best(chunks[k], n)
            grown = [(lost + options[0][0] - s, [*changes, (k, path)] if i else changes) for lost, changes in ways for i, (s, path) in enumerate(options)]
            ways = heapq.nsmallest(n, grown, key=lambda way: way[0])
        return [
            {"score": score - lost, "changes": [{"at": int(ends[k]), "dropped": int(ends[k + 1] - ends[k]), "pieces": path} for k, path in changes]}
            for lost, changes in ways[1:]
        ]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.texts.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def segment_documents(documents: DataFrame, model: PieceModel, n_best: int = 5) -> DataFrame:
    """(doc_id, pieces, score, restored, alternatives) for every row.

    restored tells whether decoding the pieces gives the text back. Each alternative lists its changes to
    pieces: at a place (from 0), so many pieces are dropped and others put in.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            texts = batch.column("text").to_pylist()
            found = own.segment_all(texts, n_best)
            ends = np.cumsum([0, *[len(ids) for ids, _, _ in found]]).astype(np.int32)
            flat = np.concatenate([np.zeros(0, np.int32), *[ids for ids, _, _ in found]])
            columns = [
                batch.column("doc_id"),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                pa.array([score for _, score, _ in found], pa.float64()),
                pa.array([own.decode(ids) == (t or "") for t, (ids, _, _) in zip(texts, found)], pa.bool_()),
                pa.array([more for _, _, more in found], ALTERNATIVES),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "pieces", "score", "restored", "alternatives"])

    return documents.selectExpr("CAST(doc_id AS long) AS doc_id", "CAST(text AS string) AS text").mapInArrow(segment, SEGMENTED)
