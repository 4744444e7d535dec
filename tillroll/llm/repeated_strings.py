"""Remove every string of 50 bytes or more that an earlier document already holds.

Every window of 50 bytes is marked by the smallest hash among its 16-byte strings, so equal windows have equal
marks wherever they stand. Neighbouring windows with one mark, at most 255, form a segment; 18 are usual. Three
steps find the repeated windows exactly, up to 64-bit hashes:

1. Segments are dealt by their mark. Those equal to a segment of an earlier document are removed whole. Each batch
   of documents first does so by itself and deals out only its earliest copies, so a passage that very many
   documents share does not gather in one task.
2. A first segment that shares its mark with other segments may overlap them in part. Only for those are the
   bytes fetched, and their windows are compared one by one.
3. Every document gets its removed ranges back.

The numbers of segments travel as packed arrays, one row for each pair of groups, not one for each segment. Of a mark
only 32 bits travel, those that its group does not tell. Two marks that look alike cost a comparison of bytes, but
equal segments are told by all 64 bits of their content hash.

A document is earlier if its doc_id is smaller. Null texts count as empty. doc_id is a key: rows without one
are left out, repeated rows count once, and two different texts under one doc_id are an error.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LENGTH = 50
MARK = 16
BASE = np.uint64(0x9E3779B97F4A7C15)
#: Columns of packed numbers: the group they go to, and for each segment its document, start, windows, mark and content hash.
KINDS = {"doc": np.int64, "start": np.int32, "windows": np.uint8, "mark": np.uint32, "content": np.uint64}
PACKED = "target long, partial boolean, doc binary, start binary, windows binary, mark binary, content binary"
FETCHED = "target long, doc binary, start binary, windows binary, bytes binary"
KEPT = "doc_id long, n_bytes long, kept binary, removed array<struct<start: long, end: long>>"


def _spread(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def _joined(left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the strings made of those in left and, length bytes long, right."""
    return left * np.uint64(pow(int(BASE), length, 1 << 64)) + right


def _hashes(text: np.ndarray) -> dict[int, np.ndarray]:
    """Hashes of all strings of 1, 2, 4, ... 32 bytes, by their start."""
    found = {1: text.astype(np.uint64) + np.uint64(1)}
    for k in (1, 2, 4, 8, 16):
        found[2 * k] = _joined(found[k][:-k], found[k][k:], k)
    return found


def _windows(text: np.ndarray) -> np.ndarray:
    """Hashes of all windows of LENGTH = 32 + 16 + 2 bytes."""
    h = _hashes(text)
    n = len(text) - LENGTH + 1
    return _spread(_joined(_joined(h[32][:n], h[16][32 : 32 + n], 16), h[2][48 : 48 + n], 2))


def _split(starts: np.ndarray, windows: np.ndarray, most: int = 255) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut runs of windows to at most so many; also tells which run each piece comes from."""
    pieces = -(-windows // most)
    run = np.repeat(np.arange(len(starts)), pieces)
    skipped = most * (np.arange(len(run)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    return starts[run] + skipped, np.minimum(windows[run] - skipped, most), run


def _segments(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of windows, mark and content hash of every segment."""
    hashes = _spread(_hashes(np.frombuffer(text, np.uint8))[MARK])
    marks, width, step = hashes, LENGTH - MARK + 1, 1
    while 2 * step <= width:
        marks, step = np.minimum(marks[:-step], marks[step:]), 2 * step
    marks = np.minimum(marks[: len(marks) - (width - step)], marks[width - step :])
    starts = np.flatnonzero(np.r_[True, marks[1:] != marks[:-1]])
    starts, windows, _ = _split(starts, np.diff(np.r_[starts, len(marks)]))
    ends = starts + windows + LENGTH - MARK
    sums = np.r_[np.uint64(0), np.cumsum(hashes)]
    weighted = np.r_[np.uint64(0), np.cumsum(hashes * np.arange(len(hashes), dtype=np.uint64))]
    total = sums[ends] - sums[starts]
    return starts, windows, marks[starts], _spread(weighted[ends] - weighted[starts] - starts.astype(np.uint64) * total) + total


def _pack(target: np.ndarray, partial: bool, columns: dict[str, np.ndarray]) -> pd.DataFrame:
    """One row for each target with its share of the columns; columns left out are empty."""
    order = np.argsort(target, kind="stable")
    target = target[order]
    starts = np.flatnonzero(np.r_[True, target[1:] != target[:-1]]) if len(target) else np.zeros(0, int)
    bounds = list(zip(starts, [*starts[1:], len(target)]))
    out = {"target": target[starts], "partial": partial}
    for name, kind in KINDS.items():
        values = columns[name].astype(kind)[order] if name in columns else np.zeros(0, kind)
        out[name] = [values[a:b].tobytes() for a, b in bounds]
    return pd.DataFrame(out)


def _unpack(frame: pd.DataFrame, names: Iterable[str]) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(frame[name]), KINDS[name]) for name in names]


def _copies(doc: np.ndarray, mark: np.ndarray, content: np.ndarray) -> np.ndarray:
    """Which segments equal one of an earlier document; the segments must be sorted by doc."""
    order = np.argsort(content, kind="stable")
    doc, mark, content = doc[order], mark[order], content[order]
    new = np.r_[True, (content[1:] != content[:-1]) | (mark[1:] != mark[:-1])]
    out = np.zeros(len(doc), bool)
    out[order] = doc > doc[np.flatnonzero(new)][np.cumsum(new) - 1]
    return out


def _dealt(texts: dict[int, bytes], groups: int) -> pd.DataFrame:
    """The segments of some documents: the earliest copies for the groups of their marks, and, marked as partial, the
    later copies for the groups of their documents, to be removed there."""
    found = [(doc, *_segments(text)) for doc, text in sorted(texts.items()) if len(text) >= LENGTH]
    if not found:
        return _pack(np.zeros(0, int), False, {})
    docs, *parts = zip(*found)
    start, windows, mark, content = map(np.concatenate, parts)
    doc = np.repeat(docs, [len(s) for s in parts[0]])
    later = _copies(doc, mark, content)
    whole = {"doc": doc[later], "start": start[later], "windows": windows[later]}
    first = {"doc": doc, "start": start, "windows": windows, "mark": mark // np.uint64(groups), "content": content}
    first = {name: values[~later] for name, values in first.items()}
    target = (mark[~later] % np.uint64(groups)).astype(np.int64)
    return pd.concat([_pack(target, False, first), _pack(_group_of(whole["doc"], groups), True, whole)])


def _group_of(doc: np.ndarray, groups: int) -> np.ndarray:
    """The group that holds a document; spread_group says the same to Spark."""
    doc = np.asarray(doc, np.int64)
    return (((doc ^ (doc >> 31)) & 0x7FFFFFFF) * 1103515245 >> 20) % groups


def spread_group(groups: int) -> Column:
    """Group of a row's doc_id. The product mixes the digits, so that ids with a common factor fill all groups alike; it
    stays below 2^62."""
    return F.expr(f"shiftright(((doc_id ^ shiftright(doc_id, 31)) & 2147483647L) * 1103515245L, 20) % {groups}L")


def _texts(frame: pd.DataFrame) -> dict[int, bytes]:
    out: dict[int, bytes] = {}
    for doc, text in zip(frame["doc_id"].tolist(), frame["text"]):
        text = (text or "").encode("utf-8", "surrogatepass")
        if out.setdefault(doc, text) != text:
            raise ValueError(f"doc_id {doc} has two different texts")
    return out


def without_repeated_strings(documents: DataFrame, docs_in_group: int = 1_500, bytes_in_group: int = 64_000_000) -> DataFrame:
    """(doc_id, n_bytes, kept, removed): the remaining UTF-8 bytes, and the maximal removed ranges, ends exclusive.

    A task holds about docs_in_group documents, fewer if those are longer than bytes_in_group together.
    """
    rows = documents.where("doc_id IS NOT NULL").selectExpr("CAST(doc_id AS long) AS doc_id", "CAST(text AS string) AS text")
    size = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    groups = max(1, -(-size[0] // docs_in_group), -(-size[1] // bytes_in_group))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield _dealt(_texts(frame), groups)

    def match(frame: pd.DataFrame) -> pd.DataFrame:
        known = frame[frame["partial"]].assign(partial=False)
        frame = frame[~frame["partial"]]
        if frame.empty:
            return known
        doc, start, windows, mark, content = _unpack(frame, KINDS)
        order = np.lexsort((doc, content, mark))
        doc, start, windows, mark, content = (x[order] for x in (doc, start, windows, mark, content))
        new_mark = np.r_[True, mark[1:] != mark[:-1]]
        new = new_mark | np.r_[True, content[1:] != content[:-1]]
        later = doc > doc[np.flatnonzero(new)][np.cumsum(new) - 1]
        kinds = np.add.reduceat(new.astype(int), np.flatnonzero(new_mark))[np.cumsum(new_mark) - 1]
        unclear = ~later & (kinds > 1)
        whole = {"doc": doc[later], "start": start[later], "windows": windows[later]}
        part = {"doc": doc[unclear], "start": start[unclear], "windows": windows[unclear], "mark": mark[unclear]}
        return pd.concat([known, _pack(_group_of(whole["doc"], groups), False, whole), _pack(_group_of(part["doc"], groups), True, part)])

    def fetch(asked: pd.DataFrame, texts: pd.DataFrame) -> pd.DataFrame:
        doc, start, windows, mark = _unpack(asked, ("doc", "start", "windows", "mark"))
        target = mark.astype(np.int64) % groups
        order, own = np.argsort(target, kind="stable"), _texts(texts)
        out = _pack(target, True, {"doc": doc, "start": start, "windows": windows}).drop(columns=["partial", "mark", "content"])
        pieces = [own[d][s : s + w + LENGTH - 1] for d, s, w in zip(doc[order].tolist(), start[order].tolist(), windows[order].tolist())]
        ends = np.cumsum([0, *[len(d) // 8 for d in out["doc"]]]).tolist()
        out["bytes"] = [b"".join(pieces[a:b]) for a, b in zip(ends, ends[1:])]
        return out

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        doc, start, windows = _unpack(frame, ("doc", "start", "windows"))
        windows = windows.astype(np.int64)
        text = np.frombuffer(b"".join(frame["bytes"]), np.uint8)
        # Windows that reach from one segment into the next are left out.
        at = np.cumsum(np.r_[0, windows + LENGTH - 1])[:-1]
        inside = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        hashes = _windows(text)[np.repeat(at, windows) + inside]
        owner, place = np.repeat(doc, windows), np.repeat(start, windows) + inside
        order = np.lexsort((owner, hashes))
        hashes, owner, place = hashes[order], owner[order], place[order]
        new = np.r_[True, hashes[1:] != hashes[:-1]]
        later = owner > owner[np.flatnonzero(new)][np.cumsum(new) - 1]
        owner, place = owner[later], place[later]
        order = np.lexsort((place, owner))
        owner, place = owner[order], place[order]
        runs = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (place[1:] != place[:-1] + 1)]) if len(owner) else np.zeros(0, int)
        start, windows, run = _split(place[runs], np.diff(np.r_[runs, len(owner)]))
        owner = owner[runs][run]
        return _pack(_group_of(owner, groups), False, {"doc": owner, "start": start, "windows": windows})

    def remove(found: pd.DataFrame, texts: pd.DataFrame) -> pd.DataFrame:
        doc, start, windows = _unpack(found, ("doc", "start", "windows"))
        order = np.argsort(doc, kind="stable")
        doc, start, windows = doc[order], start[order], windows[order]
        out = []
        for own, text in _texts(texts).items():
            a, b = np.searchsorted(doc, [own, own + 1])
            if a == b:
                out.append((own, len(text), text, []))
                continue
            change = np.zeros(len(text) + 1, int)
            np.add.at(change, start[a:b], 1)
            np.add.at(change, start[a:b] + windows[a:b].astype(int) + LENGTH - 1, -1)
            covered = np.cumsum(change)[:-1] > 0
            turns = np.flatnonzero(np.diff(np.r_[False, covered, False].astype(np.int8)))
            spans = [{"start": int(x), "end": int(y)} for x, y in turns.reshape(-1, 2)]
            out.append((own, len(text), np.frombuffer(text, np.uint8)[~covered].tobytes(), spans))
        return pd.DataFrame(out, columns=["doc_id", "n_bytes", "kept", "removed"])

    matched = rows.mapInPandas(cut, PACKED).groupBy("target").applyInPandas(match, PACKED).checkpoint()
    texts = rows.groupBy(spread_group(groups))
    fetched = matched.where("partial").groupBy("target").cogroup(texts).applyInPandas(fetch, FETCHED)
    more = fetched.groupBy("target").applyInPandas(compare, PACKED)
    return matched.where("NOT partial").union(more).groupBy("target").cogroup(texts).applyInPandas(remove, KEPT)
