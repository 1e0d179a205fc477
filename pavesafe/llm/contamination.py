"""Benchmark passages inside documents, found by the q-gram lemma.

Every benchmark item is covered by overlapping windows.  A copy of a window with
at most ``edits`` edits still shares a known number of character q-grams with
it, all on neighbouring diagonals.  Documents are scanned for q-grams of the
benchmark, hits are counted per window in overlapping diagonal bands, and only
bands that reach the bound are verified by banded alignment.

The benchmark is taken in blocks of bounded size, so memory does not grow with
it; each block is compared with all documents.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pavesafe.llm.frames import map_texts, table
from pavesafe.llm.words import LOWER, members, utf8, windows

Q = 12
WINDOW = 100
#: Windows begin so close together that any excerpt of WINDOW bytes is within the edit budget of one.
STEP = 5
#: Matches that begin in the same stretch of so many bytes are reported as one.
SPOT = 50
#: One edit for every so many characters of a window.
CHARS_PER_EDIT = 20
#: Shorter items must occur exactly and on word bounds.  Items under Q bytes have no q-gram and are left out.
SHORTEST = 40
#: A byte that no UTF-8 text holds, and how many of them part two texts: more than an alignment may skip.
_PART, _GAP = 255, WINDOW // CHARS_PER_EDIT + 1
BLOCK_WINDOWS = 100_000
#: Places that are aligned at once.
_ALIGNED = 1 << 14
_BITS = 22


class Index(NamedTuple):
    """The windows of one block of benchmark items."""

    item: np.ndarray  #: number of the item of each window
    text: list[np.ndarray]  #: bytes of each window
    gram: np.ndarray  #: sorted q-gram hashes of all windows
    window: np.ndarray  #: window of each q-gram
    offset: np.ndarray  #: place of each q-gram in its window
    seen: np.ndarray  #: bitmap over the leading hash bits
    short: list[tuple[int, int, bytes]]  #: hash of the first q-gram, item and bytes of each short item, sorted


def edits(length: int | np.ndarray):
    """Edits allowed in a window of ``length`` characters."""
    return length // CHARS_PER_EDIT


def shared(length: int | np.ndarray):
    """Q-grams that a window and any copy within the edit budget have in common."""
    return np.maximum(length + 1 - Q * (edits(length) + 1), 3)


def build_index(items: list[tuple[int, str]]) -> Index:
    """Index the items: windows of the long ones, the short ones whole."""
    owner, texts, short = [], [], []
    for number, text in items:
        data = LOWER[np.frombuffer(text.strip().encode(), np.uint8)]
        if len(data) >= SHORTEST:
            starts = sorted({*range(0, max(1, len(data) - WINDOW), STEP), max(0, len(data) - WINDOW)})
            owner += [number] * len(starts)
            texts += [data[s : s + WINDOW] for s in starts]
        elif len(data) >= Q:
            short.append((int(windows(data[:Q], Q)[0]), number, data.tobytes()))
    grams = [windows(t, Q) for t in texts]
    gram = np.concatenate([np.empty(0, np.uint64), *grams])
    window = np.repeat(np.arange(len(texts)), [len(g) for g in grams])
    offset = np.concatenate([np.empty(0, np.int64), *(np.arange(len(g)) for g in grams)])
    order = np.argsort(gram, kind="stable")
    seen = np.zeros(1 << _BITS, bool)
    seen[gram >> np.uint64(64 - _BITS)] = True
    return Index(np.array(owner, np.int64), texts, gram[order], window[order], offset[order], seen, sorted(short))


def _align(data: np.ndarray, starts: np.ndarray, patterns: np.ndarray, slack: int) -> np.ndarray:
    """Least edits between each of ``patterns``, all of one length, and a stretch of ``data`` that begins near its start.

    The alignment keeps to the diagonals from ``-slack`` to ``slack``.
    """
    width = 2 * slack + 1
    lanes = np.arange(width)
    padded = np.concatenate([np.zeros(slack, np.uint8), data, np.zeros(patterns.shape[1] + slack + 1, np.uint8)])
    cost = np.zeros((len(starts), width), np.int32)
    for i, char in enumerate(patterns.T):
        here = padded[starts[:, None] + i + lanes]
        step = cost + (here != char[:, None])
        step[:, :-1] = np.minimum(step[:, :-1], cost[:, 1:] + 1)
        cost = np.minimum.accumulate(step - lanes, axis=1) + lanes
    return cost.min(1)


def _parted(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts with a gap after each, so that no match runs from one into the next, and where each begins and ends."""
    shift = _GAP * np.arange(len(bounds))
    first, last = bounds[:-1] + shift[:-1], bounds[1:] + shift[:-1]
    own = np.ones(len(data) + shift[-1], bool)
    own[(last[:, None] + np.arange(_GAP)).ravel()] = False
    out = np.full(len(own), _PART, np.uint8)
    out[own] = data
    return out, first, last


def _exact(index: Index, data: np.ndarray, gram: np.ndarray, first: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Occurrences of the short items with no letter or digit next to them."""
    known = np.array([h for h, *_ in index.short], np.uint64)
    found = []
    for at in np.flatnonzero(members(gram, known)).tolist():
        row = int(np.searchsorted(first, at, "right")) - 1
        for k in range(*(int(np.searchsorted(known, gram[at], side)) for side in ("left", "right"))):
            _, item, text = index.short[k]
            end = at + len(text)
            before, after = (part.tobytes().decode(errors="ignore") for part in (data[max(at - 4, 0) : at], data[end : end + 4]))
            if data[at:end].tobytes() == text and not before[-1:].isalnum() and not after[:1].isalnum():
                found.append((row, item, at - int(first[row]), end - int(first[row]), 0))
    return found


def _matches(index: Index, texts: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Row, item, first byte, end and edits of each verified window in the texts."""
    data, first, last = _parted(texts, bounds)
    gram = windows(data, Q)
    found = _exact(index, data, gram, first) if index.short else []
    if not index.text:
        return found
    hit = index.seen[gram >> np.uint64(64 - _BITS)]
    # A true region holds enough hits close together; elsewhere no lookup is needed.
    sizes = np.array([len(t) for t in index.text])
    least = int(shared(sizes).min())
    run = np.concatenate([[0], np.cumsum(hit)])
    at = np.flatnonzero(hit)
    reach = WINDOW + edits(WINDOW)
    dense = run[np.minimum(at + reach, len(hit))] - run[np.maximum(at - reach, 0)] >= least
    at = at[dense]
    low, high = np.searchsorted(index.gram, gram[at], "left"), np.searchsorted(index.gram, gram[at], "right")
    some = high > low
    at, low, n = at[some], low[some], (high - low)[some]
    place = np.repeat(at, n)
    entry = np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())
    window, start = index.window[entry], place - index.offset[entry]
    band = edits(WINDOW) + 1
    # Overlapping bands: each hit counts for the band of its diagonal and for the one before.
    lane = (start + WINDOW) // band
    key = np.concatenate([lane, lane - 1]) * len(index.text) + np.tile(window, 2)
    keys, count = np.unique(key, return_counts=True)
    keys = keys[count >= shared(sizes)[keys % len(sizes)]]
    which, near = keys % len(sizes), (keys // len(sizes)) * band - WINDOW + band
    slack = 2 * band
    begin, order = np.clip(near, 0, len(data)), np.argsort(sizes[which], kind="stable")
    for same in np.split(order, np.flatnonzero(np.diff(sizes[which][order])) + 1):
        for at in range(0, len(same), _ALIGNED):
            some = same[at : at + _ALIGNED]
            size = int(sizes[which[some[0]]])
            cost = _align(data, begin[some], np.stack([index.text[w] for w in which[some]]), slack)
            good = cost <= edits(size)
            for s, w, c in zip(begin[some][good].tolist(), which[some][good], cost[good]):
                row = int(np.searchsorted(first, min(s + size // 2, len(data) - 1), "right")) - 1
                first_byte, end = max(s, int(first[row])), min(s + size, int(last[row]))
                if end - first_byte >= size - slack - edits(size):
                    found.append((row, int(index.item[w]), first_byte - int(first[row]), end - int(first[row]), int(c)))
    return found


def _blocks(benchmark: DataFrame, item: str, text: str):
    """Indexes of the benchmark, each over a bounded number of windows, with the ids of their items."""
    rows, size = [], 0
    for r in benchmark.select(F.col(item).alias("item"), F.col(text).alias("text")).filter("text is not null").distinct().toLocalIterator():
        rows.append((r["item"], r["text"]))
        size += 1 + len(r["text"]) // STEP
        if size >= BLOCK_WINDOWS:
            yield rows
            rows, size = [], 0
    if rows:
        yield rows


def find(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", item: str = "item_id", text: str = "text") -> DataFrame:
    """One row per document and benchmark item found in it: ``doc_id``, ``item_id``, ``windows``, ``edits``, ``first_byte``, ``end_byte``.

    ``windows`` counts the matching windows, one for each SPOT bytes of the
    document, and ``edits`` sums their edits; the bytes bound these windows.  Null and empty texts match nothing, and
    repeated rows are reported each time.  No match runs from one text into the next.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("_text"))
    key_type, item_type = rows.schema["key"].dataType.simpleString(), benchmark.schema[item].dataType.simpleString()
    schema = f"doc_id {key_type}, item_id {item_type}, windows int, edits int, first_byte long, end_byte long"
    found = docs.sparkSession.createDataFrame([], schema)
    for items in _blocks(benchmark, item, text):
        index = build_index(list(enumerate(t for _, t in items)))
        if not index.text and not index.short:
            continue
        shipped, ids = docs.sparkSession.sparkContext.broadcast(index), [i for i, _ in items]

        def run(batch: pa.RecordBatch, shipped=shipped, ids=ids):
            data, bounds = utf8(batch["_text"])
            merged: dict[tuple[int, int], dict[int, tuple[int, int]]] = {}
            for row, number, start, end, cost in _matches(shipped.value, LOWER[data], bounds):
                spots = merged.setdefault((row, number), {})
                spots[start // SPOT] = min(spots.get(start // SPOT, (cost, start, end)), (cost, start, end))
            pairs = list(merged)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["key"].take(pa.array([r for r, _ in pairs], pa.int64())),
                    pa.array([ids[n] for _, n in pairs]).cast(_arrow(item_type)),
                    pa.array([len(merged[p]) for p in pairs], pa.int32()),
                    pa.array([sum(x[0] for x in merged[p].values()) for p in pairs], pa.int32()),
                    pa.array([min(x[1] for x in merged[p].values()) for p in pairs], pa.int64()),
                    pa.array([max(x[2] for x in merged[p].values()) for p in pairs], pa.int64()),
                ],
                ["doc_id", "item_id", "windows", "edits", "first_byte", "end_byte"],
            )

        found = found.unionByName(map_texts(rows, "_text", run, schema))
    return found


def _arrow(kind: str) -> pa.DataType:
    return {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]


def without_leaks(docs: DataFrame, benchmark: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, unchanged."""
    for items in _blocks(benchmark, item, text):
        index = build_index(list(enumerate(t for _, t in items)))
        if not index.text and not index.short:
            continue
        shipped = docs.sparkSession.sparkContext.broadcast(index)

        def run(batch: pa.RecordBatch, shipped=shipped):
            data, bounds = utf8(batch[text])
            clean = np.ones(len(batch), bool)
            clean[[m[0] for m in _matches(shipped.value, LOWER[data], bounds)]] = False
            yield batch.filter(pa.array(clean))

        docs = map_texts(docs, text, run, docs.schema)
    return docs


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the items found."""
    return find(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
