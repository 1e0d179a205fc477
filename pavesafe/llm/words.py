"""Words and hashes of whole text batches, computed on UTF-8 bytes with numpy.

The functions take Arrow string columns as Spark hands them to ``mapInArrow``.
Memory is bounded by ``slices`` (about 4 MB of text, or one text if longer) and
by ``BLOCK`` bytes for the widest intermediate arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 20
SLICE_BYTES = 4 << 20

#: Space, tab, line feed, vertical tab, form feed, carriage return.
BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
#: Every ASCII character that is neither a letter nor a digit.
NOT_ALNUM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
SAME = np.arange(256, dtype=np.uint8)

_BASE = 0x9E3779B97F4A7C15 | 1


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about SLICE_BYTES of text each."""
    size = np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(size):
        before = size[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(size, before + SLICE_BYTES, "right")))
        yield batch.slice(first, last - first)
        first = last


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the bounds of its rows; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random value per byte, and the powers of an odd base and of its inverse modulo 2**64."""
    values = np.random.RandomState(7).randint(0, 2**63 - 1, 256, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    inverse = pow(_BASE, -1, 2**64)
    ones = np.full(BLOCK + 1, _BASE, np.uint64), np.full(BLOCK + 1, inverse, np.uint64)
    for powers in ones:
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
    return values, *ones


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all of them."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(29))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def _sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which the hash of any stretch of at most BLOCK bytes follows."""
    values, powers, _ = _tables()
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers[: len(data)], out=out[1:])
    return out


def _stretch(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((sums[end] - sums[start]) * _tables()[2][start])


def hash_bytes(text: bytes, fold: np.ndarray = SAME) -> int:
    """The hash that ``words`` gives to one word."""
    data = fold[np.frombuffer(text, np.uint8)]
    return int(_word_hash(data, np.array([0]), np.array([len(data)]))[0])


def _word_hash(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the stretches; those longer than BLOCK are folded block by block."""
    if len(data) <= BLOCK:
        return _stretch(_sums(data), start, end)
    out = np.zeros(len(start), np.uint64)
    for i, (s, e) in enumerate(zip(start, end)):
        for at in range(s, e, BLOCK):
            part = data[at : min(at + BLOCK, e)]
            out[i : i + 1] = mix(out[i : i + 1] + _stretch(_sums(part), np.array([0]), np.array([len(part)])))
    return out


class Words(NamedTuple):
    start: np.ndarray  #: first byte of each word
    end: np.ndarray  #: byte after each word
    hash: np.ndarray  #: 64-bit hash of each word
    stem: np.ndarray | None  #: 64-bit hash of the first bytes of each word
    first: np.ndarray  #: per row the index of its first word, and at last the number of words


def words(data: np.ndarray, bounds: np.ndarray, breaks: np.ndarray = BLANK, fold: np.ndarray = SAME, stem: int = 0) -> Words:
    """All words of all rows.  ``breaks`` marks the bytes between words, ``fold`` maps bytes before hashing."""
    inside = ~breaks[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cut = bounds[:-1][bounds[:-1] < len(data)]
    begins[cut] = inside[cut]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    cut = bounds[1:][bounds[1:] > 0] - 1
    ends[cut] = inside[cut]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes, stems = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
    at = 0
    while at < len(start):
        upto = max(at + 1, int(np.searchsorted(end, start[at] + BLOCK, "right")))
        origin = start[at]
        part, s, e = fold[data[origin : end[upto - 1]]], start[at:upto] - origin, end[at:upto] - origin
        hashes.append(_word_hash(part, s, e))
        if stem:
            stems.append(_word_hash(part, s, np.minimum(e, s + stem)))
        at = upto
    return Words(start, end, np.concatenate(hashes), np.concatenate(stems) if stem else None, np.searchsorted(start, bounds))


def windows(data: np.ndarray, width: int) -> np.ndarray:
    """The hash of every stretch of ``width`` bytes, by its first byte."""
    out = [np.empty(0, np.uint64)]
    step = BLOCK - width
    for at in range(0, len(data) - width + 1, step):
        part = data[at : at + step + width - 1]
        s = np.arange(len(part) - width + 1)
        out.append(_stretch(_sums(part), s, s + width))
    return np.concatenate(out)


def per_row(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over each row's words; zero for rows without words."""
    sums = np.concatenate([np.zeros((1, *values.shape[1:]), np.float64), np.cumsum(values, axis=0, dtype=np.float64)])
    return sums[first[1:]] - sums[first[:-1]]


def members(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values occur in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return known[at] == values
