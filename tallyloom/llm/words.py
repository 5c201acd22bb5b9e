"""Vectorised word splitting and hashing over Arrow string columns.

Words are runs of bytes other than ASCII white space, with A-Z folded to a-z. All functions work
on slices of a column small enough to keep their arrays in cache, whatever the batch size; a
single longer text is one slice."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
#: Entries of a table that no longer fits a cache: looked up in its own order, keys find their neighbours' memory there.
LARGE = 1 << 16
#: White space: space and the control characters from tab to carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_BYTE_VALUES = np.random.default_rng(20240817).integers(1, 2**63, 256, dtype=np.uint64)


class Words(NamedTuple):
    """Words of a slice in text order: byte ranges, the text's index in the slice, a 64-bit hash."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``limit`` bytes.

    Yields the index of the first text, the bytes, and the ``n + 1`` byte bounds of the run's
    texts. A null text counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on all input bits."""
    x = x ^ (x >> np.uint64(32))
    x *= _STEP
    x ^= x >> np.uint64(29)
    x *= _BASE
    x ^= x >> np.uint64(32)
    return x


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_BASE), -1, 2**64))
    return tuple(np.concatenate([[np.uint64(1)], np.full(n, b).cumprod(dtype=np.uint64)]) for b in (_BASE, inverse))


class RangeHashes:
    """64-bit hashes of byte ranges of ``data``, equal for equal bytes wherever they stand."""

    def __init__(self, data: np.ndarray):
        powers, self.inverses = _powers(1 << max(20, (len(data) - 1).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * powers[: len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverses[start] + (end - start).astype(np.uint64))


def spans(data: np.ndarray, bounds: np.ndarray, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text index of each word of a slice given by ``slices``. ``between`` tells of each
    byte value whether it separates words."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(between[data], out=inside[1:-1])
    # A word starts where its text starts or after white space, and ends likewise.
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return start, end, np.searchsorted(bounds, start, "right") - 1


def split(data: np.ndarray, bounds: np.ndarray) -> Words:
    """The hashed words of a slice."""
    start, end, text = spans(data, bounds)
    return Words(start, end, text, RangeHashes(LOWER[data])(start, end))


def holds(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each key in an ascending table, and whether it is there."""
    if len(table) < LARGE:
        at = np.searchsorted(table, keys)
    else:
        order = np.argsort(keys)
        at = np.empty(len(keys), np.int64)
        at[order] = np.searchsorted(table, keys[order])
    at = np.minimum(at, max(len(table) - 1, 0))
    return at, table[at] == keys if len(table) else np.zeros(len(keys), bool)


def first_words(text: np.ndarray, texts: int) -> np.ndarray:
    """For each text the index of its first word; one more entry closes the last text."""
    return np.searchsorted(text, np.arange(texts + 1))


def grams(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words inside a text, and the ``first`` index of each text's runs.

    A text of fewer than ``n`` words (but at least one) has one run: all its words."""
    counts = np.diff(first)
    runs = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    starts = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(starts[-1]) - np.repeat(starts[:-1] - first[:-1], runs)
    length = np.repeat(np.minimum(counts, n), runs)
    out = length.astype(np.uint64)
    for k in range(n):
        more = np.take(hashes, at + k, mode="clip") if len(hashes) else np.zeros(0, np.uint64)
        out = np.where(k < length, out * _BASE + more, out)
    return mix(out), starts


def gather(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The byte ranges as a string array."""
    sizes = end - start
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    at = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], sizes)
    return pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(data[at])).cast(pa.string())
