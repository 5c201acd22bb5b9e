"""Benchmark passages inside documents, also reordered, by greedy string tiling.

Rolling hashes of short word runs join a document to the benchmark items it shares runs with. For
each such pair the longest common passages that don't overlap are marked again and again, until
none of the least length is left; the share of the item that they cover decides."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm import words
from tallyloom.llm.scratch import to_python

#: Items of fewer words are everyday phrases, and found only in texts that are nothing else.
SHORTEST = 3
#: Bytes of benchmark text that go to the executors at once; a larger benchmark takes more passes.
BLOCK_BYTES = 16 << 20


class Seeds(NamedTuple):
    """Hashes of the word runs of all items, ascending, with item and place of each, and the number of
    words of each item. Runs of an item that is shorter than a run are the whole item."""

    hash: np.ndarray
    item: np.ndarray
    place: np.ndarray
    sizes: np.ndarray


def seeds_of(texts: list[str], n: int) -> Seeds:
    found, sizes = [], []
    for first, data, bounds in words.slices(pa.array(texts, pa.string())):
        split = words.split(data, bounds)
        starts = words.first_words(split.text, len(bounds) - 1)
        runs, begin = words.grams(split.hash, starts, n)
        item = np.repeat(np.arange(len(bounds) - 1), np.diff(begin))
        found.append((runs, item + first, np.arange(len(runs)) - begin[item]))
        sizes.append(np.diff(starts))
    runs, item, place = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(runs, kind="stable")
    return Seeds(runs[order], item[order], place[order], np.concatenate(sizes))


def tile(a: np.ndarray, b: np.ndarray, n: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (place in one text, place in the other, length) from the places ``a`` and ``b``
    at which both have the same run of ``n`` words. Of equally long tiles the first in the first
    text is taken."""
    order = np.lexsort((a, b - a))
    a, b = a[order], b[order]
    new = np.flatnonzero(np.diff(a, prepend=-9) + np.diff(b - a, prepend=-(1 << 40)) * (1 << 32) != 1)
    lengths = np.diff(np.append(new, len(a))) + n - 1
    waiting = [(-int(m), int(x), int(y)) for m, x, y in zip(lengths, a[new], b[new])]
    heapify(waiting)
    used_a, used_b, tiles = set(), set(), []
    while waiting:
        length, x, y = heappop(waiting)
        free = [k for k in range(-length) if x + k not in used_a and y + k not in used_b]
        if len(free) == -length:
            tiles.append((x, y, -length))
            used_a.update(range(x, x - length))
            used_b.update(range(y, y - length))
            continue
        start = 0
        for k in range(1, len(free) + 1):
            if k == len(free) or free[k] != free[k - 1] + 1:
                if k - start >= n:
                    heappush(waiting, (start - k, x + free[start], y + free[start]))
                start = k
    return tiles


def _whole_items(row: int, runs: np.ndarray, begin: np.ndarray, sizes: np.ndarray, seeds: Seeds, k: int) -> Iterator[tuple[int, int, float, int, int, int]]:
    """Where longer texts hold items of ``k`` words, as ``covered`` gives them."""
    low, high = (np.searchsorted(seeds.hash, runs, side) for side in ("left", "right"))
    seen = set()
    for run in np.flatnonzero(high > low):
        text = int(np.searchsorted(begin, run, "right")) - 1
        place = int(run - begin[text])
        for item in seeds.item[low[run] : high[run]]:
            # A text of just these words is met elsewhere.
            if seeds.sizes[item] == k and sizes[text] > k and (text, item) not in seen:
                seen.add((text, item))
                yield row + text, int(item), 1.0, 1, place, place + k


def covered(column: pa.Array, seeds: Seeds, n: int, threshold: float) -> Iterator[tuple[int, int, float, int, int, int]]:
    """Row, item, covered share of the item, tiles, and first and last word of the tiles in the row,
    for each pair whose share is ``threshold`` at least."""
    short = [k for k in np.unique(seeds.sizes) if SHORTEST <= k < n]
    for first, data, bounds in words.slices(column):
        split = words.split(data, bounds)
        starts = words.first_words(split.text, len(bounds) - 1)
        for k in short:
            yield from _whole_items(first, *words.grams(split.hash, starts, k), np.diff(starts), seeds, k)
        runs, begin = words.grams(split.hash, starts, n)
        low = np.searchsorted(seeds.hash, runs)
        hit = np.flatnonzero(np.take(seeds.hash, low, mode="clip") == runs) if len(seeds.hash) else low[:0]
        if not len(hit):
            continue
        times = np.searchsorted(seeds.hash, runs[hit], "right") - low[hit]
        at = np.repeat(low[hit] - np.cumsum(times) + times, times) + np.arange(times.sum())
        run = np.repeat(hit, times)
        text = np.searchsorted(begin, run, "right") - 1
        order = np.lexsort((seeds.item[at], text))
        at, text, place = at[order], text[order], (run - begin[text])[order]
        item = seeds.item[at]
        cuts = np.flatnonzero(np.diff(text, prepend=-1) | np.diff(item, prepend=-1))
        for i, j in zip(cuts, np.append(cuts[1:], len(at))):
            size = int(seeds.sizes[item[i]])
            tiles = tile(seeds.place[at[i:j]], place[i:j], min(n, size))
            share = sum(t[2] for t in tiles) / size
            if share >= threshold:
                ends = min(t[1] for t in tiles), max(t[1] + t[2] for t in tiles)
                yield first + int(text[i]), int(item[i]), share, len(tiles), *ends


def _pairs(batches: Iterator[pa.RecordBatch], seeds: Broadcast, n: int, threshold: float) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "item_id", "coverage", "tiles", "first_word", "end_word"]
    item_ids, table = seeds.value
    for batch in batches:
        if found := list(covered(batch["text"], table, n, threshold)):
            row, item, *rest = (pa.array(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(row), item_ids.take(item), *rest], names)


def _clean(batches: Iterator[pa.RecordBatch], seeds: Broadcast, n: int, threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = np.ones(batch.num_rows, bool)
        keep[[x[0] for x in covered(batch["text"], seeds.value[1], n, threshold)]] = False
        yield batch.filter(pa.array(keep))


def _blocks(benchmark: DataFrame, n: int) -> Iterator[Broadcast]:
    """The benchmark's distinct items with text, in blocks of a bounded size."""
    items = benchmark.select("item_id", "text").where(r"text rlike '[^\\x20\\x09-\\x0D]'").distinct()
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES)
    for block in range(blocks):
        table = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        if table.num_rows:
            ids = table["item_id"].combine_chunks()
            yield benchmark.sparkSession.sparkContext.broadcast((ids, seeds_of(table["text"].to_pylist(), n)))


def find_passages(docs: DataFrame, benchmark: DataFrame, n: int = 5, threshold: float = 0.5) -> DataFrame:
    """Pairs of a document and a benchmark item of whose words the document holds ``threshold`` at
    least, in common passages of ``n`` words or more, in any order.

    Reads ``doc_id`` and ``text``, and ``item_id`` and ``text``; returns ``doc_id``, ``item_id``,
    ``coverage`` (share of the item's words), ``tiles`` (passages), ``first_word`` and
    ``end_word`` (where in the document they lie). Case of A-Z doesn't count. An item of fewer than
    ``n`` words is found as a whole; one of fewer than ``SHORTEST`` only in a text that is just these words. Null, empty and blank texts are
    in no pair; repeated documents give a pair each, repeated items one."""
    types = [x.schema[c].dataType.simpleString() for x, c in ((docs, "doc_id"), (benchmark, "item_id"))]
    schema = "doc_id {}, item_id {}, coverage double, tiles long, first_word long, end_word long".format(*types)
    texts = docs.select("doc_id", "text")
    found = [to_python(texts).mapInArrow(partial(_pairs, seeds=x, n=n, threshold=threshold), schema) for x in _blocks(benchmark, n)]
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], schema)


def without_passages(docs: DataFrame, benchmark: DataFrame, n: int = 5, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows that ``find_passages`` finds."""
    for seeds in _blocks(benchmark, n):
        docs = to_python(docs).mapInArrow(partial(_clean, seeds=seeds, n=n, threshold=threshold), docs.schema)
    return docs
