"""Short codes for vectors: each part of a vector is replaced by the number of the nearest entry of a
codebook for that part.

Finding the nearest entry needs few exact distances. A few fixed pivots stand in the space of each part,
and the distances from every part to them are computed once and stored. By the triangle inequality
the distance between a part and an entry is at least the difference of their distances to a pivot.
Entries are tried in the order of that bound, until it exceeds the best distance found. All arithmetic
is on integers, so results don't depend on how rows are dealt out."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.scratch import written

PARTS, ENTRIES, ROUNDS, SCALE, PIVOTS = 16, 64, 2, 256, 4
#: Vectors that are compared with a codebook together.
TOGETHER = 1 << 12
#: Scaled components stay below this, so that sums of squares fit 64 bits.
LIMIT = 1 << 24


class Codes(NamedTuple):
    """``vectors``: one row per usable vector with ``vec_id``, ``label``, ``code`` (entry numbers by part)
    and ``error`` (squared distances to the entries, summed). ``codebooks``: entries by part."""

    vectors: DataFrame
    codebooks: np.ndarray


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` isn't empty and holds finite numbers only."""
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return vectors.where((F.size("embedding") > 0) & finite)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the last axes of two integer arrays."""
    return np.square(a - b).sum(-1)


def root(squares: np.ndarray) -> np.ndarray:
    """Square roots, rounded down."""
    found = np.sqrt(squares).astype(np.int64)
    return found - (found * found > squares)


def far_apart(entries: np.ndarray, n: int) -> np.ndarray:
    """``n`` of the ``entries`` of one part, each the farthest from those before it."""
    chosen = [0]
    while len(chosen) < min(n, len(entries)):
        chosen.append(int(distances(entries[:, None], entries[chosen]).min(1).argmax()))
    return entries[chosen]


def nearest(part: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each row of ``part``, the first of equals, and its squared distance."""
    from_entries = root(distances(entries[:, None], pivots))
    # Roots are rounded down, so a difference can be too large by less than one.
    least = np.abs(to_pivots[:, None] - from_entries).max(-1) - 1
    least = np.square(np.maximum(least, 0))
    order = np.argsort(least, axis=1, kind="stable")
    best = order[:, 0]
    error = distances(part, entries[best])
    left = np.arange(len(part))
    for tried in range(1, len(entries)):
        entry = order[left, tried]
        bound = least[left, entry]
        # Above zero the true distance exceeds the bound, so an equal one can't tie.
        open_ = (bound < error[left]) | (bound == 0)
        left, entry = left[open_], entry[open_]
        if not len(left):
            break
        found = distances(part[left], entries[entry])
        better = (found < error[left]) | ((found == error[left]) & (entry < best[left]))
        best[left[better]], error[left[better]] = entry[better], found[better]
    return best, error


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _scaled(column: pa.Array, parts: int, width: int, scale: int) -> np.ndarray:
    found = np.floor(_matrix(column, width).astype(np.float64) * scale)
    if (np.abs(found) >= LIMIT).any():
        raise ValueError(f"a vector has a component of {LIMIT // scale} or more; scale the vectors down")
    return found.astype(np.int64).reshape(len(column), parts, width // parts)


def _prepare(batches: Iterator[pa.RecordBatch], pivots: np.ndarray, width: int, scale: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(0, len(batch), TOGETHER):
            part = batch.slice(row, TOGETHER)
            scaled = _scaled(part["embedding"], len(pivots), width, scale)
            to_pivots = root(distances(scaled[:, :, None], pivots))
            columns = [pa.array(list(x.reshape(len(part), -1).astype(np.int32)), pa.list_(pa.int32())) for x in (scaled, to_pivots)]
            yield pa.RecordBatch.from_arrays([part["vec_id"], part["label"], *columns], ["vec_id", "label", "scaled", "to_pivots"])


def _assigned(batch: pa.RecordBatch, codebooks: np.ndarray, pivots: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    parts, _, size = codebooks.shape
    for row in range(0, len(batch), TOGETHER):
        rows = batch.slice(row, TOGETHER)
        scaled = _matrix(rows["scaled"], parts * size).astype(np.int64).reshape(len(rows), parts, size)
        to_pivots = _matrix(rows["to_pivots"], parts * pivots.shape[1]).astype(np.int64).reshape(len(rows), parts, -1)
        found = [nearest(scaled[:, i], to_pivots[:, i], codebooks[i], pivots[i]) for i in range(parts)]
        yield rows, scaled, np.stack([x[0] for x in found], 1), np.stack([x[1] for x in found], 1)


def _sums(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray, pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    parts, entries, size = codebooks.shape
    totals = np.zeros((parts * entries, size), np.int64)
    counts = np.zeros(parts * entries, np.int64)
    for batch in batches:
        for _, scaled, code, _ in _assigned(batch, codebooks, pivots):
            slots = (code + np.arange(parts) * entries).ravel()
            np.add.at(totals, slots, scaled.reshape(-1, size))
            counts += np.bincount(slots, minlength=len(counts))
    place = np.arange(totals.size)
    yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(totals.ravel()), pa.array(counts[place // size])], ["place", "total", "n"])


def _encode(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray, pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, _, code, error in _assigned(batch, codebooks, pivots):
            code = pa.array(list(code.astype(np.int32)), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([rows["vec_id"], rows["label"], code, pa.array(error.sum(1))], ["vec_id", "label", "code", "error"])


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE, pivots: int = PIVOTS) -> Codes:
    """Codes of all usable vectors by codebooks fitted on all of them.

    Reads ``vec_id``, ``embedding`` and ``label``. Rows whose vector is null, empty or holds null or non-finite
    components are left out. Components become integers, ``floor(scale * x)``, and vectors are cut into
    ``parts`` equal parts. The codebook of a part starts as that part of the ``entries`` smallest ids'
    vectors (repeated ids: by vector). In each round every entry becomes the mean, rounded down, of the
    parts nearest to it; an entry without any stays. Vectors must have one length, a multiple of
    ``parts``, else a ValueError says so. Without usable vectors both results are empty."""
    found = usable(vectors.select("vec_id", "embedding", "label"))
    lengths = [r[0] for r in found.select(F.size("embedding")).distinct().limit(2).collect()]
    if len(lengths) > 1 or any(n % parts or not n for n in lengths):
        raise ValueError(f"vectors must have one length, a multiple of {parts}; found {lengths}")
    types = {f.name: f.dataType.simpleString() for f in found.schema}
    keys = f"vec_id {types['vec_id']}, label {types['label']}"
    if not lengths:
        empty = found.select("vec_id", "label", F.lit(None).cast("array<int>").alias("code"), F.lit(None).cast("long").alias("error"))
        return Codes(empty, np.zeros((parts, 0, 0), np.int64))
    first = found.orderBy("vec_id", "embedding").limit(entries).select("embedding").toArrow()["embedding"].combine_chunks()
    codebooks = _scaled(first, parts, lengths[0], scale).swapaxes(0, 1)
    fixed = np.stack([far_apart(x, pivots) for x in codebooks])
    prepare = partial(_prepare, pivots=fixed, width=lengths[0], scale=scale)
    table = written(found.mapInArrow(prepare, f"{keys}, scaled array<int>, to_pivots array<int>"), "vectors")
    for _ in range(rounds):
        sums = table.mapInArrow(partial(_sums, codebooks=codebooks, pivots=fixed), "place long, total long, n long")
        sums = sums.groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).orderBy("place").toArrow()
        total, n = (sums[x].to_numpy().reshape(codebooks.shape) for x in ("total", "n"))
        codebooks = np.where(n > 0, total // np.maximum(n, 1), codebooks)
    return Codes(table.mapInArrow(partial(_encode, codebooks=codebooks, pivots=fixed), f"{keys}, code array<int>, error long"), codebooks)


def with_label_errors(coded: DataFrame) -> DataFrame:
    """Add ``label_error``, the summed ``error`` of all rows with the same ``label``; nulls are one label."""
    coded = written(coded, "codes")
    # Written, so that the planner knows its size: a short table is sent to the rows.
    sums = written(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label_errors")
    return coded.join(sums, F.col("label").eqNullSafe(F.col("of"))).drop("of")
