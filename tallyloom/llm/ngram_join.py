"""Similarity join of texts on their word n-grams by MinHash banding.

Each text gets ``bands`` keys of ``rows`` minimum hashes. Texts that share a key are candidates;
their full n-gram sets decide. Band and row counts follow from the wanted recall."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm import similarity, words
from tallyloom.llm.scratch import to_python, written

TEXT_KEYS = ["text_1", "text_2"]


def choose_bands(threshold: float, recall: float, hashes: int) -> tuple[int, int]:
    """The most selective (bands, rows) within ``hashes`` minimum hashes that finds a pair of
    similarity ``threshold`` with probability ``recall`` at least."""
    for rows in range(hashes, 0, -1):
        miss = 1 - threshold**rows
        bands = 1 if miss <= 0 else max(1, int(np.ceil(np.log(1 - recall) / np.log(miss))))
        if bands * rows <= hashes:
            return bands, rows
    raise ValueError(f"{hashes} hashes can't reach recall {recall} at similarity {threshold}")


def _grams(column: pa.Array, n: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for first, data, bounds in words.slices(column):
        split = words.split(data, bounds)
        yield first, *words.grams(split.hash, words.first_words(split.text, len(bounds) - 1), n)


def _band_keys(batches: Iterator[pa.RecordBatch], n: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    rng = np.random.default_rng(7)
    odd, shift = (rng.integers(1, 2**63, bands * rows, dtype=np.uint64) for _ in range(2))
    odd |= np.uint64(1)
    for batch in batches:
        keys = []
        for _, grams, starts in _grams(batch.column(batch.schema.get_field_index("text")), n):
            full = np.flatnonzero(np.diff(starts))
            low = np.empty((bands * rows, len(full)), np.uint64)
            for i in range(bands * rows if len(full) else 0):
                low[i] = np.minimum.reduceat((grams ^ shift[i]) * odd[i], starts[full])
            out = np.zeros((len(starts) - 1, bands), np.uint64)
            for band in range(bands):
                key = np.full(len(full), band + 1, np.uint64)
                for i in range(rows):
                    key = words.mix(key ^ low[band * rows + i])
                out[full, band] = key
            has = np.diff(starts) > 0
            offsets = np.concatenate([[0], np.cumsum(has * bands)]).astype(np.int32)
            keys.append(pa.ListArray.from_arrays(offsets, pa.array(out[has].ravel().view(np.int64))))
        columns = [batch.column(batch.schema.get_field_index(c)) for c in ("doc_id", *TEXT_KEYS)]
        keys = pa.concat_arrays(keys) if keys else pa.array([], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([*columns, keys], ["doc_id", *TEXT_KEYS, "keys"])


def _gram_sets(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = []
        for _, grams, starts in _grams(batch.column(batch.schema.get_field_index("text")), n):
            sets += [np.unique(grams[a:b]).tobytes() for a, b in zip(starts, starts[1:])]
        rest = [i for i, c in enumerate(batch.schema.names) if c != "text"]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(i) for i in rest), pa.array(sets, pa.binary())], [*(batch.schema.names[i] for i in rest), "grams"]
        )


def _similar(cell: pa.Table, threshold: float) -> np.ndarray:
    """Which sets of the cell have a Jaccard similarity of ``threshold`` at least."""
    sets = [np.frombuffer(x, np.uint64) for x in cell["grams"].to_pylist()]
    sizes = np.array([len(x) for x in sets], np.float64)
    if len(sets) == 2:
        shared = np.zeros((2, 2))
        shared[0, 1] = shared[1, 0] = len(np.intersect1d(*sets, assume_unique=True))
    else:
        _, gram, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(sets)), sizes.astype(int))
        common = held[gram] > 1
        row, gram = row[common], (np.cumsum(held > 1) - 1)[gram[common]]
        order = np.argsort(gram, kind="stable")
        row, gram = row[order], gram[order]
        shared = np.zeros((len(sets), len(sets)))
        width = 2048
        for start in range(0, int(gram[-1]) + 1 if len(gram) else 0, width):
            a, b = np.searchsorted(gram, [start, start + width])
            holds = np.zeros((len(sets), width), np.float32)
            holds[row[a:b], gram[a:b] - start] = 1
            shared += holds @ holds.T
    return shared * (1 + threshold) >= threshold * (sizes[:, None] + sizes[None, :]) - 1e-9


def join_near_texts(
    docs: DataFrame, n: int = 5, threshold: float = 0.8, recall: float = 0.9999, hashes: int = 128, block: int = 512
) -> DataFrame:
    """Link texts whose sets of ``n`` consecutive words have a Jaccard similarity of ``threshold``
    at least.

    Reads ``doc_id`` and ``text``; returns one row per row of ``docs``: ``doc_id``, ``text_1`` and
    ``text_2`` (hashes that name the text), ``n_links`` (other rows linked directly, copies
    included), ``component`` (number of the group, null for texts without words), ``component_id`` (smallest doc_id reachable by links) and ``kept`` (whether it is
    that doc_id). A text of fewer than ``n`` words is one n-gram. Null, empty and blank texts link
    with nothing. Rows that repeat count as copies of each other; a null doc_id is never the
    smallest unless a component has no other."""
    bands, rows = choose_bands(threshold, recall, hashes)
    texts = docs.select("doc_id", "text", *text_keys("text"))
    signed = to_python(texts).mapInArrow(
        partial(_band_keys, n=n, bands=bands, rows=rows),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_1 long, text_2 long, keys array<long>",
    )
    signed = written(signed, "signed")
    items = signed.where(F.size("keys") > 0).groupBy(*TEXT_KEYS, "keys")
    items = items.agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"))
    items = written(items.withColumn("item", F.monotonically_increasing_id()), "items")
    meets = similarity.meetings(items)
    # Of each text that meets another, one row is read again for its full set.
    found = written(items.drop("keys").join(meets, "item"), "found")
    full = near_cells(texts, found, "left_semi").withColumnRenamed("doc_id", "first_id").alias("t").join(
        found.alias("f"),
        F.expr("t.text_1 = f.text_1 and t.text_2 = f.text_2 and t.first_id <=> f.first_id"),
    )
    full = full.select("f.item", "t.text")
    sets = to_python(full).mapInArrow(partial(_gram_sets, n=n), "item long, grams binary").dropDuplicates(["item"])
    items_with_sets = found.select("item", "copies", "meets").join(sets, "item")
    linked = similarity.link(items_with_sets, found, partial(_similar, threshold=threshold), block)
    classes = written(
        items.join(linked, "item", "left").select(
            *TEXT_KEYS,
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "item").alias("component"),
            F.when(F.col("component").isNull(), F.col("first_id")).otherwise(F.col("component_id")).alias("component_id"),
        ),
        "classes",
    )
    alone = F.col("component").isNull()
    return (
        signed.join(classes, TEXT_KEYS, "left")
        .withColumn("n_links", F.when(alone, 0).otherwise(F.col("n_links")))
        .withColumn("component_id", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")))
        .withColumn("kept", F.col("component_id").eqNullSafe(F.col("doc_id")))
        .select("doc_id", *TEXT_KEYS, "n_links", "component", "component_id", "kept")
    )


def text_keys(column: str) -> list:
    """Two 64-bit hashes that together name a text."""
    return [F.xxhash64(F.lit(seed), F.coalesce(column, F.lit(""))).alias(k) for seed, k in enumerate(TEXT_KEYS)]


def near_cells(texts: DataFrame, wanted: DataFrame, how: str) -> DataFrame:
    """``texts`` that may be in ``wanted`` (``left_semi``) or can't be (``left_anti``), by the first
    20 bits of ``text_1``.

    The table of cells has a million rows at most, so it is broadcast, and only texts that may be
    wanted are shuffled for the exact join that follows."""
    cell = F.shiftrightunsigned("text_1", 44).alias("cell")
    cells = F.broadcast(wanted.select(cell).distinct())
    return texts.join(cells, F.shiftrightunsigned(texts["text_1"], 44) == cells["cell"], how)


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row of each component of near copies, the one with the smallest doc_id;
    of repeated rows one stays. Rows without words all stay."""
    found = written(join_near_texts(docs, **options).where("component is not null"), "near_texts")
    rows = found.groupBy("component", "doc_id", *TEXT_KEYS).agg(F.count("*").alias("repeats"))
    row = F.struct(F.col("doc_id").isNull(), "doc_id", *TEXT_KEYS)
    groups = rows.groupBy("component").agg(F.min(row).alias("first"), F.sum("repeats").alias("members"))
    groups = written(groups.where("members > 1"), "groups")
    fates = rows.join(groups, "component").select(
        F.struct("component", "repeats", (row == F.col("first")).alias("stays")).alias("fate"),
        F.col("doc_id").alias("fate_id"),
        *(F.col(k).alias(f"fate_{k}") for k in TEXT_KEYS),
        "text_1",
    )
    fates = written(fates, "fates")
    keyed = docs.select(F.struct("*").alias("doc"), *text_keys("text"))
    same = [F.col("doc.doc_id").eqNullSafe(F.col("fate_id")), *(F.col(k) == F.col(f"fate_{k}") for k in TEXT_KEYS)]
    near = near_cells(keyed, fates, "left_semi").join(fates.drop("text_1"), same, "left")
    kept = near.where("fate is null or fate.stays and fate.repeats = 1").select("doc.*")
    repeated = "fate.stays and fate.repeats > 1"
    if not fates.where(repeated).isEmpty():
        kept = kept.union(near.where(repeated).withColumn("component", F.col("fate.component")).dropDuplicates(["component"]).select("doc.*"))
    return near_cells(keyed, fates, "left_anti").select("doc.*").union(kept)
