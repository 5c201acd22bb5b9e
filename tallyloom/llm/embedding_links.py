"""Near-duplicate vectors by randomly rotated binary codes.

A vector's code holds the signs of its randomly rotated coordinates; its stored correction factor
is the vector's inner product with that code. Code and factor give an unbiased estimate of the
cosine to any other vector and a bound on the error. Pairs whose bound stays under the threshold
are settled; the others are computed again in double precision.

A label with many vectors is cut into buckets by signs of further random directions, several times
over, so that the work for a vector does not grow with the label."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm import similarity, words
from tallyloom.llm.scratch import written

#: Standard deviations of the estimate's error that the bound covers.
CONFIDENCE = 4.0
MAX_BITS = 60


@lru_cache(maxsize=4)
def rotation(size: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


@lru_cache(maxsize=4)
def _directions(size: int, n: int) -> np.ndarray:
    return np.random.default_rng([size, n]).standard_normal((size, n))


def tables_for(bits: int, threshold: float, recall: float) -> int:
    """How many times to cut a label by ``bits`` signs so that a pair at ``threshold`` shares a
    bucket at least once with probability ``recall``."""
    together = (1 - np.arccos(threshold) / np.pi) ** bits
    return 1 if together >= 1 else int(np.ceil(np.log(1 - recall) / np.log(1 - together)))


def _bucket_keys(batches: Iterator[pa.RecordBatch], threshold: float, recall: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = batch["embedding"]
        groups, bits = batch["label_group"].to_numpy(), batch["bits"].to_numpy()
        sizes = vectors.value_lengths().to_numpy()
        keys: list = [None] * batch.num_rows
        for size, b in set(zip(sizes.tolist(), bits.tolist())):
            rows = np.flatnonzero((sizes == size) & (bits == b))
            x = np.stack(vectors.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), size).astype(np.float64))
            tables = tables_for(b, threshold, recall)
            key = np.empty((len(rows), tables), np.uint64)
            for t in range(tables):
                signs = x @ _directions(size, t * MAX_BITS + b)[:, :b] > 0 if b else np.zeros((len(rows), 0), bool)
                value = (signs @ (1 << np.arange(b, dtype=np.int64))).astype(np.uint64)
                key[:, t] = words.mix(words.mix(value) + np.uint64(t) ^ groups[rows].view(np.uint64))
            for i, row in zip(rows.tolist(), key.view(np.int64).tolist()):
                keys[i] = row
        yield pa.RecordBatch.from_arrays([batch["item"], pa.array(keys, pa.list_(pa.int64()))], ["item", "keys"])


def encode(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rotated unit vectors, their codes (-1 or 1, scaled to length 1) and correction factors."""
    turned = unit @ rotation(unit.shape[1])
    codes = np.where(turned > 0, 1.0, -1.0) / np.sqrt(unit.shape[1])
    return turned, codes, (turned * codes).sum(1)


def estimate(turned: np.ndarray, codes: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unbiased estimates of the cosines between coded rows and rotated vectors, and each row's
    error bound."""
    error = np.sqrt(np.maximum(1 - factors**2, 0)) / factors / np.sqrt(max(codes.shape[1] - 1, 1))
    return (codes.astype(np.float32) @ turned.astype(np.float32).T) / factors[:, None], CONFIDENCE * error


def close(cell: pa.Table, threshold: float) -> np.ndarray:
    """Which vectors of the cell have a cosine of ``threshold`` at least."""
    lists = cell["embedding"].combine_chunks()
    x = lists.flatten().to_numpy().reshape(len(lists), -1).astype(np.float64)
    unit = x / np.abs(x).max(1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    cosines, bounds = estimate(*encode(unit))
    a, b = np.nonzero(np.triu(cosines + bounds[:, None] >= threshold, 1))
    linked = np.zeros(cosines.shape, bool)
    for start in range(0, len(a), 1 << 18):
        i, j = a[start : start + (1 << 18)], b[start : start + (1 << 18)]
        linked[i, j] = np.einsum("ij,ij->i", unit[i], unit[j]) >= threshold
    return linked


def link_vectors(vectors: DataFrame, threshold: float = 0.93, recall: float = 0.999, bucket: int = 8192, block: int = 2048) -> DataFrame:
    """Link vectors of the same label whose cosine is ``threshold`` at least.

    Reads ``vec_id``, ``embedding`` (array of numbers) and ``label``; returns one row per row:
    ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (smallest vec_id
    reachable by links) and ``kept`` (whether it is that vec_id). A label with more than ``bucket``
    different vectors is searched by buckets of about that size, which find a pair at the
    threshold with probability ``recall``, closer pairs more surely; smaller labels are compared
    whole. Rows with a null label, and vectors that are null, empty or zero or hold null or
    non-finite components, link with nothing; so do vectors of different lengths. Rows that
    repeat count as copies."""
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), "label")
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("embedding", lambda v: v != 0)
    keys = [F.xxhash64(F.lit(seed), "label", F.size("embedding"), "embedding").alias(f"vector_{seed}") for seed in (1, 2)]
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    named = rows.select("vec_id", "usable", *keys)
    items = rows.where("usable").groupBy(*keys, "label", "embedding")
    items = items.agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    items = written(items.withColumn("item", F.monotonically_increasing_id()), "items")
    group = ["label", F.size("embedding").alias("size")]
    sizes = items.groupBy(*group).agg(F.count("*").alias("members"))
    bits = F.greatest(F.lit(0), F.least(F.lit(MAX_BITS), F.ceil(F.log2(F.col("members") / bucket)))).cast("int")
    sizes = written(sizes.select("label", "size", bits.alias("bits")), "labels")
    keyed = (
        items.withColumn("size", F.size("embedding"))
        .join(sizes, ["label", "size"])
        .select("item", "embedding", "bits", F.xxhash64("label", "size").alias("label_group"))
        .mapInArrow(partial(_bucket_keys, threshold=threshold, recall=recall), "item long, keys array<long>")
    )
    found = items.join(similarity.meetings(written(keyed, "keyed")), "item").select("item", "copies", "embedding", "meets")
    linked = similarity.link(found, items, partial(close, threshold=threshold), block)
    names = ["vector_1", "vector_2"]
    classes = items.join(linked, "item", "left").select(
        *names,
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.when(F.col("component").isNull(), F.col("first_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.lit(True).alias("usable"),
    )
    alone = ~F.col("usable")
    return (
        named.join(written(classes, "classes"), [*names, "usable"], "left")
        .withColumn("n_links", F.when(alone, 0).otherwise(F.col("n_links")))
        .withColumn("component_id", F.when(alone, F.col("vec_id")).otherwise(F.col("component_id")))
        .select("vec_id", "n_links", "component_id", F.col("component_id").eqNullSafe(F.col("vec_id")).alias("kept"))
    )
