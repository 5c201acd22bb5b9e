"""Similarity joins in bounded cells: candidates that share a key meet in tasks of limited size,
are compared there, and leave counts of links and a spanning forest instead of pairs.

The input holds one row per distinct item:

* ``item`` long, unique;
* ``keys`` array<long>: candidates are the pairs that share a key;
* ``copies`` long: rows that the item stands for;
* ``first_id``: the smallest id among those rows;
* columns that ``compare`` reads.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.scratch import written

Compare = Callable[[pa.Table], Callable[[np.ndarray, np.ndarray], np.ndarray]]


def meetings(items: DataFrame) -> DataFrame:
    """The keys worth comparing: ``item``, ``meets`` array<struct<key, members>>.

    Keys held by one item go, and of keys held by the same set of items one stays."""
    members = items.select("item", F.explode(F.array_distinct("keys")).alias("key"))
    same = [F.bit_xor(F.xxhash64("item", F.lit(seed))).alias(f"members_{seed}") for seed in (1, 2)]
    keys = members.groupBy("key").agg(F.count("*").alias("members"), *same).where("members > 1")
    keys = keys.groupBy("members", "members_1", "members_2").agg(F.min("key").alias("key"))
    # Stored, so that both sides of the join are plain tables, whose large keys Spark splits.
    keys = written(keys.select("key", "members"), "keys")
    return members.join(keys, "key").groupBy("item").agg(F.collect_list(F.struct("key", "members")).alias("meets"))


def cells(items: DataFrame, block: int) -> DataFrame:
    """Deal items with ``meets`` to cells so that any two items that share a key are together in
    one cell of that key.

    The members of a key fall into blocks of about ``block`` items; a cell holds two blocks."""
    blocks = F.ceil(F.col("meet.members") / F.lit(block)).cast("int")
    return (
        items.withColumn("kept_keys", F.sort_array(F.col("meets.key")))
        .withColumn("meet", F.explode("meets"))
        .withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64("item", F.lit(3)), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("key", F.col("meet.key"))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .drop("meets", "meet", "blocks", "other")
    )


def runs(batches: Iterator[pa.RecordBatch], by: list[str]) -> Iterator[pa.Table]:
    """Whole groups of consecutive rows with equal ``by`` columns, also across batches."""
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(batch.schema.get_field_index(c)).to_numpy(zero_copy_only=False) for c in by])
        cuts = [0, *(np.flatnonzero((values[:, 1:] != values[:, :-1]).any(0)) + 1).tolist(), batch.num_rows]
        table = pa.Table.from_batches([batch])
        for start, end in zip(cuts, cuts[1:]):
            if held and not np.array_equal(last, values[:, start]):
                yield pa.concat_tables(held)
                held = []
            last = values[:, start]
            held.append(table.slice(start, end - start))
    if held:
        yield pa.concat_tables(held)


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``n`` nodes reaches over the edges a-b."""
    root = np.arange(n)
    while True:
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if np.array_equal(root, before):
            return root


def _first_shared(kept: np.ndarray, a: np.ndarray, b: np.ndarray, key: int) -> np.ndarray:
    """Whether ``key`` is the smallest key that both items of each pair hold."""
    earlier = np.zeros(len(a), bool)
    for column in kept.T:
        value = column[a]
        earlier |= ((value[:, None] == kept[b]).any(1)) & (value < key)
    return ~earlier


def _compare_cells(batches: Iterator[pa.RecordBatch], compare: Compare) -> Iterator[pa.RecordBatch]:
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for cell in runs(batches, ["key", "low", "high"]):
        n = cell.num_rows
        if n < 2:
            continue
        key, low, high = (cell[c][0].as_py() for c in ("key", "low", "high"))
        cell = cell.take(np.argsort(cell["item"].to_numpy()))
        item, copies, block = (cell[c].to_numpy() for c in ("item", "copies", "block"))
        if low == high:
            linked = np.triu(compare(cell), 1)
        else:
            linked = np.triu(compare(cell) & (block[:, None] != block[None, :]), 1)
        a, b = np.nonzero(linked)
        if not len(a):
            continue
        lists = cell["kept_keys"].combine_chunks()
        sizes = lists.value_lengths().to_numpy()
        kept = np.full((n, sizes.max()), np.iinfo(np.int64).max)
        kept[np.arange(kept.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
        new = _first_shared(kept, a, b, key)
        links = np.bincount(a[new], copies[b[new]], n) + np.bincount(b[new], copies[a[new]], n)
        head = roots(n, a, b)
        use = (links > 0) | (head != np.arange(n))
        found.append((item[use], links[use].astype(np.int64), item[head[use]]))
        if len(found) >= 1000:
            yield _links(found)
            found = []
    if found:
        yield _links(found)


def _links(found: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["item", "links", "head"])


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected edges ``item``-``head``: each item with an edge, and
    the smallest item that it reaches as ``component``.

    Every step hangs neighbours under the smallest node around them, first those above a node,
    then those below, until all hang directly under their component's smallest node."""
    edges = edges.where("item != head").select(F.greatest("item", "head").alias("item"), F.least("item", "head").alias("head"))
    edges = written(edges.distinct(), "edges")
    while not _hangs_directly(edges):
        both = edges.union(edges.select("head", "item"))
        low = both.groupBy("item").agg(F.min("head").alias("low"))
        low = written(low.select("item", F.least("item", "low").alias("low")), "low")
        up = both.where("head > item").join(low, "item").select(F.col("head").alias("item"), F.col("low").alias("head"))
        up = written(up.distinct(), "edges")
        low = written(up.groupBy("item").agg(F.min("head").alias("low")), "low")
        down = up.join(low, "item")
        moved = down.where("head != low").select(F.col("head").alias("item"), F.col("low").alias("head"))
        edges = written(moved.union(low).distinct(), "edges")
    return edges.withColumnRenamed("head", "component").union(edges.select("head", "head").distinct())


def _hangs_directly(edges: DataFrame) -> bool:
    """Whether every item has one head and no head has one itself."""
    nodes = edges.select("item", F.lit(1).alias("heads"), F.lit(0).alias("items"))
    nodes = nodes.union(edges.select("head", F.lit(0), F.lit(1)))
    nodes = nodes.groupBy("item").agg(F.sum("heads").alias("heads"), F.max("items").alias("items"))
    return nodes.where("heads + items > 1").isEmpty()


def link(items: DataFrame, first_ids: DataFrame, compare: Compare, block: int) -> DataFrame:
    """Links and components of ``items`` with ``meets``: ``item``, ``n_links``, ``component`` (its
    smallest item) and ``component_id``. ``first_ids`` is a stored table with ``item`` and
    ``first_id``.

    ``compare`` gets a cell as an Arrow table and returns the square boolean matrix of its linked
    rows. ``n_links`` counts linked rows, copies included; ``component_id`` is the smallest
    ``first_id`` in the component. Items without links to others are left out."""
    dealt = cells(items, block)
    dealt = dealt.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
    found = dealt.mapInArrow(partial(_compare_cells, compare=compare), "item long, links long, head long")
    found = written(found, "links")
    member = written(components(found.select("item", "head")), "components")
    first = member.join(first_ids.select("item", "first_id"), "item").groupBy("component").agg(F.min("first_id").alias("component_id"))
    links = found.groupBy("item").agg(F.sum("links").alias("n_links"))
    return written(links.join(member, "item").join(written(first, "first"), "component"), "linked")
