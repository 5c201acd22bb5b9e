"""How the wording of each source differs from that of the other sources of its language.

Only terms that enough documents of a language hold are compared. Most terms are too rare, so they are
found by their first bytes, level by level: documents are counted for each prefix, terms with a prefix in
too few documents are left out of the next level, and each level's prefixes are twice as long. A term that
a level's prefix covers whole is counted itself, by source. The search ends with the last prefix that is
frequent enough.

A share is smoothed and kept as an integer, so results are the same however rows are dealt out."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm import words
from tallyloom.llm.scratch import to_python, written

#: Bytes of the first level's prefixes.
SHORTEST = 6
#: Prefixes that go on are sent as a table of 2 ** CELLS bits. Two in one cell only let more terms on.
CELLS = 24
#: Shares are counted in billionths; each term counts as seen SMOOTH times more.
WHOLE, SMOOTH = 1_000_000_000, 5
#: Shares that are compared together: sources times terms.
TOGETHER = 1 << 21
#: Bytes of text whose terms are counted together.
COUNTED = 1 << 22

#: Terms are runs of ASCII letters and bytes from 0x80 on.
BETWEEN = np.ones(256, bool)
BETWEEN[0x80:] = BETWEEN[ord("A") : ord("Z") + 1] = BETWEEN[ord("a") : ord("z") + 1] = False


def _salts(langs: pa.Array) -> np.ndarray:
    """A 64-bit number for each language."""
    digests = (hashlib.blake2b(x.encode(), digest_size=8).digest() for x in langs.to_pylist())
    return np.frombuffer(b"".join(digests), "<u8")


def _counted(key: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each distinct key one of its places, in how many texts it stands, and how often. ``text`` ascends."""
    order = np.argsort(key, kind="stable")
    new = np.append(True, np.diff(key[order]) != 0)[: len(key)]
    first = np.flatnonzero(new)
    texts = np.add.reduceat(new | np.append(True, np.diff(text[order]) != 0)[: len(key)], first, dtype=np.int64) if len(key) else first
    return order[first], texts, np.diff(np.append(first, len(key)))


def _level(batches: Iterator[pa.RecordBatch], shorter: int, length: int, alive: Broadcast | None) -> Iterator[pa.RecordBatch]:
    """Counts of terms of more than ``shorter`` and up to ``length`` bytes, and of the prefixes of longer ones."""
    cells = np.unpackbits(alive.value).view(bool) if alive else None
    for batch in batches:
        lang, source = (pc.fill_null(batch[x].cast(pa.string()), "").dictionary_encode() for x in ("lang", "source"))
        langs, sources = (x.indices.to_numpy().astype(np.int64) for x in (lang, source))
        salts = _salts(lang.dictionary)
        for row, data, bounds in words.slices(batch["text"], COUNTED):
            start, end, text = words.spans(data, bounds, BETWEEN)
            lowered = words.LOWER[data]
            hashes = words.RangeHashes(lowered)
            long = end - start > shorter
            start, end, text = start[long], end[long], text[long]
            salt = salts[langs[row + text]]
            if cells is not None:
                on = cells[words.mix(hashes(start, start + shorter) ^ salt) >> np.uint64(64 - CELLS)]
                start, end, text, salt = start[on], end[on], text[on], salt[on]
            prefix = words.mix(hashes(start, np.minimum(end, start + length)) ^ salt)
            whole = end - start <= length
            # Terms are counted by source, prefixes are not.
            of_source = words.mix(prefix[whole] + sources[row + text[whole]].astype(np.uint64))
            at, texts, times = _counted(of_source, text[whole])
            at = np.flatnonzero(whole)[at]
            rows = pa.array(row + text[at])
            terms = words.gather(lowered, start[at], end[at])
            columns = [lang.take(rows).dictionary_decode(), source.take(rows).dictionary_decode(), terms, pa.nulls(len(at), pa.int64()), pa.array(texts), pa.array(times)]
            yield pa.RecordBatch.from_arrays(columns, NAMES)
            at, texts, times = _counted(prefix[~whole], text[~whole])
            none = pa.nulls(len(at), pa.string())
            columns = [none, none, none, pa.array(prefix[~whole][at].view(np.int64)), pa.array(texts), pa.array(times)]
            yield pa.RecordBatch.from_arrays(columns, NAMES)


NAMES = ["lang", "source", "term", "prefix", "docs", "n"]


def frequent_terms(docs: DataFrame, least: int) -> DataFrame:
    """Terms in at least ``least`` documents of their language: ``lang``, ``term``, and for each source that
    has it ``source`` and ``n``, how often it stands there."""
    spark = docs.sparkSession
    texts = to_python(docs.select("text", "lang", "source"))
    levels, shorter, length, alive = [], 0, SHORTEST, None
    while True:
        counts = texts.mapInArrow(partial(_level, shorter=shorter, length=length, alive=alive), "lang string, source string, term string, prefix long, docs long, n long")
        counts = written(counts.groupBy("lang", "source", "term", "prefix").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n")), f"terms_{length}")
        levels.append(counts.where("term is not null").drop("prefix"))
        cell = F.shiftrightunsigned("prefix", 64 - CELLS).cast("int")
        going_on = counts.where("prefix is not null").where(F.col("docs") >= least).select(cell.alias("cell")).distinct().toArrow()["cell"].to_numpy()
        if not len(going_on):
            break
        bits = np.zeros(1 << CELLS, bool)
        bits[going_on] = True
        alive = spark.sparkContext.broadcast(np.packbits(bits))
        shorter, length = length, 2 * length
    terms = reduce(DataFrame.union, levels)
    kept = terms.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least).drop("docs")
    return written(terms.drop("docs").join(kept, ["lang", "term"]), "frequent_terms")


def share(times: Column | str, total: str = "total", terms: str = "terms") -> Column:
    """The smoothed share of a term that stands ``times`` times among ``total``, with ``terms`` different ones."""
    exact = lambda x: (F.col(x) if isinstance(x, str) else x).cast("decimal(20,0)")
    parts = F.lit(WHOLE).cast("decimal(10,0)") * (exact(times) + SMOOTH)
    return 1 + F.call_function("div", parts, exact(total) + SMOOTH * exact(terms))


def _differences(key: tuple, shares: pa.Table, groups: pa.Table) -> pa.Table:
    """Summed differences between all sources of a language over some of its terms."""
    lang, block = (x.as_py() for x in key)
    source = groups["source"].combine_chunks()
    absent = groups["absent"].to_numpy()
    term = shares["term"].combine_chunks().dictionary_encode()
    table = np.repeat(absent[:, None], len(term.dictionary), 1)
    table[pc.index_in(shares["source"].combine_chunks(), source).to_numpy(zero_copy_only=False), term.indices.to_numpy()] = shares["p"].to_numpy()
    sums = np.stack([np.abs(table - own).sum(1) for own in table])
    one, other = np.nonzero(~np.eye(len(source), dtype=bool))
    columns = [pa.array([lang] * len(one), pa.string()), source.take(pa.array(one)), source.take(pa.array(other)), pa.array(sums[one, other])]
    return pa.Table.from_arrays(columns, ["lang", "source", "item", "value"])


def compare_sources(docs: DataFrame, least: int = 30, top: int = 50) -> DataFrame:
    """Differences between the sources of each language, in billionths of all its frequent terms.

    Reads ``text``, ``lang`` and ``source``, nulls as ''. Terms are runs of ASCII letters (A-Z folded) and other
    characters from U+0080 on; those in at least ``least`` documents of a language count. Returns ``lang``,
    ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1 in each source and part, greatest value first,
    equals by item). Part 'pair': every other source of the language and how far its shares are from this
    source's, summed over all terms. Part 'term': the ``top`` terms that this source uses more than the whole
    language does, and by how much. The pairs of a language's sources, which are the result, are compared
    in blocks of terms. Repeated rows count as documents of their own; no documents give no rows."""
    named = [F.coalesce(F.col(x).cast("string"), F.lit("")).alias(x) for x in ("lang", "source")]
    terms = frequent_terms(docs, least)
    kinds = terms.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("lang_total"))
    totals = terms.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select(*named).distinct().join(totals, ["lang", "source"], "left").join(kinds, "lang", "left")
    groups = written(groups.na.fill(0, ["total", "terms", "lang_total"]), "groups")
    size = groups.groupBy("lang").agg(F.count("*").alias("sources"))
    blocks = groups.join(size, "lang").withColumn("blocks", F.ceil(F.col("terms") * F.col("sources") / TOGETHER).cast("int") + 1)
    # Without terms there is nothing to divide by, and nothing to compare.
    absent = F.when(F.col("terms") > 0, share(F.lit(0))).otherwise(0).alias("absent")
    sides = blocks.select("lang", "source", absent, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    own = terms.join(blocks, ["lang", "source"]).withColumn("p", share("n"))
    dealt = own.select("lang", "source", "term", "p", F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int").alias("block"))
    pairs = dealt.groupBy("lang", "block").cogroup(sides.groupBy("lang", "block"))
    pairs = pairs.applyInArrow(_differences, "lang string, source string, item string, value long").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    everywhere = terms.groupBy("lang", "term").agg(F.sum("n").alias("everywhere"))
    over = own.join(everywhere, ["lang", "term"]).withColumn("value", F.col("p") - share("everywhere", "lang_total"))
    over = over.where("value > 0").select("lang", "source", F.col("term").alias("item"), "value")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs, over = (x.withColumn("rank", F.row_number().over(order)) for x in (pairs, over))
    parts = [x.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank") for part, x in (("pair", pairs), ("term", over.where(F.col("rank") <= top)))]
    return parts[0].union(parts[1])
