"""SentencePiece ids of whole texts, from a table of distinct words.

Pieces that never reach over a word's start can't be merged across it either, so a text's ids are
those of its words, each with the white space markers before it, one after another. Words that are
common in the corpus are segmented once and sent to every executor; a slice of texts looks its words
up there by hash, segments each of its other words once, and puts the ids back by position."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm import words
from tallyloom.llm.scratch import to_python, written

MARKER = "▁"
#: Words of at least 1 / COMMON of all words are sent to every executor; there can't be more of them.
COMMON = 1 << 20
#: Longer words hardly repeat and aren't counted.
LONGEST = 48
#: Bytes of text whose words are counted together.
COUNTED = 1 << 22
#: Rows that are decoded together.
DECODED = 256


class Table(NamedTuple):
    """Hashes of words, ascending, and their ids one after another with their bounds."""

    hashes: np.ndarray
    bounds: np.ndarray
    ids: np.ndarray


@lru_cache(maxsize=2)
def model(content: bytes):
    """The tokenizer of a model file's content, and whether its texts fall apart into words: it
    only marks spaces, and no piece has a marker after another character."""
    import sentencepiece

    found = sentencepiece.SentencePieceProcessor(model_proto=content)
    # Made-up text with what other models would change: repeated spaces, compatibility forms, tabs.
    probe = " a  ﬁ\t①​ Ａ "
    marks_only = found.normalize(probe) == MARKER + probe.replace(" ", MARKER)
    pieces = [found.id_to_piece(i) for i in range(found.get_piece_size())]
    return found, marks_only and not any(MARKER in x.lstrip(MARKER) for x in pieces)


def segment(encoder, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of words without their first marker, one after another, and their bounds."""
    # The encoder puts a marker before any text but the empty one.
    lone = [encoder.piece_to_id(MARKER)]
    found = [ids if text else lone for text, ids in zip(texts, encoder.encode(texts, num_threads=1))]
    bounds = np.cumsum([0, *map(len, found)])
    return bounds, np.fromiter((i for ids in found for i in ids), np.int32, bounds[-1])


def marked_words(column: pa.Array, limit: int = words.SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of texts with a space put before each filled text: the first text's index, the bytes,
    the start of each word (the first of its spaces, and the end of all), and the words of each text."""
    column = pc.replace_substring(column.cast(pa.large_string()), MARKER, " ")
    for row, data, bounds in words.slices(column, limit):
        filled = bounds[:-1][np.diff(bounds) > 0]
        data = np.insert(data, filled, 32)
        space = np.concatenate([[False], data == 32])
        starts = space[1:] & ~space[:-1]
        starts[filled + np.arange(len(filled))] = True
        starts = np.append(np.flatnonzero(starts), len(data))
        marked = bounds + np.searchsorted(filled, bounds)
        yield row, data, starts, np.diff(np.searchsorted(starts, marked))


def _strings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    return words.gather(data, start + 1, end)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, data, starts, _ in marked_words(batch["text"], COUNTED):
            start, end = starts[:-1], starts[1:]
            _, at, n = np.unique(words.RangeHashes(data)(start, end), return_index=True, return_counts=True)
            # A word that stands alone among so many isn't common.
            some = (n > 1) & (end[at] - start[at] <= LONGEST)
            at = at[some]
            yield pa.RecordBatch.from_arrays([_strings(data, start[at], end[at]), pa.array(n[some])], ["word", "n"])


def _runs(first: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of runs given by first index and length, one after another, and where each run begins."""
    bounds = np.concatenate([[0], np.cumsum(length)])
    return np.arange(bounds[-1]) + np.repeat(first - bounds[:-1], length), bounds


def _encode_slices(batch: pa.RecordBatch, encoder, table: Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each slice of texts the first one's index, their ids and the bounds of each text's ids."""
    for row, data, starts, sizes in marked_words(batch["text"]):
        start, end = starts[:-1], starts[1:]
        distinct, at, place = np.unique(words.RangeHashes(data)(start, end), return_index=True, return_inverse=True)
        known, found = words.holds(table.hashes, distinct)
        known, missed = known[found], at[~found]
        listed, bounds = _runs(table.bounds[known], np.diff(table.bounds)[known])
        own_bounds, own = segment(encoder, _strings(data, start[missed], end[missed]).to_pylist())
        ids = np.concatenate([table.ids[listed], own])
        first, length = np.empty((2, len(distinct)), np.int64)
        first[found], length[found] = bounds[:-1], np.diff(bounds)
        first[~found], length[~found] = own_bounds[:-1] + bounds[-1], np.diff(own_bounds)
        by_position, bounds = _runs(first[place], length[place])
        yield row, ids[by_position], bounds[np.concatenate([[0], np.cumsum(sizes)])]


def _encode(batches: Iterator[pa.RecordBatch], content: Broadcast, table: Broadcast) -> Iterator[pa.RecordBatch]:
    encoder, _ = model(content.value)
    for batch in batches:
        for row, ids, bounds in _encode_slices(batch, encoder, table.value):
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(row, len(lists)), lists], ["doc_id", "ids"])


def _encode_whole(batches: Iterator[pa.RecordBatch], content: Broadcast) -> Iterator[pa.RecordBatch]:
    encoder, _ = model(content.value)
    for batch in batches:
        for row, data, bounds in words.slices(batch["text"]):
            texts = [bytes(data[a:b]).decode("utf-8", "replace") for a, b in zip(bounds, bounds[1:])]
            lists = pa.array(encoder.encode(texts, num_threads=1), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(row, len(lists)), lists], ["doc_id", "ids"])


def _decode(batches: Iterator[pa.RecordBatch], content: Broadcast) -> Iterator[pa.RecordBatch]:
    encoder, _ = model(content.value)
    for batch in batches:
        for row in range(0, len(batch), DECODED):
            part = batch.slice(row, DECODED)
            texts = [encoder.decode(ids) if ids else "" for ids in part["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])


def _encode_and_decode(batches: Iterator[pa.RecordBatch], encoding, content: Broadcast) -> Iterator[pa.RecordBatch]:
    return _decode(encoding(batches), content)


def _content(df: DataFrame, model_file: str | None) -> Broadcast:
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def common_words(docs: DataFrame, encoder) -> Table:
    """The words that ``docs`` have most often, segmented once."""
    counts = to_python(docs.select("text")).mapInArrow(_count, "word string, n long")
    counts = written(counts.groupBy("word").agg(F.sum("n").alias("n")), "words")
    total = counts.agg(F.sum("n")).first()[0] or 0
    common = counts.where(F.col("n") >= max(1, -(-total // COMMON))).select("word").toArrow()["word"].combine_chunks()
    column = pc.utf8_replace_slice(common.cast(pa.large_string()), start=0, stop=0, replacement=" ")
    hashes, lists = [np.zeros(0, np.uint64)], segment(encoder, common.to_pylist())
    for _, data, bounds in words.slices(column):
        hashes.append(words.RangeHashes(data)(bounds[:-1], bounds[1:]))
    hashes = np.concatenate(hashes)
    order = np.argsort(hashes)
    at, bounds = _runs(lists[0][:-1][order], np.diff(lists[0])[order])
    return Table(hashes[order], bounds, lists[1][at])


def encode(docs: DataFrame, model_file: str | None = None, decoded: bool = False) -> DataFrame:
    """The ids of every whole text: ``doc_id`` and ``ids``, without begin or end ids, and if ``decoded`` is set
    the text that they give, as ``decode`` adds it, but from the same worker.

    Reads ``doc_id`` and ``text``; a null or empty text has no ids. Repeated rows stay. The driver reads
    ``model_file``, which defaults to the one in the folder that the environment variable
    TOKENIZER_DIR names, and sends it to the executors. A model that changes more than spaces, or
    has pieces that reach over them, gets its texts whole."""
    content = _content(docs, model_file)
    encoder, separable = model(content.value)
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>"
    texts = to_python(docs.select("doc_id", "text"))
    if separable:
        table = docs.sparkSession.sparkContext.broadcast(common_words(docs, encoder))
        encoding = partial(_encode, content=content, table=table)
    else:
        encoding = partial(_encode_whole, content=content)
    if decoded:
        return texts.mapInArrow(partial(_encode_and_decode, encoding=encoding, content=content), f"{schema}, decoded string")
    return texts.mapInArrow(encoding, schema)


def decode(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """Add ``decoded``, the text of each row's ``ids``; null and empty ids give an empty text."""
    content = _content(encoded, model_file)
    schema = encoded.select("*", F.lit("").alias("decoded")).schema
    return to_python(encoded).mapInArrow(partial(_decode, content=content), schema)
