"""Tokens of a document's sections, counted from one encoding of the whole document.

Encoding sections apart would cut tokens at their borders. Here each document is encoded once, the
tokens' places in the text are joined to the sections they fall into, and a token that crosses a
border goes to one section by a stated rule."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tallyloom.llm import words
from tallyloom.llm.scratch import to_python

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Rules for a token that crosses borders: the section of its first byte, or the one that holds
#: most of its bytes, the first of equals.
FIRST, MOST = "first", "most"
RESULT = "doc_id {id}, section int, start long, end long, n_tokens long, n_crossing long"


@lru_cache(maxsize=2)
def encoding(ranks: bytes):
    """The tokenizer of a rank file's content, and the byte length of each token."""
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    sizes = np.zeros(max(table.values()) + 1, np.int64)
    sizes[list(table.values())] = [len(token) for token in table]
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={}), sizes


def section_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sections are lines: the first byte of each text and of what follows each newline."""
    after = np.flatnonzero(data == 10) + 1
    return np.union1d(bounds[:-1], after[~np.isin(after, bounds)])


def attribute(ends: np.ndarray, sizes: np.ndarray, starts: np.ndarray, rule: str) -> tuple[np.ndarray, np.ndarray]:
    """The section of each token, and whether it crosses a border. ``starts`` ascend from 0."""
    first = np.searchsorted(starts, ends - sizes, "right") - 1
    last = np.searchsorted(starts, ends - 1, "right") - 1
    owner = first.copy()
    if rule == MOST:
        borders = np.append(starts, np.iinfo(np.int64).max)
        for t in np.flatnonzero(last > first):
            over = range(first[t], last[t] + 1)
            held = [min(ends[t], borders[s + 1]) - max(ends[t] - sizes[t], borders[s]) for s in over]
            owner[t] = over[int(np.argmax(held))]
    return owner, last > first


def _count(batches: Iterator[pa.RecordBatch], ranks: Broadcast, rule: str) -> Iterator[pa.RecordBatch]:
    encoder, token_sizes = encoding(ranks.value)
    for batch in batches:
        for row, data, bounds in words.slices(batch["text"]):
            texts = [bytes(data[a:b]).decode("utf-8", "replace") for a, b in zip(bounds, bounds[1:])]
            sizes = [token_sizes[encoder.encode_to_numpy(x, disallowed_special=())] for x in texts if x]
            sizes = np.concatenate(sizes) if sizes else np.zeros(0, np.int64)
            filled = np.flatnonzero(np.diff(bounds))
            starts = section_starts(data, np.append(bounds[filled], len(data)))
            owner, crosses = attribute(np.cumsum(sizes), sizes, starts, rule)
            text = filled[np.searchsorted(bounds[filled], starts, "right") - 1] if len(filled) else starts
            # Places in characters: bytes that continue a character don't count.
            chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            ends = np.append(starts[1:], len(data))
            rows = [text, chars[starts] - chars[bounds[text]], chars[ends] - chars[bounds[text]]]
            rows += [np.bincount(owner, minlength=len(starts)), np.bincount(owner[crosses], minlength=len(starts))]
            empty = np.flatnonzero(np.diff(bounds) == 0)
            rows = [np.concatenate([x, y]).astype(np.int64) for x, y in zip(rows, [empty, *[np.zeros(len(empty))] * 4])]
            order = np.argsort(rows[0], kind="stable")
            text, start, end, tokens, crossing = (x[order] for x in rows)
            first = np.searchsorted(text, text)
            section = (np.arange(len(text)) - first).astype(np.int32)
            ids = batch["doc_id"].take(pa.array(row + text))
            yield pa.RecordBatch.from_arrays(
                [ids, *map(pa.array, (section, start, end, tokens, crossing))],
                ["doc_id", "section", "start", "end", "n_tokens", "n_crossing"],
            )


def count_section_tokens(docs: DataFrame, rank_file: str | None = None, rule: str = FIRST) -> DataFrame:
    """Token counts of every line of every document.

    Reads ``doc_id`` and ``text``; returns ``doc_id``, ``section`` (from 0), ``start`` and ``end``
    (characters; a line owns its newline), ``n_tokens`` and ``n_crossing`` (how many of them reach
    into another line). The counts of a document add up to its tokens. Null and empty texts give
    one section without tokens. ``rank_file`` holds the tokenizer's byte-pair ranks; it defaults
    to the English one in the folder that the environment variable TOKENIZER_DIR names. The driver
    reads it and sends it to the executors."""
    if rule not in (FIRST, MOST):
        raise ValueError(f"unknown rule {rule!r}")
    with open(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = RESULT.format(id=docs.schema["doc_id"].dataType.simpleString())
    return to_python(docs.select("doc_id", "text")).mapInArrow(partial(_count, ranks=ranks, rule=rule), schema)
