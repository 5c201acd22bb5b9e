"""Quality classifier: a small convolutional network over the bytes of a text.

Filters of a few bytes run over the whole text. Their maxima in overlapping chunks feed a hidden
layer; its largest and mean activations over all chunks give one probability."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm import samples, words
from tallyloom.llm.scratch import to_python

WIDTH, FILTERS, HIDDEN = 5, 24, 16
#: Chunks are two neighbouring halves; each half but the first and last is in two chunks.
HALF = 128
#: Halves whose responses training holds at once.
TOGETHER = 4096


class Network(NamedTuple):
    filters: np.ndarray  # WIDTH x 256 x FILTERS: what each byte adds at each place
    weights: np.ndarray  # FILTERS + 1 x HIDDEN, last row the bias
    output: np.ndarray  # 2 HIDDEN + 1, last the bias


def respond(filters: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Response of each filter at each byte that has ``WIDTH - 1`` more after it."""
    n = len(data) - WIDTH + 1
    out = np.take(filters[0], data[:n], axis=0)
    for k in range(1, WIDTH):
        out += np.take(filters[k], data[k : n + k], axis=0)
    return out


def _hidden(network: Network, peaks: np.ndarray) -> np.ndarray:
    return np.maximum(np.maximum(peaks, 0) @ network.weights[:-1] + network.weights[-1], 0)


def _probability(network: Network, pooled: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(pooled @ network.output[:-1] + network.output[-1], -30, 30)))


def _halves(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts with zeros between them, start, end and text of each half, and halves of each text."""
    # Zeros after each text keep filters from reaching into the next one.
    n, sizes = len(bounds) - 1, np.diff(bounds)
    starts = bounds[:-1] + np.arange(n) * WIDTH
    padded = np.zeros(len(data) + n * WIDTH, np.uint8)
    padded[np.arange(len(data)) + np.repeat(np.arange(n) * WIDTH, sizes)] = data
    halves = np.maximum(-(-sizes // HALF), 1)
    text = np.repeat(np.arange(n), halves)
    begin = starts[text] + (np.arange(len(text)) - (np.cumsum(halves) - halves)[text]) * HALF
    # Each half ends where the next begins, the last with its text.
    return padded, begin, np.minimum(begin + HALF, starts[text] + np.maximum(sizes[text], 1)), text, halves


def score_texts(network: Network, column: pa.Array) -> np.ndarray:
    """The probability of every text of a column. Neighbours don't influence each other."""
    scores = []
    for _, data, bounds in words.slices(column, 1 << 18):
        padded, begin, end, text, halves = _halves(data, bounds)
        n, edges = len(halves), np.stack([begin, end], 1).ravel()
        peaks = np.maximum.reduceat(np.concatenate([respond(network.filters, padded), np.zeros((1, FILTERS), np.float32)]), edges)[::2]
        pairs = np.append(text[1:] == text[:-1], False)
        peaks[pairs] = np.maximum(peaks[pairs], peaks[1:][pairs[:-1]])
        # The last half is a chunk alone only in a text of one.
        chunk = pairs | (halves[text] == 1)
        hidden, first = _hidden(network, peaks[chunk]), np.searchsorted(text[chunk], np.arange(n))
        mean = np.add.reduceat(hidden, first) / np.maximum(halves - 1, 1)[:, None]
        scores.append(_probability(network, np.concatenate([np.maximum.reduceat(hidden, first), mean], 1)))
    return np.concatenate(scores).astype(np.float64) if scores else np.zeros(0)


def train(texts: list[bytes], labels: np.ndarray, steps: int = 500, batch: int = 48, rate: float = 0.01) -> Network:
    """Fit a network by Adam on whole texts and labels 0 or 1, with as many texts of either label in
    every step."""
    rng = np.random.default_rng(5)
    network = Network(
        rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32),
        np.concatenate([rng.normal(0, 0.3, (FILTERS, HIDDEN)), np.zeros((1, HIDDEN))]).astype(np.float32),
        np.concatenate([rng.normal(0, 0.3, 2 * HIDDEN), [0]]).astype(np.float32),
    )
    moments = [(np.zeros_like(x), np.zeros_like(x)) for x in network]
    sides = [np.flatnonzero(labels == x) for x in (0, 1)]
    for step in range(1, steps + 1):
        rows = np.concatenate([rng.choice(x, batch // 2) for x in sides])
        for value, slope, (mean, square) in zip(network, _slopes(network, [texts[i] for i in rows], labels[rows]), moments):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope**2 - square)
            value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return network


def _peaks(filters: np.ndarray, padded: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Largest response of each filter in each half, and where it is."""
    padded = np.append(padded, np.zeros(HALF + WIDTH, np.uint8))
    peaks, where = np.empty((len(begin), FILTERS), np.float32), np.empty((len(begin), FILTERS), np.int64)
    for i in range(0, len(begin), TOGETHER):
        own = slice(i, i + TOGETHER)
        data = padded[begin[own, None] + np.arange(HALF + WIDTH - 1)]
        response = sum(np.take(filters[k], data[:, k : k + HALF], axis=0) for k in range(WIDTH))
        response[np.arange(HALF) >= (end - begin)[own, None]] = -np.inf
        at = response.argmax(1)
        peaks[own], where[own] = np.take_along_axis(response, at[:, None], 1)[:, 0], at + begin[own, None]
    return peaks, where


def _slopes(network: Network, texts: list[bytes], labels: np.ndarray) -> list[np.ndarray]:
    n = len(texts)
    bounds = np.cumsum([0, *map(len, texts)])
    padded, begin, end, text, halves = _halves(np.frombuffer(b"".join(texts), np.uint8), bounds)
    peaks, where = _peaks(network.filters, padded, begin, end)
    pairs = np.append(text[1:] == text[:-1], False)
    later = pairs[:, None] & (np.roll(peaks, -1, 0) > peaks)
    peaks, where = (np.where(later, np.roll(x, -1, 0), x) for x in (peaks, where))
    chunk = pairs | (halves[text] == 1)
    peaks, where, text = peaks[chunk], where[chunk], text[chunk]
    first, views = np.searchsorted(text, np.arange(n)), np.maximum(halves - 1, 1)[:, None]
    active = np.maximum(peaks, 0)
    hidden = _hidden(network, peaks)
    most = np.maximum.reduceat(hidden, first)
    pooled = np.concatenate([most, np.add.reduceat(hidden, first) / views], 1)
    error = (_probability(network, pooled) - labels) / n
    output = np.append(pooled.T @ error, error.sum())
    back = error[:, None] * network.output[:-1]
    slope = (back[:, HIDDEN:] / views)[text]
    top = np.minimum.reduceat(np.where(hidden == most[text], np.arange(len(text))[:, None], len(text)), first)
    slope[top, np.arange(HIDDEN)] += back[:, :HIDDEN]
    slope *= hidden > 0
    weights = np.concatenate([active.T @ slope, slope.sum(0, keepdims=True)])
    slope = (slope @ network.weights[:-1].T) * (peaks > 0)
    filters = np.zeros((WIDTH, 256, FILTERS), np.float32)
    for k in range(WIDTH):
        cell = padded[where + k].astype(np.int64) * FILTERS + np.arange(FILTERS)
        filters[k] = np.bincount(cell.ravel(), slope.ravel(), 256 * FILTERS).reshape(256, FILTERS)
    return [filters, weights, output]


def learn(docs: DataFrame, labels: DataFrame, per_label: int = 2500) -> Network | None:
    """Fit a network on whole texts of about ``per_label`` rows of each ``label`` (0 or 1) in
    ``labels``, which has one row per ``doc_id``; nothing if one of the two labels is missing."""
    chosen = samples.per_class(labels.where("label in (0, 1)"), "label", "doc_id", per_label)
    # The sample's size is bounded, so it goes to the texts and not the texts to it.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", F.col("label").cast("int").alias("label"))), "doc_id")
    table = rows.withColumn("text", F.coalesce("text", F.lit(""))).toPandas()
    if table["label"].nunique() < 2:
        return None
    table = table.sort_values(["doc_id", "text"])
    return train([x.encode() for x in table["text"]], table["label"].to_numpy(np.float32))


def _score(batches: Iterator[pa.RecordBatch], network: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = pa.array(score_texts(network.value, batch["text"]))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], scores], ["doc_id", "score"])


def _keep(batches: Iterator[pa.RecordBatch], network: Broadcast, least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(pa.array(score_texts(network.value, batch["text"]) >= least))


def score(docs: DataFrame, network: Network | None) -> DataFrame:
    """``doc_id`` and ``score`` of every row: the probability of label 1 for its whole text. A null
    text counts as empty, and an empty one has a score too. Without a network all scores are 1."""
    if network is None:
        return docs.select("doc_id", F.lit(1.0).alias("score"))
    network = docs.sparkSession.sparkContext.broadcast(network)
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double"
    return to_python(docs.select("doc_id", "text")).mapInArrow(partial(_score, network=network), schema)


def of_quality(docs: DataFrame, network: Network | None, least: float = 0.7) -> DataFrame:
    """The rows of ``docs`` with a score of ``least`` at least."""
    if network is None:
        return docs
    network = docs.sparkSession.sparkContext.broadcast(network)
    return to_python(docs).mapInArrow(partial(_keep, network=network, least=least), docs.schema)
