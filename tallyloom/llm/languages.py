"""Language of every span of a text.

Each word's script narrows the languages it can belong to; byte trigrams score the word for each of
them; a Viterbi pass over the words, with a penalty for switching, labels spans."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm import samples, words
from tallyloom.llm.scratch import to_python

UNKNOWN = "und"
CELLS = 1 << 16
#: Cost of a change of language, in natural logarithms of probability.
SWITCH = 12.0
#: First code points of the ranges that belong to a script, and 0 for what belongs to none.
SCRIPTS = [
    (0x0000, 0), (0x0041, 1), (0x005B, 0), (0x0061, 1), (0x007B, 0), (0x00C0, 1), (0x0370, 2), (0x0400, 3),
    (0x0530, 4), (0x0590, 5), (0x0600, 6), (0x0780, 0), (0x0900, 7), (0x0980, 8), (0x0A00, 9), (0x0B80, 10),
    (0x0C00, 11), (0x0E00, 12), (0x0E80, 13), (0x1000, 14), (0x10A0, 15), (0x1100, 16), (0x1200, 17), (0x13A0, 0),
    (0x1E00, 1), (0x1F00, 2), (0x2000, 0), (0x3040, 18), (0x3100, 0), (0x3400, 19), (0xA000, 0), (0xAC00, 16),
    (0xD7B0, 0), (0xF900, 19), (0xFB00, 0), (0x20000, 19), (0x32000, 0),
]
STARTS, NUMBERS = (np.array(x) for x in zip(*SCRIPTS))
#: Words of consecutive texts that are labelled together.
WORDS = 1 << 19


class Model(NamedTuple):
    """Languages, log probability of each trigram cell, and which scripts each language uses."""

    names: list[str]
    scores: np.ndarray
    scripts: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Which code points are letters; digits, signs and marks of a script are not."""
    return np.array([chr(x).isalpha() for x in range(STARTS[-1])])


def scripts_of(data: np.ndarray) -> np.ndarray:
    """The script of the letter that starts at each byte; 0 for other characters and inside them."""
    out = NUMBERS[np.searchsorted(STARTS, np.arange(128), "right") - 1][np.minimum(data, 127)].astype(np.uint8)
    out[data > 127] = 0
    lead = np.flatnonzero(data >= 0xC0)
    size = np.array([2, 3, 4])[np.searchsorted([0xE0, 0xF0], data[lead], "right")]
    point = data[lead] & (0xFF >> (size + 1))
    for k in range(1, 4):
        more = np.take(data, lead + k, mode="clip") & 0x3F if len(lead) else lead
        point = np.where(k < size, point.astype(np.int64) << 6 | more, point)
    out[lead] = NUMBERS[np.searchsorted(STARTS, point, "right") - 1] * np.take(_letters(), point, mode="clip")
    return out


def trigrams(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The cell of the trigram around each byte, A-Z folded; 0 at white space. Texts don't touch."""
    low = np.where(words.SPACE[data], 32, words.LOWER[data]).astype(np.uint32)
    before, after = np.roll(low, 1), np.roll(low, -1)
    before[bounds[:-1][bounds[:-1] < len(data)]] = 32
    after[bounds[1:][bounds[1:] > 0] - 1] = 32
    cell = ((before * 0x9E37 + low) * 0x85EB + after) * np.uint32(0x9E3779B1) >> np.uint32(16)
    return np.where(low == 32, 0, np.maximum(cell, 1))


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = pc.dictionary_encode(batch["lang"])
        names, lang = langs.dictionary, langs.indices.to_numpy()
        counts = np.zeros((len(names), CELLS + 32), np.int64)
        for first, data, bounds in words.slices(batch["text"]):
            owner = np.repeat(lang[first : first + len(bounds) - 1], np.diff(bounds))
            for value, offset in ((trigrams(data, bounds), 0), (scripts_of(data), CELLS)):
                at, n = np.unique(owner * (CELLS + 32) + offset + value, return_counts=True)
                counts.ravel()[at] += n
        row, cell = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([names.take(pa.array(row)), pa.array(cell), pa.array(counts[row, cell])], ["lang", "cell", "n"])


def learn(docs: DataFrame, per_language: int = 2000) -> Model:
    """Fit a model on whole texts of about ``per_language`` rows of each ``lang``."""
    rows = samples.per_class(docs.select("doc_id", "text", "lang").where("text is not null"), "lang", "doc_id", per_language)
    counts = to_python(rows.select("text", "lang")).mapInArrow(_counts, "lang string, cell long, n long")
    table = counts.groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(table["lang"].unique())
    full = np.zeros((len(names), CELLS + 32))
    full[np.searchsorted(names, table["lang"]) if names else [], table["cell"]] = table["n"]
    grams, scripts = full[:, 1:CELLS] + 0.5, full[:, CELLS:]
    scores = np.zeros((CELLS, len(names)), np.float32)
    scores[1:] = np.log(grams / grams.sum(1, keepdims=True)).T
    scripts[:, 0] = 0
    return Model(names, scores, scripts > 0.01 * scripts.sum(1, keepdims=True))


def best_path(scores: np.ndarray, first: np.ndarray, penalty: float = SWITCH) -> np.ndarray:
    """The best language of each word. ``first`` holds each text's first word; all texts advance
    together, word by word, the longest first."""
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    start, sizes = first[:-1][order], sizes[order]
    steps = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(steps), "left")
    stays = np.ones(scores.shape, bool)
    source = np.zeros(len(scores), np.int16)
    now = np.zeros((len(sizes), scores.shape[1]), np.float32)
    for t, n in enumerate(active):
        at, held = start[:n] + t, now[:n]
        if t:
            best = held.argmax(1)
            top = held[np.arange(n), best][:, None] - penalty
            source[at], stays[at] = best, held >= top
            np.maximum(held, top, out=held)
        held += scores[at]
    path = np.zeros(len(scores), np.int16)
    current = now.argmax(1).astype(np.int16)
    for t in range(steps - 1, -1, -1):
        n = active[t]
        at = start[:n] + t
        path[at] = current[:n]
        current[:n] = np.where(stays[at, current[:n]], current[:n], source[at])
    return path


class Spans(NamedTuple):
    """Labelled words of consecutive texts: ``first`` word of each text; places in characters."""

    row: int
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    letters: np.ndarray
    label: np.ndarray


def _labelled(column: pa.Array, model: Model) -> Iterator[Spans]:
    held: list[tuple] = []
    for row, data, bounds in words.slices(column):
        start, end, text = words.spans(data, bounds)
        first = words.first_words(text, len(bounds) - 1)
        if len(start):
            scripts = scripts_of(data)
            scores = np.add.reduceat(np.take(model.scores, trigrams(data, bounds), axis=0), start)
            letters = np.add.reduceat((scripts > 0).astype(np.int64), start)
            script = np.maximum.reduceat(scripts, start)
            possible = model.scripts[:, script].T
            scores[~possible & possible.any(1, keepdims=True)] -= 1e4
            scores[letters == 0] = 0
        else:
            scores, letters = np.zeros((0, len(model.names)), np.float32), start
        chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        places = (chars[x] - chars[bounds[text]] for x in (start, end))
        held.append((row, first, *(x.astype(np.int32) for x in (*places, letters)), scores))
        if row + len(first) - 1 == len(column) or sum(len(x[5]) for x in held) >= WORDS:
            offsets = np.cumsum([0, *(x[1][-1] for x in held)])
            first = np.concatenate([*(x[1][:-1] + o for x, o in zip(held, offsets)), offsets[-1:]])
            start, end, letters, scores = (np.concatenate([x[i] for x in held]) for i in range(2, 6))
            yield Spans(held[0][0], first, start, end, letters, best_path(scores, first))
            held = []


def _languages(column: pa.Array, model: Model) -> Iterator[tuple[Spans, np.ndarray, np.ndarray]]:
    """Per text the index of its main language, -1 for none, and the share of letters it has."""
    texts = None
    for spans in _labelled(column, model):
        n, size = len(spans.first) - 1, len(model.names)
        text = np.repeat(np.arange(n), np.diff(spans.first))
        held = np.bincount(text * size + spans.label, spans.letters, n * size).reshape(n, size)
        total = held.sum(1)
        best = np.where(total > 0, held.argmax(1), -1)
        for i in np.flatnonzero((total == 0) & (np.diff(spans.first) > 0)):
            # Letters of a script that isn't listed still make a text.
            if any(c.isalpha() for c in column[spans.row + int(i)].as_py()):
                best[i] = 0
        yield spans, best, held.max(1) / np.maximum(total, 1)


def _identify(batches: Iterator[pa.RecordBatch], model: Broadcast) -> Iterator[pa.RecordBatch]:
    names = pa.array([*model.value.names, UNKNOWN])
    for batch in batches:
        for spans, best, share in _languages(batch["text"], model.value):
            text = np.repeat(np.arange(len(best)), np.diff(spans.first))
            new = np.flatnonzero(np.diff(text, prepend=-1) | np.diff(spans.label, prepend=-1))
            new = new[best[text[new]] >= 0]
            last = np.append(new[1:], len(text)) - 1
            last = np.minimum(last, spans.first[text[new] + 1] - 1) if len(new) else last[:0]
            places = [pa.array(x) for x in (spans.start[new].astype(np.int64), spans.end[last].astype(np.int64))]
            runs = pa.StructArray.from_arrays([*places, names.take(pa.array(spans.label[new]))], ["start", "end", "lang"])
            runs = pa.ListArray.from_arrays(np.searchsorted(text[new], np.arange(len(best) + 1)).astype(np.int32), runs)
            ids = batch["doc_id"].slice(spans.row, len(best))
            yield pa.RecordBatch.from_arrays([ids, names.take(pa.array(best % len(names))), pa.array(share), runs], ["doc_id", "lang_pred", "score", "spans"])


def _keep(batches: Iterator[pa.RecordBatch], model: Broadcast, least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = [(best >= 0) & (share >= least) for _, best, share in _languages(batch["text"], model.value)]
        yield batch.filter(pa.array(np.concatenate(keep) if keep else np.zeros(0, bool)))


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Languages of whole texts.

    Reads ``doc_id`` and ``text``; returns per row ``doc_id``, ``lang_pred`` (the language of most
    letters), ``score`` (its share of the letters) and ``spans`` (``start`` and ``end`` in
    characters, ``lang``). Null texts and texts without a letter get ``und``, score 0 and no spans;
    so does every text if the model has no language. Of equal languages the first by name wins."""
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, "
    schema += "spans array<struct<start: long, end: long, lang: string>>"
    if not model.names:
        nothing = [F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.array().cast(schema.split("spans ")[1]).alias("spans")]
        return docs.select("doc_id", *nothing)
    model = docs.sparkSession.sparkContext.broadcast(model)
    return to_python(docs.select("doc_id", "text")).mapInArrow(partial(_identify, model=model), schema)


def in_one_language(docs: DataFrame, model: Model, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose main language has a share of ``least`` of the letters at least.
    A model without languages can't tell, so all rows stay."""
    if not model.names:
        return docs
    model = docs.sparkSession.sparkContext.broadcast(model)
    return to_python(docs).mapInArrow(partial(_keep, model=model, least=least), docs.schema)
