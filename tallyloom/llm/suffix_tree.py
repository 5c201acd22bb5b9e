"""Language-model scores from a probabilistic suffix tree over words.

The tree predicts each word of a text, and its end, from the words before it. A context becomes a
state if the corpus has it often enough and its next words are distributed otherwise than after the
next shorter state. The longest state that fits predicts, smoothed by shorter ones, down to the
counts of single words. Words that the corpus lacks are spelled out by a second such tree: it predicts
each byte of a word, learned from the distinct words. Texts are read with A-Z folded.

Contexts are counted level by level: only those that the corpus has ``LEAST`` times are extended, so
nothing that could become a state is left out, and what follows rare contexts is never shuffled.

In the spelling tree a byte with the bytes before it is a window: one 64-bit number, the byte itself
first, then those before it from the nearest on. Clearing its last bytes shortens the context."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm import words
from tallyloom.llm.scratch import to_python, written

#: Words that a context may have.
ORDER = 3
#: Bytes that fill 64 bits together with the next one, and those of them that predict a spelling.
DEPTH = 7
LETTERS = 4
#: Times that the corpus must have a context, however large it is.
LEAST = 64
#: Least divergence (natural logarithm) from the shorter state's distribution.
DIVERGENCE = 0.01
#: Observations that the shorter state's prediction counts for.
PRIOR = 4.0
#: Part of each word's count that is left to words never seen.
DISCOUNT = 0.5
#: Predictions of the tree of words that are sent to every executor: the most frequent. Others are looked up by joins.
SENT = 1 << 23
#: Words of at least 1 / COMMON of all tokens have their counts sent to every executor; there can't
#: be more than COMMON of them.
COMMON = 1 << 21
#: Words whose distinct ones are gathered together before they are shuffled, and those that are scored together
#: beside the model, which leaves less memory.
TOGETHER = 1 << 21
SCORED = 1 << 18
#: Windows or pairs that are counted together before they are shuffled.
COUNTED = 1 << 22
#: Bits of the marks that tell which contexts and words are worth counting.
MARKS = 27
TURN = 17
SPACE, STOP = 32, 10
CONTEXT = (1 << 56) - 1


class Tree(NamedTuple):
    """log10 probability of each byte seen in a state, by window, and what a byte not seen in a state
    loses, by context. Both ascend. A tree of words has runs of words for windows, and what their last
    word gains over its own share of the corpus for probabilities."""

    windows: np.ndarray
    scores: np.ndarray
    states: np.ndarray
    escapes: np.ndarray


def windows(data: np.ndarray, split: words.Words, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """The windows of a slice of ``texts`` texts, and the index of each text's first one. A text's
    first context is the end of another text."""
    empty = np.flatnonzero(np.diff(words.first_words(split.text, texts)) == 0)
    text = np.concatenate([split.text, empty])
    order = np.argsort(text, kind="stable")
    start, end = (np.concatenate([x, np.zeros(len(empty), np.int64)])[order] for x in (split.start, split.end))
    sizes = end - start
    closed = np.cumsum(sizes + 1)
    stream = np.full(DEPTH + closed[-1], SPACE, np.uint8)
    before = np.cumsum(sizes) - sizes
    at = np.arange(sizes.sum())
    letters = words.LOWER[data[at + np.repeat(start - before, sizes)]]
    # Zero stands for no byte, so the control character zero is read as the next one.
    stream[at + np.repeat(DEPTH + closed - sizes - 1 - before, sizes)] = np.maximum(letters, 1)
    stops = closed[np.append(np.diff(text[order]) > 0, True)]
    stream[: DEPTH - 1], stream[DEPTH - 1], stream[DEPTH - 1 + stops] = 0, STOP, STOP
    found = np.ndarray(closed[-1], "<u8", stream, strides=(1,)).copy()
    first = np.append(0, stops[:-1])
    for i in range(DEPTH - 1):
        at = first[first + i < stops] + i
        found[at] &= _mask(i + 1)
    return found, first


def _mask(depth: int) -> np.uint64:
    """Keeps the next byte and ``depth`` bytes of context."""
    return np.uint64((1 << 64) - (1 << 8 * (DEPTH - depth)))


def score_windows(tree: Tree, found: np.ndarray) -> np.ndarray:
    """log10 probability of the next byte of each window."""
    total = np.zeros(len(found))
    left = np.arange(len(total))
    for depth in range(LETTERS, -1, -1):
        full = (found[left] >> np.uint64(8 * (DEPTH - depth))) & np.uint64(255) != 0
        at = left[full]
        keys = found[at] & _mask(depth)
        place, seen = words.holds(tree.windows, keys)
        total[at[seen]] += tree.scores[place[seen]]
        missed = at[~seen]
        state, known = words.holds(tree.states, keys[~seen] & np.uint64(CONTEXT))
        total[missed[known]] += tree.escapes[state[known]]
        left = np.sort(np.concatenate([left[~full], missed]))
    total[left] -= np.log10(256)
    return total


def _window_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[np.ndarray] = []

    def counted() -> pa.RecordBatch:
        distinct, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_counts=True)
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(n.astype(np.int64))], ["window", "n"])

    for batch in batches:
        for _, data, bounds in words.slices(batch["text"]):
            held.append(windows(data, words.split(data, bounds), len(bounds) - 1)[0] & _mask(LETTERS))
            if sum(map(len, held)) >= COUNTED:
                yield counted()
    yield counted()


def _shortened(window: str, depth: int) -> F.Column:
    return F.col(window).bitwiseAND(F.lit(int(_mask(depth).view(np.int64))))


def grow(corpus: DataFrame) -> DataFrame:
    """Learn a spelling tree from every ``text``: per state and byte seen in it ``window``, the ``context`` in
    it, ``p`` (log10 probability) and ``escape`` (what bytes not seen in the state lose)."""
    counts = to_python(corpus.select("text")).mapInArrow(_window_counts, "window long, n long")
    levels = [written(counts.groupBy("window").agg(F.sum("n").alias("n")), "windows")]
    for depth in range(LETTERS - 1, -1, -1):
        shorter = levels[0].groupBy(_shortened("window", depth).alias("window")).agg(F.sum("n").alias("n"))
        levels.insert(0, written(shorter, f"windows_{depth}"))
    states = None
    for depth, level in enumerate(levels):
        context = F.col("window").bitwiseAND(F.lit(CONTEXT))
        same = Window.partitionBy("context")
        full = F.shiftrightunsigned("window", 8 * (DEPTH - depth)).bitwiseAND(F.lit(255)) != 0
        level = level.where(full).withColumn("context", context).withColumn("total", F.sum("n").over(same))
        if depth:
            # What follows a context also follows the shorter one, which is as frequent at least.
            level = level.where(F.col("total") >= LEAST).withColumn("shorter", _shortened("window", depth - 1))
            level = level.join(above.select(F.col("window").alias("shorter"), F.col("p").alias("expected")), "shorter")
        else:
            level = level.withColumn("expected", F.lit(1 / 256))
        share = F.col("n") / F.col("total")
        level = level.withColumn("gain", F.sum(share * F.log(share / F.col("expected"))).over(same))
        state = F.lit(True) if not depth else F.col("gain") >= DIVERGENCE
        smoothed = (F.col("n") + PRIOR * F.col("expected")) / (F.col("total") + PRIOR)
        above = written(
            level.select(
                "window",
                "context",
                state.alias("state"),
                F.when(state, smoothed).otherwise(F.col("expected")).alias("p"),
                F.log10(PRIOR / (F.col("total") + PRIOR)).alias("escape"),
            ),
            f"states_{depth}",
        )
        own = above.where("state").select("window", "context", F.log10("p").cast("float").alias("p"), F.col("escape").cast("float"), F.lit(depth).alias("depth"))
        states = own if states is None else states.union(own)
    return written(states, "states")


def gathered(states: DataFrame) -> Tree:
    """The whole spelling tree as arrays: 12 bytes for each of its predictions. It is learned from distinct
    words and from contexts of at most ``LETTERS`` bytes, so it grows far more slowly than the corpus."""
    return _arrays(states, "window")


def _arrays(states: DataFrame, key: str) -> Tree:
    found = states.select(key, "p").toArrow()
    keys = found[key].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    lost = states.select("context", "escape").distinct().toArrow()
    contexts = lost["context"].to_numpy().view(np.uint64)
    by_context = np.argsort(contexts)
    return Tree(keys[order], found["p"].to_numpy()[order], contexts[by_context], lost["escape"].to_numpy()[by_context])


def spell(tree: Tree, spelled: pa.Array) -> np.ndarray:
    """log10 probability of the spelling of each word, its end included."""
    scores = np.zeros(len(spelled))
    for first, data, bounds in words.slices(spelled):
        found, starts = windows(data, words.split(data, bounds), len(bounds) - 1)
        distinct, at = np.unique(found & _mask(LETTERS), return_inverse=True)
        scores[first : first + len(bounds) - 1] = np.add.reduceat(score_windows(tree, distinct)[at], starts)
    return scores


def tokens(split: words.Words, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashed words of ``texts`` texts, each closed by ``END``, and the place of each in its text."""
    sizes = np.diff(words.first_words(split.text, texts)) + 1
    closed = np.cumsum(sizes)
    is_word = np.ones(closed[-1], bool)
    is_word[closed - 1] = False
    stream = np.full(closed[-1], END)
    stream[is_word] = split.hash
    return stream, np.arange(closed[-1]) - np.repeat(closed - sizes, sizes)


def _turned(x: np.ndarray, by: int) -> np.ndarray:
    return (x << np.uint64(by % 64)) | (x >> np.uint64(-by % 64)) if by % 64 else x


def contexts(stream: np.ndarray, depth: int) -> np.ndarray:
    """One number for the ``depth`` tokens before each token. It also stands for that run of tokens
    where the last of them is the one predicted."""
    found = np.zeros(len(stream), np.uint64)
    for back in range(1, depth + 1):
        found[back:] ^= _turned(stream[:-back], TURN * (back - 1))
    return found


def _joined(context: str, following: str) -> Column:
    """The number of a context with one more token behind it."""
    turned = F.shiftleft(context, TURN).bitwiseOR(F.shiftrightunsigned(context, 64 - TURN))
    return turned.bitwiseXOR(F.col(following))


def _marks(keys: DataFrame) -> np.ndarray:
    """A fixed number of bits, of which those are set that ``keys`` fall on."""
    (name,) = keys.columns
    place = F.shiftrightunsigned(name, 64 - MARKS).bitwiseAND(F.lit(63)).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place)
    found = keys.groupBy(F.shiftrightunsigned(name, 70 - MARKS).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    marks = np.zeros(1 << (MARKS - 6), np.uint64)
    marks[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return marks


def _marked(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys >> np.uint64(64 - MARKS)
    return (marks[(at >> np.uint64(6)).view(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) != 0


def _pair_counts(batches: Iterator[pa.RecordBatch], depth: int, marks: Broadcast) -> Iterator[pa.RecordBatch]:
    """How often each marked context of ``depth`` words has each next token that is marked with the shorter context."""
    frequent, repeated = marks.value
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def counted() -> pa.RecordBatch:
        context, following = (np.concatenate([np.zeros(0, np.uint64), *x]) for x in (zip(*held) if held else ([], [])))
        held.clear()
        _, at, n = np.unique(_turned(context, TURN) ^ following, return_index=True, return_counts=True)
        order = np.argsort(context[at])  # equal contexts side by side take little room in a shuffle
        columns = [context[at][order].view(np.int64), following[at][order].view(np.int64), n[order].astype(np.int64)]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["context", "next", "n"])

    for batch in batches:
        for _, data, bounds in words.slices(batch["text"]):
            stream, place = tokens(words.split(data, bounds), len(bounds) - 1)
            before, shorter = contexts(stream, depth), contexts(stream, depth - 1)
            kept = np.flatnonzero((place >= depth) & _marked(frequent, before))
            kept = kept[_marked(repeated, _turned(shorter[kept], TURN) ^ stream[kept])]
            held.append((before[kept], stream[kept]))
            if sum(len(x[0]) for x in held) >= COUNTED:
                yield counted()
    yield counted()


def grow_words(corpus: DataFrame, vocabulary: DataFrame, total: int) -> DataFrame:
    """Learn the contexts of words from every ``text``: per state and token seen in it more than once
    the ``run`` of both, the ``context``, how often it was seen there (``n``), ``p`` (log10 of what the token
    gains there over its share of the corpus) and ``escape`` (what tokens not seen in the state lose). ``vocabulary`` has the ``hash``,
    ``word`` and count ``n`` of each token, ``total`` is their sum."""
    spark = corpus.sparkSession
    share = ((F.col("n") - DISCOUNT) / (total + 1)).cast("float")
    level = vocabulary.where("n > 1").select(F.col("hash").alias("run"), share.alias("p"), share.alias("own"))
    frequent = vocabulary.where((F.col("n") >= LEAST) & (F.col("word") != ""))
    frequent = frequent.select(F.col("hash").alias("context"), F.col("n").alias("total"), F.lit(0).cast("long").alias("shorter"))
    states = None
    for depth in range(1, ORDER + 1):
        # Tables of contexts are small beside the pairs. Stored, they have a known size, by which Spark broadcasts them or not.
        frequent = written(frequent, f"contexts_{depth}")
        marks = spark.sparkContext.broadcast((_marks(frequent.select("context")), _marks(level.select("run"))))
        pairs = to_python(corpus.select("text")).mapInArrow(partial(_pair_counts, depth=depth, marks=marks), "context long, next long, n long")
        # Pairs are counted where they were read, so a busy context has at most one row for each next word and run.
        pairs = pairs.repartition("context").groupBy("context", "next").agg(F.sum("n").alias("n")).where("n > 1")
        pairs = pairs.join(frequent, "context").select("context", "next", "n", _joined("shorter", "next").alias("below"))
        pairs = pairs.join(level.select(F.col("run").alias("below"), F.col("p").alias("expected"), "own"), "below").drop("below")
        pairs = written(pairs, f"pairs_{depth}")
        marks.destroy()  # every executor has a copy on disk
        # Tokens seen once are left to the shorter state, with as much of the probability as they had.
        sums = pairs.groupBy("context").agg(F.sum("n").alias("again")).join(frequent, "context")
        once = (F.col("total") - F.col("again")).alias("once")
        sums = written(sums.select("*", once, ((once + PRIOR) / (F.col("total") + PRIOR)).alias("left")), f"sums_{depth}")
        # Each occurrence is predicted from the others, so that chance alone makes no state.
        others = F.log((F.col("n") - 1) / (F.col("total") + PRIOR) / F.col("expected") + F.col("left"))
        gains = pairs.join(sums, "context").groupBy("context").agg(F.sum(F.col("n") * others).alias("gain")).join(sums, "context")
        is_state = F.col("gain") + F.col("once") * F.log("left") >= DIVERGENCE * F.col("total")
        judged = written(gains.select("context", "total", "shorter", "left", is_state.alias("state")), f"judged_{depth}")
        smoothed = F.col("n") / (F.col("total") + PRIOR) + F.col("left") * F.col("expected")
        run, p = _joined("context", "next").alias("run"), F.when(F.col("state"), smoothed).otherwise(F.col("expected"))
        found = pairs.join(judged, "context")
        level = found.select(run, p.cast("float").alias("p"), "own")
        own = found.where("state").select(run, "context", "n", F.log10(p / F.col("own")).cast("float").alias("p"), F.log10("left").cast("float").alias("escape"))
        own = written(own, f"states_{depth}")
        states = own if states is None else states.union(own)
        longer = found.where((F.col("n") >= LEAST) & (F.col("next") != 0))
        frequent = longer.select(run.alias("context"), F.col("n").alias("total"), _joined("shorter", "next").alias("shorter"))
    return states


def frequent_part(states: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """The most frequent predictions, ``most`` at most, and all others. Equally frequent ones stay together."""
    often = F.least("n", F.lit(COUNTED)).alias("n")
    sizes = states.groupBy(often).agg(F.count("*").alias("size")).orderBy(F.desc("n")).toArrow()
    fitting = int(np.searchsorted(np.cumsum(sizes["size"].to_numpy()), most, "right"))
    least = sizes["n"][fitting - 1].as_py() if fitting else None
    is_sent = often >= least if fitting else F.lit(False)
    return states.where(is_sent), states.where(~is_sent)


def score_runs(tree: Tree, stream: np.ndarray, place: np.ndarray, marks: tuple | None = None) -> tuple[np.ndarray, np.ndarray]:
    """log10 of what each token gains over its own share of the corpus from the words before it, and
    the depth of context from which on the token must be looked up elsewhere, or 0.

    ``marks`` tell of contexts and runs that may be in the tree although ``tree`` lacks them."""
    total = np.zeros(len(stream))
    left, open_from = np.ones(len(stream), bool), np.zeros(len(stream), np.int64)
    for depth in range(ORDER, 0, -1):
        before = contexts(stream, depth)
        at = np.flatnonzero(left & (place >= depth))
        state, known = words.holds(tree.states, before[at])
        if marks:
            hidden = at[~known][_marked(marks[0], before[at[~known]])]
            open_from[hidden], left[hidden] = depth, False
        at, state = at[known], state[known]
        keys = _turned(before[at], TURN) ^ stream[at]
        run, seen = words.holds(tree.windows, keys)
        total[at[seen]] += tree.scores[run[seen]]
        left[at[seen]] = False
        at, state, keys = at[~seen], state[~seen], keys[~seen]
        if marks:
            hidden = _marked(marks[1], keys)
            open_from[at[hidden]], left[at[hidden]] = depth, False
            at, state = at[~hidden], state[~hidden]
        total[at] += tree.escapes[state]
    return total, open_from


def look_up(runs: DataFrame, states: DataFrame) -> DataFrame:
    """The sum of what ``score_runs`` gives with the whole tree, by ``row``, by joins. ``runs`` has a row for
    each token (``row``, ``place``) and ``depth`` of its context: ``context``, ``run``, and as ``escape`` what
    is lost there, or NaN if that must be looked up too."""
    lost = written(states.select("context", "escape").distinct(), "escapes")
    unknown = runs.where(F.isnan("escape")).drop("escape").join(lost, "context")
    found = runs.where(~F.isnan("escape")).unionByName(unknown).drop("context")
    # Neighbouring tokens of a text are summed where they meet, so that few rows are left to add up.
    found = found.join(states.select("run", "p"), "run", "left").withColumn("part", F.shiftright("place", 16)).repartition("row", "part")
    # The longest context that has seen the token ends the search; longer ones only lose.
    steps = F.reverse(F.array_sort(F.collect_list(F.struct("depth", "p", "escape"))))
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(False).alias("done"))
    step = lambda a, x: F.when(a["done"], a).otherwise(
        F.struct((a["sum"] + F.coalesce(x["p"], x["escape"])).alias("sum"), x["p"].isNotNull().alias("done"))
    )
    found = found.groupBy("row", "part", "place").agg(F.aggregate(steps, start, step, lambda a: a["sum"]).alias("gained"))
    return found.groupBy("row", "part").agg(F.sum("gained").alias("gained")).groupBy("row").agg(F.sum("gained").alias("gained"))


def _words(batches: Iterator[pa.RecordBatch], together: int) -> Iterator[tuple[pa.RecordBatch, int, list]]:
    """Runs of texts with about ``together`` words: the batch, its first row in it, and per slice the
    bytes, the words and the number of words of each text."""
    for batch in batches:
        held, row = [], 0
        column = batch["text"]
        for first, data, bounds in words.slices(column):
            split = words.split(data, bounds)
            held.append((data, split, np.diff(words.first_words(split.text, len(bounds) - 1))))
            end = first + len(bounds) - 1
            if end == len(column) or sum(len(x[1].hash) for x in held) >= together:
                yield batch, row, held
                held, row = [], end


def _vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, _, held in _words(batches, TOGETHER):
        hashes = np.concatenate([x[1].hash for x in held])
        distinct, at, counts = np.unique(hashes, return_index=True, return_counts=True)
        shift = np.cumsum([0, *(len(x[0]) for x in held)])
        start, end = (np.concatenate([x[1][i] + s for x, s in zip(held, shift)])[at] for i in (0, 1))
        spelled = words.gather(words.LOWER[np.concatenate([x[0] for x in held])], np.append(start, 0), np.append(end, 0))
        counts = np.append(counts, sum(len(x[2]) for x in held))
        yield pa.RecordBatch.from_arrays([pa.array(np.append(distinct, END).view(np.int64)), spelled, pa.array(counts)], ["hash", "word", "n"])


#: Stands for the end of a text in the vocabulary, as a word without letters.
END = np.uint64(0)


class Model(NamedTuple):
    """The spelling tree; the most frequent part of the tree of words, and unless that is all of it, marks
    of all contexts and of the other runs; hashes and counts of common words; number of all tokens, distinct ones and ends in the corpus."""

    letters: Tree
    tree: Tree
    marks: tuple[np.ndarray, np.ndarray] | None
    common: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int
    ends: int

    @property
    def unseen(self) -> float:
        """log10 probability of meeting a word that the corpus lacks."""
        return float(np.log10((DISCOUNT * self.distinct + 1) / (self.tokens + 1)))


def _score(batches: Iterator[pa.RecordBatch], model: Broadcast) -> Iterator[pa.RecordBatch]:
    """A row for each text with what is known here, then rows for its other words (``hash``, and as
    ``score`` that of their spelling) and for runs of words that the tree sent here may lack."""
    model = model.value
    next_row = TaskContext.get().partitionId() << 33
    names = ["row", "doc_id", "hash", "context", "run", "place", "depth", "times", "n_words", "known", "base", "score"]
    end = np.log10((model.ends - DISCOUNT) / (model.tokens + 1)) if model.ends else model.unseen - np.log10(256)
    for batch, first, held in _words(batches, SCORED):
        hashes = np.concatenate([x[1].hash for x in held])
        distinct, at, index = np.unique(hashes, return_index=True, return_inverse=True)
        place, is_common = words.holds(model.common, distinct)
        seen = np.where(is_common, model.counts[place] if len(model.counts) else 0, 0)
        sizes = np.concatenate([x[2] for x in held])
        n = len(sizes)
        row = np.arange(next_row, next_row + n)
        next_row += n

        def parts(text: np.ndarray, **own: np.ndarray) -> pa.RecordBatch:
            columns = {"row": row[text], "doc_id": pa.nulls(len(text), batch["doc_id"].type)} | own
            kinds = {"base": pa.float64(), "score": pa.float64()}
            return pa.RecordBatch.from_arrays([pa.array(columns[x]) if x in columns else pa.nulls(len(text), kinds.get(x, pa.int64())) for x in names], names)

        gained, first_text = np.zeros(n), 0
        for data, split, own in held:
            stream, place = tokens(split, len(own))
            starts = np.flatnonzero(place == 0)
            gains, open_from = score_runs(model.tree, stream, place, model.marks)
            gained[first_text : first_text + len(own)] = np.add.reduceat(gains, starts)
            if model.marks:
                text = np.repeat(np.arange(len(own)), own + 1) + first_text
                for depth in range(ORDER, 0, -1):
                    before = contexts(stream, depth)
                    kept = np.flatnonzero(open_from >= depth)
                    kept = kept[_marked(model.marks[0], before[kept])]
                    runs = _turned(before[kept], TURN) ^ stream[kept]
                    state, sent = words.holds(model.tree.states, before[kept])
                    escape = np.full(len(kept), np.nan)
                    escape[sent] = model.tree.escapes[state[sent]]
                    keys = {"context": before[kept].view(np.int64), "run": runs.view(np.int64), "score": escape}
                    yield parts(text[kept], place=place[kept], depth=np.full(len(kept), depth), **keys)
                    # A token that the tree has here isn't looked for in shorter contexts.
                    open_from[kept[words.holds(model.tree.windows, runs)[1]]] = 0
            first_text += len(own)
        text = np.repeat(np.arange(n), sizes)
        share = np.where(is_common, np.log10((np.maximum(seen, 1) - DISCOUNT) / (model.tokens + 1)), 0)
        known, base, score = (np.bincount(text, x[index], n) for x in (is_common, np.log10(seen + 1.0), share))
        # A text's own row carries a hash that no word has, so that it is joined to nothing.
        own = words.mix(row.view(np.uint64) ^ np.uint64(1 << 63)).view(np.int64)
        columns = {"row": row, "doc_id": batch["doc_id"].slice(first, n), "hash": own, "times": np.zeros(n, np.int64)}
        columns |= {"n_words": sizes, "known": known.astype(np.int64), "base": base, "score": score + gained + end}
        columns = [columns.get(x, pa.nulls(n, pa.int64())) for x in names]
        yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in columns], names)
        rare = np.flatnonzero(~is_common)
        shift = np.cumsum([0, *(len(x[0]) for x in held)])
        start, stop = (np.concatenate([x[1][i] + s for x, s in zip(held, shift)])[at[rare]] for i in (0, 1))
        spelled = np.zeros(len(distinct))
        spelled[rare] = spell(model.letters, words.gather(np.concatenate([x[0] for x in held]), start, stop))
        met = np.flatnonzero(~is_common[index])
        pair, times = np.unique(text[met] * np.int64(len(distinct)) + index[met], return_counts=True)
        text, word = np.divmod(pair, max(len(distinct), 1))
        yield parts(text, times=times, hash=distinct[word].view(np.int64), score=spelled[word].astype(np.float32).astype(float))


def score_texts(docs: DataFrame, corpus: DataFrame, sent: int = SENT) -> DataFrame:
    """Score the whole texts of ``docs`` by a tree learned from all texts of ``corpus``.

    Both have ``text``, ``docs`` also ``doc_id``. Returns per row of ``docs``: ``doc_id``,
    ``n_tokens`` (words and one end), ``n_known`` (tokens that the corpus has), ``train_tokens``
    (tokens of the corpus), ``base_score`` (log10 probability of the tokens by their counts plus
    one) and ``score`` (log10 probability of the text's words and its end by the tree). A null text
    counts as empty: it is one end. With an empty corpus all bytes are equally likely. Every
    executor gets the ``sent`` most frequent predictions of the tree; only tokens that may need others are joined to it."""
    spark = docs.sparkSession
    vocabulary = to_python(corpus.select("text")).mapInArrow(_vocabulary, "hash long, word string, n long")
    vocabulary = written(vocabulary.groupBy("hash", "word").agg(F.sum("n").alias("n")), "vocabulary")
    sums = vocabulary.agg(F.sum("n"), F.count("*"), F.sum(F.when(F.col("word") == "", F.col("n")))).first()
    tokens, distinct, ends = (x or 0 for x in sums)
    seen = vocabulary.where("word != ''")
    common = seen.where(F.col("n") >= max(1, -(-tokens // COMMON))).select("hash", "n").toArrow()
    hashes = common["hash"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    letters = gathered(grow(seen.select(F.col("word").alias("text"))))
    states = grow_words(corpus, vocabulary, tokens)
    frequent, others = frequent_part(states, sent)
    tree = _arrays(frequent, "run")
    marks = None if others.isEmpty() else (_marks(states.select("context")), _marks(others.select("run")))
    model = Model(letters, tree, marks, hashes[order], common["n"].to_numpy()[order], tokens, distinct, ends)
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"row long, doc_id {kind}, hash long, context long, run long, place long, depth long, times long, n_words long, known long, base double, score double"
    scored = to_python(docs.select("doc_id", "text")).mapInArrow(partial(_score, model=spark.sparkContext.broadcast(model)), schema)
    if marks:
        scored = written(scored, "scored")
    counted = scored.where("hash is not null").drop("context", "run", "place", "depth").join(seen.select("hash", "n"), "hash", "left")
    is_known = F.col("n").isNotNull()
    share = F.when(is_known, F.log10((F.col("n") - DISCOUNT) / (tokens + 1))).otherwise(F.col("score") + model.unseen)
    sums = counted.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.sum("n_words").alias("n_words"),
        F.sum(F.coalesce("known", F.lit(0)) + F.when(is_known, F.col("times")).otherwise(0)).alias("known"),
        F.sum(F.coalesce("base", F.lit(0.0)) + F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1.0)).alias("base"),
        F.sum(F.when(F.col("times") == 0, F.col("score")).otherwise(F.col("times") * share)).alias("score"),
    )
    if marks:
        gained = written(look_up(scored.where("run is not null").select("row", "place", "depth", "context", "run", F.col("score").alias("escape")), states), "gained")
        sums = sums.join(gained, "row", "left").withColumn("score", F.col("score") + F.coalesce("gained", F.lit(0.0)))
    each = float(np.log10(tokens + distinct + 1.0))
    return sums.select(
        "doc_id",
        (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("known") + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + float(np.log10(ends + 1.0)) - (F.col("n_words") + 1) * each).alias("base_score"),
        "score",
    )
