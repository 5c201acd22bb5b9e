"""Scores by the tree of words against a plain loop over the same texts."""

import math
import os
import time
import tracemalloc
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyloom.llm import suffix_tree
from tallyloom.llm.scratch import REMOVE_SHUFFLES, written
from tallyloom.llm.suffix_tree import DISCOUNT, DIVERGENCE, LEAST, ORDER, PRIOR


class PlainTree:
    def __init__(self, texts):
        self.following = defaultdict(Counter)
        for text in texts:
            for i, token in enumerate(text):
                for depth in range(min(i, ORDER) + 1):
                    self.following[text[i - depth : i]][token] += 1
        self.states = {}
        for context in sorted(self.following, key=len):
            seen, total = self.following[context], sum(self.following[context].values())
            if context and total >= LEAST:
                again = {x: n for x, n in seen.items() if n > 1}
                once = total - sum(again.values())
                left = (once + PRIOR) / (total + PRIOR)
                gain = once * math.log(left)
                gain += sum(n * math.log((n - 1) / (total + PRIOR) / self.p(context[1:], x) + left) for x, n in again.items())
                if gain >= DIVERGENCE * total:
                    self.states[context] = {x: n / (total + PRIOR) for x, n in again.items()}, left

    def p(self, context, token):
        if not context:
            return (self.following[()][token] - DISCOUNT) / (sum(self.following[()].values()) + 1)
        shorter = self.p(context[1:], token)
        if context not in self.states:
            return shorter
        seen, left = self.states[context]
        return seen.get(token, 0) + left * shorter


def test_word_contexts_match_a_plain_loop(spark):
    rng = np.random.default_rng(5)

    def text():
        found = [0, 1]
        while len(found) < 40:
            found.append(int(rng.integers(9)) if rng.random() < 0.3 else (3 * found[-1] + found[-2]) % 9)
        return tuple("abcdefghi"[x] for x in found)

    texts = [text() for _ in range(150)]
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(texts)], "doc_id long, text string")
    tree = PlainTree([(*x, "") for x in texts[:120]])
    assert {len(x) for x in tree.states} >= {1, 2}
    found = {r.doc_id: r.score for r in suffix_tree.score_texts(docs, docs.where("doc_id < 120")).collect()}
    for i, words in enumerate(texts):
        closed = (*words, "")
        expected = sum(math.log10(tree.p(closed[max(0, j - ORDER) : j], x)) for j, x in enumerate(closed))
        assert found[i] == pytest.approx(expected, abs=1e-3)


def test_only_tokens_that_need_rare_predictions_are_joined(spark, monkeypatch):
    rng = np.random.default_rng(7)
    texts = [" ".join("abcdefghijkl"[min(11, int(x))] for x in rng.exponential(2, 60)) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    joined, look_up = [], suffix_tree.look_up
    monkeypatch.setattr(suffix_tree, "DIVERGENCE", -1.0)
    monkeypatch.setattr(suffix_tree, "look_up", lambda runs, states: joined.append(runs.count()) or look_up(runs, states))
    whole, part, none = ({r.doc_id: r.score for r in suffix_tree.score_texts(docs, docs, sent=n).collect()} for n in (suffix_tree.SENT, 300, 0))
    assert part == pytest.approx(whole, abs=1e-3) and none == pytest.approx(whole, abs=1e-3)
    assert 0 < joined[0] < joined[1] / 2


def test_spelling_keeps_its_longest_contexts_however_large_the_tree(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "SENT", 1)
    words = spark.createDataFrame([("abcde",), ("xbcdf",)] * LEAST, "text string")
    states = suffix_tree.grow(words)
    tree = suffix_tree.gathered(states)
    assert len(tree.windows) == states.count() > 1
    likely, unlikely = suffix_tree.spell(tree, pa.array(["abcde", "abcdf"]))
    assert likely > unlikely + 1


def test_a_stored_table_leaves_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        files = disk.getAllFiles()
        return {files.apply(i).getName() for i in range(files.size()) if files.apply(i).getName().endswith(".data")}

    before, setting = shuffled(), spark.conf.get(REMOVE_SHUFFLES, None)
    counts = written(spark.range(1000).groupBy((F.col("id") % 7).alias("key")).count(), "counts")
    until = time.time() + 20
    while shuffled() - before and time.time() < until:
        time.sleep(0.1)
    assert not shuffled() - before
    assert counts.count() == 7 and spark.conf.get(REMOVE_SHUFFLES, None) == setting


def test_scoring_keeps_only_the_model_on_disk(spark):
    docs = spark.createDataFrame([(i, "a b c d e") for i in range(100)], "doc_id long, text string")
    folder = spark.sparkContext._temp_dir
    before = set(os.listdir(folder))
    scores = suffix_tree.score_texts(docs, docs)
    assert len(set(os.listdir(folder)) - before) == 1
    assert scores.count() == 100


def test_scoring_a_large_batch_takes_little_memory_beside_the_model(monkeypatch):
    none = np.zeros(0, np.uint64), np.zeros(0, np.float32)
    model = suffix_tree.Model(suffix_tree.Tree(*none, *none), suffix_tree.Tree(*none, *none), None, none[0], np.zeros(0, np.int64), 0, 0, 0)
    text = " ".join(f"w{x}" for x in np.random.default_rng(3).integers(0, 5000, 1000))
    batch = pa.record_batch({"doc_id": pa.array(range(1500)), "text": pa.array([text] * 1500)})
    monkeypatch.setattr(suffix_tree, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    tracemalloc.start()
    try:
        rows = sum(x["doc_id"].is_valid().sum().as_py() for x in suffix_tree._score(iter([batch]), SimpleNamespace(value=model)))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == 1500 and most < 120e6
