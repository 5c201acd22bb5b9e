"""Array code against plain loops, on small random texts."""

import os
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tallyloom.llm import byte_cnn, token_counts
from tallyloom.llm.byte_cnn import FILTERS, HALF, HIDDEN, WIDTH, Network


def random_network(rng):
    return Network(rng.normal(0, 0.3, (WIDTH, 256, FILTERS)), rng.normal(0, 0.3, (FILTERS + 1, HIDDEN)), rng.normal(0, 0.3, 2 * HIDDEN + 1))


def plain_probability(network, text):
    def response(at):
        return sum(network.filters[k, text[at + k] if at + k < len(text) else 0] for k in range(WIDTH))

    halves = max(1, -(-len(text) // HALF))
    chunks = []
    for i in range(max(1, halves - 1)):
        peaks = np.max([response(at) for at in range(i * HALF, min((i + 2) * HALF, max(len(text), 1)))], 0)
        chunks.append(np.maximum(np.maximum(peaks, 0) @ network.weights[:-1] + network.weights[-1], 0))
    pooled = np.concatenate([np.max(chunks, 0), np.mean(chunks, 0)])
    return 1 / (1 + np.exp(-(pooled @ network.output[:-1] + network.output[-1])))


def random_texts(rng):
    return ["".join(rng.choice(list("abc é\n"), n)) for n in (0, 1, 3, 127, 128, 129, 256, 257, 700)]


def test_convolution_matches_a_plain_loop():
    rng = np.random.default_rng(1)
    network, texts = random_network(rng), random_texts(rng)
    assert byte_cnn.score_texts(network, pa.array(texts)) == pytest.approx([plain_probability(network, x.encode()) for x in texts], abs=1e-5)


def test_slopes_match_small_steps():
    rng = np.random.default_rng(2)
    network, texts = random_network(rng), [x.encode() for x in random_texts(rng)]
    labels = np.arange(len(texts)) % 2

    def loss():
        p = np.array([plain_probability(network, x) for x in texts])
        return -np.mean(np.log(np.where(labels == 1, p, 1 - p)))

    slopes = byte_cnn._slopes(network, texts, labels)
    places = [(0, (k, ord("a"), 3)) for k in range(WIDTH)] + [(1, (2, 5)), (1, (FILTERS, 1)), (2, (4,)), (2, (HIDDEN + 4,)), (2, (2 * HIDDEN,))]
    for part, at in places:
        before, ends = network[part][at], []
        for step in (1e-5, -1e-5):
            network[part][at] = before + step
            ends.append(loss())
        network[part][at] = before
        assert slopes[part][at] == pytest.approx((ends[0] - ends[1]) / 2e-5, abs=1e-4)


def test_tokens_of_lines_match_a_plain_loop():
    rng = np.random.default_rng(3)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    encoder, _ = token_counts.encoding(ranks)
    texts = ["".join(rng.choice(["the ", "word", "\n", "\n\n", "  ", "é", "漢字", "!"], n)) for n in rng.integers(0, 60, 80)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["doc_id", "text"])
    found = pa.Table.from_batches(token_counts._count(iter([batch]), SimpleNamespace(value=ranks), token_counts.FIRST)).to_pylist()
    for i, text in enumerate(texts):
        data, at, lines = text.encode(), 0, Counter()
        for token in encoder.encode_ordinary(text):
            lines[data[:at].count(b"\n")] += 1
            at += len(encoder.decode_single_token_bytes(token))
        own = {r["section"]: r["n_tokens"] for r in found if r["doc_id"] == i}
        assert {k: n for k, n in own.items() if n} == lines
        assert len(own) == max(1, len(text.splitlines()))
