"""Similarity joins against brute force on small invented rows."""

import numpy as np
import pytest

from tallyloom.llm import embedding_links, ngram_join, similarity


def grams(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(3)
    word = lambda: "w" + str(rng.integers(5000))
    rows = [(1000, None), (1001, ""), (1002, " \t "), (1003, "two words"), (1004, "Two  WORDS"), (None, "no id at all")]
    for group in range(6):
        base = [word() for _ in range(120)]
        for copy in range(8):
            changed = list(base)
            for at in rng.choice(120, copy % 5, replace=False):
                changed[at] = word()
            rows.append((group * 10 + copy, " ".join(changed)))
    return rows + rows[-3:]


def test_near_texts_match_brute_force(spark, texts):
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = ngram_join.join_near_texts(docs, block=5).collect()
    sets = [grams(t) for _, t in texts]
    linked = lambda a, b: bool(a) and bool(b) and len(a & b) >= 0.8 * len(a | b)
    want = [(i, sum(linked(a, b) for k, b in enumerate(sets) if k != n)) for n, ((i, _), a) in enumerate(zip(texts, sets))]
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.n_links)) for r in found)
    ids = {r.doc_id: r.component_id for r in found}
    assert ids[1004] == 1003 and ids[1000] == 1000 and ids[None] is None


def test_pairs_at_the_threshold_are_found(spark):
    rows = []
    for i in range(1000):
        own = [f"w{i}x{k}" for k in range(104)]
        rows += [(2 * i, " ".join(own[:94])), (2 * i + 1, " ".join(own[:84] + own[94:]))]
    assert len(grams(rows[0][1]) & grams(rows[1][1])) == 0.8 * len(grams(rows[0][1]) | grams(rows[1][1]))
    found = ngram_join.join_near_texts(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.where("n_links = 1").count() == len(rows)


def test_one_of_each_group_stays(spark, texts):
    docs = spark.createDataFrame([(*x, "extra") for x in texts], "doc_id long, text string, component string")
    kept = ngram_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    found = ngram_join.join_near_texts(docs)
    groups = found.where("component is not null").select("component").distinct().count()
    assert kept.count() == groups + 3
    assert ngram_join.keep_one_of_each(docs.limit(0)).count() == 0


@pytest.mark.parametrize("bucket", [8192, 20])
def test_vectors_match_brute_force(spark, bucket):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((30, 16))
    rows = [(i, (base[i % 30] + rng.standard_normal(16) * 0.05).tolist(), i % 2) for i in range(150)]
    rows += [(200, rows[0][1], 0), (201, None, 0), (202, [0.0] * 16, 0), (203, [float("nan")] * 16, 0), (204, [1.0, None], 0), (205, rows[0][1], None), (206, [], 1)]
    found = embedding_links.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), bucket=bucket, block=16)
    found = {r.vec_id: r for r in found.collect()}
    good = [(i, np.float32(x).astype(float), label) for i, x, label in rows if label is not None and (i < 201)]
    unit = np.stack([x / np.linalg.norm(x) for _, x, _ in good])
    close = (unit @ unit.T >= 0.93) & (np.equal.outer(*[[x[2] for x in good]] * 2))
    assert {i: found[i].n_links for i, _, _ in good} == {x[0]: int(n) - 1 for x, n in zip(good, close.sum(1))}
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i in range(201, 207))


def test_estimates_are_unbiased_and_bounded():
    rng = np.random.default_rng(5)
    x = rng.standard_normal((400, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    found, bound = embedding_links.estimate(*embedding_links.encode(x))
    error = (found - x @ x.T)[~np.eye(400, dtype=bool)]
    assert abs(error.mean()) < 0.002
    assert (np.abs(error) <= np.repeat(bound, 399)).mean() > 0.999


def test_components_of_chains_and_rings(spark):
    edges = [(i + 1, i) for i in range(0, 20)] + [(40, 30), (50, 40), (30, 50), (61, 60), (61, 61)]
    found = similarity.components(spark.createDataFrame(edges, "item long, head long")).collect()
    assert dict((r[0], r[1]) for r in found) == {**{i: 0 for i in range(21)}, 30: 30, 40: 30, 50: 30, 60: 60, 61: 60}


def test_band_choice_reaches_recall():
    bands, rows = ngram_join.choose_bands(0.8, 0.99, 64)
    assert bands * rows <= 64 and 1 - (1 - 0.8**rows) ** bands >= 0.99
