"""Terms of sources, vector codes and SentencePiece ids against plain versions. All rows are made up."""

import hashlib
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece

from tallyloom.llm import pieces, queries, source_terms, vector_codes

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
FOLDED = str.maketrans({chr(i): chr(i + 32) for i in range(ord("A"), ord("Z") + 1)})


def plain_comparison(rows, least, top):
    in_docs, in_sources = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = TERM.findall((text or "").translate(FOLDED))
        in_docs[lang or ""].update(set(found))
        in_sources[lang or "", source or ""].update(found)
    for lang, docs in in_docs.items():
        kept = [w for w, n in docs.items() if n >= least]
        share = lambda counts: [1 + 10**9 * (counts[w] + 5) // (sum(counts[x] for x in kept) + 5 * len(kept)) for w in kept]
        own = {source: share(counts) for (x, source), counts in in_sources.items() if x == lang}
        everywhere = share(sum((in_sources[lang, x] for x in own), Counter()))
        for source, p in own.items():
            pairs = {x: sum(abs(a - b) for a, b in zip(p, q)) for x, q in own.items() if x != source}
            over = {w: a - b for w, a, b in zip(kept, p, everywhere) if a > b and in_sources[lang, source][w]}
            for part, found, limit in (("pair", pairs, None), ("term", over, top)):
                for rank, (item, value) in enumerate(sorted(found.items(), key=lambda x: (-x[1], x[0].encode()))[:limit], 1):
                    yield lang, source, part, item, value, rank


def test_source_terms_match_a_plain_count(spark):
    rng = np.random.default_rng(3)
    vocabulary = ["a", "of", "Straße", "Ünder", "prefixes", "prefixed", "PREFIXED", "prefix", "x" * 30, "x" * 31, "x" * 70, "слово", "словарь", "日本語のとても長い文章です", "b1c", "😀"]
    text = lambda: rng.choice([" ", "-", "\n", "_"]).join(rng.choice(vocabulary, rng.integers(0, 12)))
    rows = [(text(), lang, source) for lang, source in zip(rng.choice(["xx", "yy", None, ""], 300), rng.choice(["s", "t", "é", "z", None], 300))]
    rows += [("own own", "xx", "only here"), (None, "xx", "s"), ("alone", "zz", "s"), ("", "zz", "t")] + [("same text again", "yy", "t")] * 9
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, term int")
    for least, top in ((9, 5), (30, 50), (10_000, 5)):
        assert sorted(map(tuple, source_terms.compare_sources(docs, least, top).collect())) == sorted(plain_comparison(rows, least, top))
    assert source_terms.compare_sources(docs.limit(0)).count() == 0


def test_shares_stay_exact_for_huge_counts(spark):
    counts = spark.createDataFrame([(10**12, 3 * 10**12, 7)], "n long, total long, terms long")
    assert counts.select(source_terms.share("n")).first()[0] == 1 + 10**9 * (10**12 + 5) // (3 * 10**12 + 35)


def test_vector_codes_match_plain_means(spark):
    rng = np.random.default_rng(4)
    vectors = np.round(rng.normal(0, 1, (500, 12)), 1)
    vectors[100:200] = vectors[0]
    rows = [(i, [float(y) for y in x], [None, 1, 2][i % 3]) for i, x in enumerate(vectors)]
    odd = [(900, None, 1), (904, [], 2), (901, [math.nan] * 12, 1), (902, [math.inf] * 12, 1), (903, [None] * 12, 2)]
    given = spark.createDataFrame([(*r, "c") for r in rows[::-1] + odd], "vec_id long, embedding array<float>, label int, code string")
    found = vector_codes.compress(given, parts=4, entries=20, rounds=3, scale=32)
    scaled = np.floor(vectors.astype(np.float32).astype(float) * 32).astype(np.int64).reshape(500, 4, 3)
    books = scaled[:20].swapaxes(0, 1).copy()
    for step in range(4):
        distances = np.stack([vector_codes.distances(scaled[:, i, None], books[i]) for i in range(4)], 1)
        code = distances.argmin(2)
        for i, entry in np.ndindex(4, 20):
            own = scaled[code[:, i] == entry, i]
            if step < 3 and len(own):
                books[i, entry] = own.sum(0) // len(own)
    assert (found.codebooks == books).all()
    errors = distances.min(2).sum(1)
    by_label = Counter()
    for (_, _, label), error in zip(rows, errors):
        by_label[label] += error
    want = [(i, label, code[i].tolist(), errors[i], by_label[label]) for i, _, label in rows]
    assert sorted((r.vec_id, r.label, r.code, r.error, r.label_error) for r in vector_codes.with_label_errors(found.vectors).collect()) == want


def test_vectors_that_cannot_be_coded(spark):
    given = spark.createDataFrame([(1, [1.0] * 8, 1), (2, [2.0] * 8, 1)], "vec_id long, embedding array<float>, label int")
    assert vector_codes.with_label_errors(vector_codes.compress(given.limit(0)).vectors).count() == 0
    assert [r.code for r in vector_codes.compress(given, parts=2).vectors.orderBy("vec_id").collect()] == [[0, 0], [1, 1]]
    with pytest.raises(ValueError):
        vector_codes.compress(given, parts=3)


def test_pieces_match_the_tokenizer(spark):
    rng = np.random.default_rng(5)
    parts = [" ", "  ", "▁", "\n", "\t", "the", "The", "und", "ß", "é", "é", "日本語", "😀", "\x00", "<s>", "<0x41>", "12", "​", " ", "�", "x" * 60]
    texts = ["".join(rng.choice(parts, rng.integers(1, 40))) for _ in range(400)] + [None, "", " ", "▁", "   ", "word " * 5000, "ab" * 20_000] + ["same text"] * 9
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    encoder = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    want = [encoder.encode(t or "") for t in texts]
    found = pieces.decode(pieces.encode(docs)).orderBy("doc_id").collect()
    assert [r.ids for r in found] == want
    assert [r.decoded for r in found] == [encoder.decode(ids) if ids else "" for ids in want]
    assert pieces.encode(docs, decoded=True).orderBy("doc_id").collect() == found
    assert pieces.encode(docs.limit(0)).count() == 0


def test_digests_of_ids(spark, tmp_path):
    spark.createDataFrame([(1, "One text"), (2, None)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in queries.piece_digests(spark, str(tmp_path)).collect()}
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    ids = [r.ids for r in pieces.encode(spark.createDataFrame([(1, "One text")], "doc_id long, text string")).collect()][0]
    assert tuple(found[1]) == (1, len(ids), digest(",".join(map(str, ids))), digest("One text"))
    assert tuple(found[2]) == (2, 0, digest(""), digest(""))
