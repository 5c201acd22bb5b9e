"""Operators on single texts: built rows, odd ones included. All texts are made up."""

import itertools
import math
import os
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.llm import byte_cnn, languages, packing, samples, suffix_tree, tiling, token_counts, url_rules, wrappers
from tallyloom.llm.url_rules import Rule

ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "12 34 !?"), (None, "the and of the")]


def test_main_text_of_pages(spark):
    page = "<html><body><nav><a>menu</a></nav><article class='x'><h1>A &amp; B</h1><p>one\n  two<br>three<p>four<div class='comments'>bad</div></article><footer>f</footer>"
    plain = "<body><div class='menu'>m</div><div id='wrap'><div class='head'>Site</div><div class='story'><p>Story {0} told at length {0}</p><p>End {0}</p></div></div>"
    rows = [(1, "http://a.b/x", page), (2, None, None), (3, "http://a.b/y", ""), (4, "http://a.b/x", page)]
    rows += [(10 + i, "http://c.d/", plain.format(i)) for i in range(5)]
    pages = spark.createDataFrame([(*r, "t") for r in rows], "page_id long, url string, html string, text string")
    found = {r.page_id: r.text for r in wrappers.extract(pages).collect()}
    assert found[1] == found[4] == "A & B\none two three\nfour"
    assert found[2] == found[3] == ""
    assert found[12] == "Story 2 told at length 2\nEnd 2"


def own_text(*pages):
    """The main text of the first of a host's pages."""
    wrapper = wrappers.stream(pages[0])
    for page in pages[1:]:
        wrapper = wrappers.align(wrapper, wrappers.stream(page))
    return wrappers.main_text(pages[0], *wrappers.main_part(wrapper))


def test_marked_elements_around_the_content_stay():
    story = "<p>A story told at some length.</p>"
    assert own_text(f"<form id='aspnetForm'><nav>menu</nav>{story}</form>") == "A story told at some length."
    assert own_text(f"<div class='content has-sidebar'><article>{story}</article><div class='comments'>bad</div></div>") == "A story told at some length."
    assert own_text(f"<article class='post no-comments'>{story}</article><footer>f</footer>") == "A story told at some length."


def test_texts_of_a_few_pages_are_no_template(spark):
    page = "<div class='story'><p>Story {0} told at length</p><p>End {0}</p>{1}</div>"
    quote = "<blockquote>A quote</blockquote>"
    pages = [page.format(i, quote if i < 3 else "") for i in range(10)]
    assert own_text(*pages) == "Story 0 told at length\nEnd 0\nA quote"
    rows = [("http://a.b/", x) for x in [*pages, *pages[:1] * 20]]
    found = wrappers.infer(spark.createDataFrame(rows, "host string, html string")).first()
    assert found.template == []
    thrice = "<div class='story'><p>Story {0}</p><p>End {0}</p><blockquote>Again</blockquote><blockquote>Again</blockquote><blockquote>Again</blockquote></div>"
    assert "Again" in own_text(thrice.format(0), "<div class='story'><p>Story 1</p><p>End 1</p></div>")


def test_elements_left_open_hide_nothing():
    texts = lambda html: [x.text for x in wrappers.blocks(html)]
    assert texts("<html><head><title>t</title><style>s</style><body><p>one") == ["one"]
    assert texts("<svg width='1'/><p>one<p>two<svg><text>drawn</text></svg>") == ["one", "two"]
    assert texts("<iframe src='x'><p>one</p><select><p>two") == ["one", "two"]


def test_what_belongs_to_an_article_and_what_does_not():
    assert own_text(*(f"<body><div><h1>Title {i}</h1><p>Text {i} told at some length</p></div></body>" for i in range(5))) == "Title 0\nText 0 told at some length"
    page = "<main><article><h2 class='section-header'>Head</h2><table class='ad-spend'><tr><td>9</table><div class='ad'>buy</div><p>A long story is told.</p></article><div class='latest'>More news</div></main>"
    assert own_text(page) == "Head\n9\nA long story is told."


def test_deep_and_long_pages():
    assert own_text("<div>" * 5000 + "deep" + "</div>" * 5000) == "deep"
    pages = ["".join(f"<h2>Head {i} {n}</h2><p>Text {i} {n}</p>" for n in range(3000)) + end for i, end in ((1, ""), (2, "<ul><li>x</ul>"))]
    start = time.monotonic()
    assert own_text(*pages).count("\n") == 5999
    assert time.monotonic() - start < 20


def test_url_rules_by_trie_and_by_join(spark):
    rules = [Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.net", "/en/x"), Rule("allow", "org", "")]
    urls = ["http://Sub.EXAMPLE.net/en/a?q", "http://example.net/de", "https://example.net/en/xy#f", "http://notexample.net/en/", "ftp://a.org", "nothing", None, "http://net", "://net/"]
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    found = url_rules.judge_urls(pages, rules).orderBy("page_id")
    want = ["example.net/en/", "net/", "example.net/en/x", "net/", "org", None, None, None, "net/"]
    assert [r.rule for r in found.collect()] == want
    joined = url_rules.judge_urls(pages, spark.createDataFrame(rules), trie_rules=1).orderBy("page_id")
    assert found.select(sorted(found.columns)).collect() == joined.select(sorted(found.columns)).collect()


def test_boundaries_are_the_best(spark):
    rng = np.random.default_rng(1)
    longest, counts = np.cumsum(rng.integers(1, 9, 9)), rng.integers(1, 30, 9)
    cost = lambda ends: sum(longest[j - 1] * counts[i:j].sum() for i, j in zip([0, *ends], ends))
    best = min(cost([*x, 9]) for x in itertools.combinations(range(1, 9), 3))
    assert cost(packing.best_boundaries(longest, counts, 4)) == best


def test_batches_keep_every_row_and_the_budget(spark):
    rows = [*ODD, *((i, "w " * (i % 97 * 5)) for i in range(300)), (7, "w " * 5000), (7, "w " * 5000)]
    found = packing.pack(spark.createDataFrame(rows, "doc_id long, text string"), budget=1000, buckets=5).toPandas()
    assert len(found) == len(rows) and found.n_tokens.sum() == sum(len((t or "").split()) for _, t in rows)
    size = found.groupby("batch_id").agg(n=("doc_id", "size"), length=("padded_length", "max"), kinds=("padded_length", "nunique"))
    assert (size.kinds == 1).all() and ((size.n * size.length <= 1000) | (size.n == 1)).all()
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_texts_without_spaces_have_a_length(spark):
    rows = [("two words", 2), ("這是一句話", 5), ("ab 漢字cd", 4), ("สวัสดี", 6), (None, 0), (" ", 0)]
    found = spark.createDataFrame(rows, "text string, n int").select(packing.count_words("text"), "n").collect()
    assert all(a == b for a, b in found)


def test_line_tokens_add_up(spark):
    rows = [*ODD, (1, "One line.\nAnother lïne\n\nlast"), (2, "x" * 3000 + "\n")]
    found = token_counts.count_section_tokens(spark.createDataFrame(rows, "doc_id long, text string")).toPandas()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        encoder, _ = token_counts.encoding(file.read())
    for i, text in rows:
        own = found[found.doc_id.isna() if i is None else found.doc_id == i]
        assert own.n_tokens.sum() == len(encoder.encode_ordinary(text or ""))
        assert own.end.max() == len(text or "")
    ends, sizes, starts = np.array([3, 8]), np.array([3, 5]), np.array([0, 4])
    assert token_counts.attribute(ends, sizes, starts, token_counts.FIRST)[0].tolist() == [0, 0]
    assert token_counts.attribute(ends, sizes, starts, token_counts.MOST)[0].tolist() == [0, 1]


def test_suffix_tree_scores(spark):
    rows = [*ODD, *((i, f"the cat sat on the mat {i} of it") for i in range(60)), (61, "The dog ran")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    corpus = docs.where("doc_id < 50")
    found = {r.doc_id: r for r in suffix_tree.score_texts(docs, corpus).collect()}
    tokens = lambda t: [*(t or "").lower().split(), ""]
    counts = Counter(x for i, t in rows if i is not None and i < 50 for x in tokens(t))
    total = sum(counts.values())
    for i, text in rows:
        own = found[i]
        assert (own.n_tokens, own.n_known, own.train_tokens) == (len(tokens(text)), sum(counts[x] > 0 for x in tokens(text)), total)
        assert own.base_score == pytest.approx(sum(math.log10((counts[x] + 1) / (total + len(counts) + 1)) for x in tokens(text)))
        assert own.score < 0
    assert found[55].score > found[61].score * 3
    assert all(r.n_known == 0 for r in suffix_tree.score_texts(docs, docs.limit(0)).collect())


def test_text_scores_reach_over_words(spark):
    rows = [(i, "a b c d e f g h") for i in range(100)] + [(200, "h c a f b e d g"), (201, "a b c d zebra f"), (202, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    corpus = docs.where("doc_id < 100")
    found, joined = ({r.doc_id: r.score for r in suffix_tree.score_texts(docs, corpus, sent=n).collect()} for n in (suffix_tree.SENT, 0))
    assert found[200] < 5 * found[0] and found[202] < 0
    assert joined == pytest.approx(found, abs=1e-4)
    # Contexts are learned by their count, not by their share of the corpus.
    rare = spark.createDataFrame([("ax k",), ("bx m",)] * 70, "text string")
    common = spark.range(200).select(F.repeat(F.lit("w v "), 10_000).alias("text"))
    third = F.shiftright("context", 32).bitwiseAND(F.lit(255))
    assert suffix_tree.grow(common.union(rare)).where((F.col("depth") == 3) & (third == ord("a"))).count() == 1


def test_reordered_passages_are_found(spark):
    item = "a b c d e f g h i j k l m n o p q r s t"
    halves = item.split()
    moved = " ".join(["x", *halves[10:], "y", "z", *halves[:10], "end"])
    rows = [*ODD, (1, "start " + item.upper()), (2, moved), (3, "a b c d e f other words " * 9), (4, "nothing of it at all"), (1, "start " + item.upper())]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, coverage double")
    items = spark.createDataFrame([(7, item), (7, item), (8, None), (9, "")], "item_id long, text string")
    found = sorted((r.doc_id, r.item_id, r.coverage, r.tiles) for r in tiling.find_passages(docs, items).collect())
    assert found == [(1, 7, 1.0, 1), (1, 7, 1.0, 1), (2, 7, 1.0, 2)]
    assert tiling.without_passages(docs, items).count() == len(rows) - 3
    assert tiling.find_passages(docs, items.limit(0)).count() == 0


def test_short_items_are_found_whole(spark):
    texts = ["so who wrote Hamlet then", "who wrote it", "who wrote hamlet", "who wrote hamlet who wrote hamlet", "by the way", "the way"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "Who wrote Hamlet"), (2, "the way")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in tiling.find_passages(docs, items).collect()) == [(0, 1), (2, 1), (3, 1), (5, 2)]


def test_tiles_do_not_overlap():
    a = np.array([0, 1, 2, 3, 0, 1])
    b = np.array([10, 11, 12, 13, 12, 13])
    assert tiling.tile(a, b, 2) == [(0, 10, 5)]


def test_languages_and_mixed_spans(spark):
    words = {"xx": "the and of with from that", "yy": "der und mit von dass nicht", "zz": "это как что для они"}
    rng = np.random.default_rng(2)
    text = lambda lang, n: " ".join(rng.choice(words[lang].split(), n))
    rows = [(i, text(lang, 30), lang) for i, lang in enumerate(list(words) * 20)] + [(*x, None) for x in ODD]
    mixed = text("xx", 20), text("yy", 25)
    rows.append((500, " ".join(mixed), None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.learn(docs.where("doc_id % 4 != 1"))
    found = {r.doc_id: r for r in languages.identify(docs, model).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows if lang)
    assert all((found[i].lang_pred, found[i].score) == ("und", 0) for i in range(900, 904)) and found[None].lang_pred == "xx"
    spans = [(s.start, s.end, s.lang) for s in found[500].spans]
    assert spans == [(0, len(mixed[0]), "xx"), (len(mixed[0]) + 1, len(" ".join(mixed)), "yy")]
    assert languages.in_one_language(docs, model).count() == len(rows) - 4
    assert languages.identify(docs, languages.learn(docs.limit(0))).where("lang_pred != 'und'").count() == 0


def test_only_letters_tell_a_language(spark):
    rows = [(1, "the and of", "xx"), (2, "مرحبا بكم", "ar"), (3, "١٢٣ ٤٥", None), (4, "× ÷ 12", None), (5, "ß", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in languages.identify(docs, languages.learn(docs)).collect()}
    assert found[3] == found[4] == ("und", 0) and found[5][0] == "xx" and found[2][0] == "ar"
    assert languages.in_one_language(docs, languages.learn(docs.limit(0))).count() == 5


def test_best_path_matches_exhaustive_search():
    rng = np.random.default_rng(6)
    scores = rng.normal(0, 1, (7, 3)).astype(np.float32)
    cost = lambda path: scores[range(7), path].sum() - 1.5 * (np.diff(path) != 0).sum()
    best = max(itertools.product(range(3), repeat=7), key=lambda p: cost(np.array(p)))
    assert languages.best_path(scores, np.array([0, 0, 7, 7]), 1.5).tolist() == list(best)


def test_quality_network_on_held_out_rows(spark):
    rng = np.random.default_rng(8)
    word = lambda: "".join(rng.choice(list("abcdefgh"), 5))
    text = lambda good: " ".join(word() + ("" if good else "!!") for _ in range(rng.integers(5, 200)))
    rows = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(400)] + [(*x, None) for x in ODD]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    network = byte_cnn.learn(docs, docs.select("doc_id", "label").where("doc_id < 300"))
    found = {r.doc_id: r.score for r in byte_cnn.score(docs, network).collect()}
    assert np.mean([(found[i] >= 0.7) == bool(label) for i, _, label in rows[300:400]]) > 0.97
    assert len(found) == len(rows) and all(0 <= x <= 1 for x in found.values())
    assert byte_cnn.of_quality(docs, network).count() == sum(x >= 0.7 for x in found.values())
    assert byte_cnn.learn(docs, docs.limit(0)) is None


def test_one_bad_passage_in_a_long_text_counts():
    import pyarrow as pa

    # Made-up words; a bad text has 40 bad words in a row among some hundred.
    rng = np.random.default_rng(10)
    vocabulary = ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(500)]

    def text(good):
        found = list(rng.choice(vocabulary, rng.integers(400, 700)))
        at = rng.integers(len(found) - 40)
        found[at : at + 40] = [x if good else x[:3] + "!!" for x in found[at : at + 40]]
        return " ".join(found)

    labels = np.arange(400) % 2
    texts = [text(x) for x in labels]
    network = byte_cnn.train([x.encode() for x in texts[:300]], labels[:300].astype(np.float32))
    scores = byte_cnn.score_texts(network, pa.array(texts[300:]))
    assert np.mean((scores >= 0.7) == labels[300:]) > 0.95


def test_scores_do_not_depend_on_neighbours():
    import pyarrow as pa

    rng = np.random.default_rng(9)
    network = byte_cnn.train([rng.bytes(1024) for _ in range(20)], np.arange(20) % 2, steps=2)
    texts = ["", "a", "ab " * 43, "x" * 128, "y" * 129, "zz " * 300, None]
    alone = [byte_cnn.score_texts(network, pa.array([t], pa.string()))[0] for t in texts]
    assert np.allclose(byte_cnn.score_texts(network, pa.array(texts)), alone, atol=1e-5)


def test_samples_are_bounded_and_repeatable(spark):
    rows = spark.range(5000).select(F.col("id").alias("doc_id"), (F.col("id") % 10 == 0).cast("int").alias("label"))
    first, second = (samples.per_class(rows, "label", "doc_id", 400).toPandas() for _ in range(2))
    assert sorted(first.doc_id) == sorted(second.doc_id) and (first.label.value_counts() < 500).all()
