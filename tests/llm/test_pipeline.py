"""The whole pipeline on a few rows that the test makes up, odd ones among them."""

import numpy as np

import corpus_pipeline


def test_pipeline_keeps_clean_texts(spark, scratch):
    rng = np.random.default_rng(3)
    words = {"xx": "the and of with from that this have which into", "yy": "der und mit von dass nicht eine auch sich wird"}

    def text(lang, size=60):
        return " ".join(x + str(rng.integers(40)) * (rng.random() < 0.5) for x in rng.choice(words[lang].split(), size))

    rows = [(i, text(lang), lang) for i, lang in enumerate(["xx", "yy"] * 20)]
    item = text("xx", 30)
    copied = rows[0][1]
    rows += [(100, copied, "xx"), (101, copied + " again", "xx"), (102, f"{text('xx', 10)} {item} {text('xx', 10)}", "xx")]
    rows += [(200, None, None), (201, "", "xx"), (202, "12 34 !?", None)]
    tables = {
        "documents": spark.createDataFrame([(*r, "web", len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": spark.createDataFrame([], "doc_id long, quality int"),
        "benchmark": spark.createDataFrame([(1, item), (2, None)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{scratch}/{name}.parquet")
    found = [r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()]
    # One of the three copies stays; the benchmark passage and texts without letters go.
    assert len(found) == len(set(found)) and len({0, 100, 101} & set(found)) == 1
    assert set(found) - {0, 100, 101} == set(range(1, 40))
