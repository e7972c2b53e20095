"""The whole way from documents to packed sequences."""

import numpy as np

import corpus_pipeline


def test_stages_keep_columns_and_take_odd_rows(spark, scratch):
    """Texts are made up: good prose, copies of it, and lines of symbols as junk."""
    rng = np.random.default_rng(2)
    words = ["river", "walked", "stone", "under", "the", "and", "quiet", "garden", "light", "of"]

    def prose(seed):
        own = np.random.default_rng(seed)
        return "\n".join(" ".join(own.choice(words, 12)) + f" {seed}-{i}" for i in range(8))

    texts = {i: prose(i) if i % 3 else "$$$ || ###\n" * int(rng.integers(3, 9)) for i in range(120)}
    texts |= {200: texts[1], 201: None, 202: "", 203: f"new start\n{texts[2]}\nnew end"}
    rows = [(i, t, "en", None, len(t or "")) for i, t in texts.items()]
    docs = spark.createDataFrame([*rows, rows[1]], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i % 3 > 0), 0) for i in range(100)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    kept = spark.read.parquet(f"{scratch}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch).checkpoint()
        assert kept.columns == docs.columns
        seen[name] = {r.doc_id: r for r in kept.collect()}
        assert all(r.n_chars == len(r.text) for r in seen[name].values() if r.text)
    good = {i for i in range(120) if i % 3}
    assert good <= seen["quality classifier"].keys() and not seen["quality classifier"].keys() & (set(range(120)) - good)
    assert seen["line dedup"][200].text == "" and seen["line dedup"][203].text == "new start\nnew end"
    assert good <= seen["substring dedup"].keys()
    assert all(seen["substring dedup"][i].text == texts[i] for i in good)

    pieces = corpus_pipeline.run(spark, scratch).collect()
    assert good <= {p.doc_id for p in pieces}


def test_texts_that_share_an_id_stay_apart(spark, scratch):
    texts = [(1, "a river runs under the old stone bridge"), (1, "nobody had seen the garden in that light"), (2, "A river runs under the old stone bridge")]
    docs = spark.createDataFrame([*texts, texts[0], (None, texts[0][1])], "doc_id bigint, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, scratch)
    assert sorted(((r.doc_id or 0, r.text) for r in kept.collect())) == [(0, texts[0][1]), *texts[:2]]
