import os

import corpus_pipeline


def _stage(spark, name, rows, folder="", schema="doc_id long, text string, lang string, source string, n_chars long"):
    docs = spark.createDataFrame(rows, schema)
    found = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    assert name == "tokens" or found.columns == docs.columns
    return sorted(found.collect(), key=str)


def test_stages_drop_what_they_should_and_keep_the_rest(spark, scratch):
    words = lambda n, seed: " ".join(f"w{(seed * 7919 + i * i) % 5003}" for i in range(n))
    rows = [(1, words(80, 1), "en", "a", 5), (2, words(80, 1), "en", "a", 5), (3, words(80, 2), None, "a", None), (4, None, "en", None, None),
            (5, "12 34", "en", "a", 5), (3, words(80, 2), None, "a", None), (None, words(60, 3), "en", "a", 1), (None, words(60, 3), "en", "a", 1)]
    assert [row["doc_id"] for row in _stage(spark, "language", rows)] == [1, 2, 3, 3, None, None]
    assert sorted(str(row["doc_id"]) for row in _stage(spark, "similar", rows)) == ["1", "3", "4", "5", "None", "None"]
    assert len(_stage(spark, "lines", rows)) == len(rows)
    spark.createDataFrame([("x", "begin " + words(80, 2)[50:200])], "item_id string, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    assert sorted(str(row["doc_id"]) for row in _stage(spark, "benchmark", rows, scratch)) == ["1", "2", "4", "5", "None", "None"]
    tokens = _stage(spark, "tokens", rows)
    assert len(tokens) == len(rows) and all(row["decodes"] and len(row["ids"]) == 4 * row["n_tokens"] for row in tokens)


def test_stages_take_an_empty_table(spark, scratch):
    spark.createDataFrame([], "item_id string, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    assert all(not _stage(spark, name, [], scratch) for name, _ in corpus_pipeline.STAGES)


def test_run_passes_documents_through_all_stages(spark, small):
    found = corpus_pipeline.run(spark, small)
    documents = spark.read.parquet(os.path.join(small, "documents.parquet"))
    assert 0.5 * documents.count() < found.count() < documents.count()
    assert found.where("NOT decodes OR n_tokens = 0").isEmpty()
