"""The corpus pipeline over the small tables."""

import os

import corpus_pipeline
from conftest import data_dir
from folioscope.llm.storage import written


def test_stages_keep_clean_documents(spark):
    base = data_dir("odd")
    docs = spark.read.parquet(os.path.join(base, "documents.parquet"))
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, base), "stage")
        assert docs.columns == columns, name
        assert 0.8 * before < docs.count() <= before, name
        before = docs.count()
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, base)
    pairs = tokens.join(docs.select("doc_id", "text"), "doc_id")
    assert pairs.count() >= before and pairs.filter("decoded <> text").count() == 0


def test_documents_stay_if_none_has_a_language_label(spark):
    rows = [(1, "clean text", None, "a", 10), (2, "12 34", None, "a", 5), (3, None, None, "a", 0), (4, "текст", None, "b", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted((r["doc_id"], r["lang"]) for r in kept.collect()) == [(1, None), (4, None)]
