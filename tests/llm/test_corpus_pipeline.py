"""Stages of the corpus pipeline on small tables."""

import corpus_pipeline


def test_texts_without_labels_stay(spark):
    rows = [(1, "Some words", None), (2, "слово", None), (3, "12 + 3", None), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2]
