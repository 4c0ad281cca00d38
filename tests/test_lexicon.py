"""Keyword counts, polarity and stemmed texts against plain versions."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loom.functions.columns import tokens
from loom.operators.lexicon import phrase_columns, text_polarity
from loom.plans import corpora

TEXTS = ["The end of\nthe road, of the... THE!", "de la de la a de la", None, "", "la la la la", "Über der Straße",
         "of a the x"]


def test_phrase_counts_match_plain_count(spark):
    phrases = ["the", "of the", "la la la", "Straße", "de la de"]
    table = spark.createDataFrame(list(enumerate(TEXTS)), "id int, text string")
    got = phrase_columns(table, "text", phrases).drop("text").collect()
    for row in got:
        words = re.findall(r"[^\W_]{2,}", (TEXTS[row["id"]] or "").lower())
        for phrase, n in zip(phrases, row[1:]):
            want = phrase.lower().split()
            assert n == sum(words[i:i + len(want)] == want for i in range(len(words))), (row["id"], phrase)


def test_phrases_need_words_and_names(spark):
    table = spark.createDataFrame([("x",)], "text string")
    with pytest.raises(ValueError, match="no word"):
        phrase_columns(table, "text", ["a"])
    with pytest.raises(ValueError, match="name"):
        phrase_columns(table, "text", ["of the", "Of The"])


def test_keyword_counts_match_plain_count(spark, root, tmp_path):
    out = str(tmp_path / "out")
    got = {r["doc_id"]: r for r in corpora.document_keyword_counts(spark, root, out=out).collect()}
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()
    assert len(got) == len(docs)
    held = Counter()
    for doc_id, text in docs:
        words = " ".join(re.findall(r"[^\W_]{2,}", (text or "").lower()))
        for name in ("the", "of_the", "der", "que", "les", "de_la"):
            n = len(re.findall(f"(?<![^ ]){name.replace('_', ' ')}(?![^ ])", words))
            assert got[doc_id][name] == n
            held[name] += n > 0
    assert held == Counter({r["keyword"]: r["documents"]
                            for r in spark.read.parquet(f"{out}/documents").collect()})


def test_polarity(spark):
    lexicon = spark.createDataFrame([("good", 1.0), ("bad", -0.5)], "word string, value double")
    rows = [(1, "good bad"), (2, "not good"), (3, "it is not a very good one"), (4, "not a b c good"),
            (5, "never not good"), (6, "nothing rated"), (7, None), (8, "good good not good")]
    table = spark.createDataFrame(rows, "id int, text string").withColumn("words", tokens("text"))
    got = {r["id"]: (r["polarity"], r["n_rated"]) for r in text_polarity(table, "id", "words", lexicon).collect()}
    assert got == {1: (0.25, 2), 2: (-1, 1), 3: (-1, 1), 4: (1, 1), 5: (1, 1), 6: (0, 0), 7: (0, 0),
                   8: (pytest.approx(1 / 3), 3)}
    plain = text_polarity(table, "id", "words", lexicon, negations=()).where("id = 2").first()
    assert plain["polarity"] == 1


def test_documents_keep_their_order_when_stemmed(spark, tmp_path):
    rows = [(1, "Hopping ponies, the ponies relate!", "en"), (2, "", "en"), (3, "ponies", "fr"), (4, None, "en")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(
        f"{tmp_path}/documents.parquet")
    got = corpora.document_word_stems(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert sorted(map(tuple, got)) == [("hopping", 1, "hop"), ("ponies", 2, "poni"), ("relate", 1, "relat"),
                                       ("the", 1, "the")]
    texts = spark.read.parquet(f"{tmp_path}/out/stemmed").orderBy("doc_id").collect()
    assert [tuple(r) for r in texts] == [(1, "hop poni the poni relat"), (2, "")]
