"""Phrases of equal passages agree, and the likeness of fingerprints follows what texts share."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from loom.llm.fingerprints import add_fingerprints, likeness, phrase_names, text_fingerprints


def made_up(seed, words=400):
    draw = np.random.default_rng(seed)
    return " ".join("".join(draw.choice(list("abcdefé"), draw.integers(2, 9))) for _ in range(words))


def names_of(*texts):
    text, name = phrase_names(texts)
    return [set(name[text == i].tolist()) for i in range(len(texts))]


def test_phrases_do_not_depend_on_place():
    passage = made_up(1)
    for before in ("", "x", "xy ", made_up(2, 3), "a" * 50):
        alone, moved = names_of(passage, before + passage + made_up(3, 2))
        # only phrases that touch an end of the passage may differ: a few on each level
        assert len(alone - moved) <= 8 * np.log2(len(passage))
        assert len(alone & moved) > 0.85 * len(alone)


def test_phrases_do_not_depend_on_other_texts():
    texts = ["", "a", made_up(4, 20), "aaaa", "ab" * 60, "", made_up(5, 50), "😀é" * 9]
    assert text_fingerprints(texts) == [text_fingerprints([t])[0] for t in texts]
    assert len(set(text_fingerprints([f"{'a' * n}" for n in range(300)]))) == 300


@pytest.fixture(scope="module")
def pairs(spark):
    one, other = made_up(6), made_up(7)
    rows = [(1, one, one), (2, one, other), (3, one, one[:len(one) // 2] + other[:len(one) // 2]),
            (4, None, ""), (5, "", one), (None, "é", "é"), (None, "é", "é"), (6, "a", "b")]
    # clashing names of columns that are not used
    table = spark.createDataFrame(rows, "doc_id long, text string, other string").withColumn(
        "carried", F.lit("x"))
    found = add_fingerprints(table, {"text": "a", "other": "b"}, carry=("doc_id", "carried"))
    return found.withColumn("near", likeness("a", "b"))


def test_likeness_follows_shared_text(pairs):
    near = {r["doc_id"]: r["near"] for r in pairs.collect()}
    assert near[1] == near[4] == near[None] == 1 and near[5] == near[6] == 0
    assert near[2] < 0.15 and 0.35 < near[3] < 0.65
    assert pairs.count() == 8


def test_no_texts(pairs, spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert add_fingerprints(none, {"text": "a"}, carry=("doc_id",)).isEmpty()
