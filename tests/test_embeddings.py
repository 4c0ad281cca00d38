"""Labels of embeddings and the multi-class report against plain counts."""

import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from loom.plans import embeddings


@pytest.fixture(scope="module")
def scores(spark):
    """Cases with a coarse score per label, so that many are equal; label 9 is unknown."""
    draw = np.random.default_rng(2)
    rows = []
    for case in range(60):
        actual, values = int(draw.choice([1, 2, 3, 9])), draw.integers(0, 4, 4) / 4
        best = int(np.argmax(values))
        rows += [(case, actual, label, float(v), i == best)
                 for i, (label, v) in enumerate(zip([1, 2, 3, 4], values))]
    return rows, spark.createDataFrame(
        rows, "case long, actual int, label int, share double, predicted boolean")


VECTORS = [(1, [1.0, 0.0], 5), (2, [3.0, 0.0], 5), (3, [0.0, 1.0], 7), (4, [0.0, 3.0], 7), (5, [2.0, 1.0], 5),
           (6, [-1.0, 0.0], 7), (7, [4.0, 3.0], None), (8, [0.0, 0.0], None), (9, [1.0], 5), (10, None, 5),
           (11, [1.0, None], 5), (12, [1.0, math.nan], 7), (13, [math.inf, 1.0], None)]


@pytest.fixture(scope="module")
def vectors_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("vectors"))
    spark.createDataFrame(VECTORS, "vec_id long, embedding array<float>, label int").write.parquet(
        f"{root}/embeddings.parquet")
    return root


def test_similarity_on_known_vectors(spark, vectors_root):
    got = {(r["vec_id"], r["label"]): r for r in
           embeddings.embedding_label_by_similarity(spark, vectors_root).collect()}
    # the holdout is 5 and 6; the labels' centres are (2, 0) and (0, 2)
    assert set(got) == set(product(range(1, 9), (5, 7)))
    assert got[7, 5]["cosine"] == pytest.approx(0.8) and got[7, 7]["cosine"] == pytest.approx(0.6)
    assert got[7, 5]["share"] == pytest.approx(0.8 / 1.4)
    assert [got[i, 5]["predicted"] for i in range(1, 9)] == [True, True, False, False, True, False, True, True]
    assert (got[8, 5]["cosine"], got[8, 7]["share"], got[6, 7]["share"]) == (0, 0, 0)


def test_classifier_on_known_vectors(spark, vectors_root, tmp_path):
    out = str(tmp_path / "out")
    got = {r["vec_id"]: r for r in embeddings.embedding_classifier_job(spark, vectors_root, out).collect()}
    assert {i: r["split"] for i, r in got.items()} == dict.fromkeys(range(1, 5), "train") | {
        5: "test", 6: "test", 7: None, 8: None}
    assert [got[i]["predicted"] for i in range(1, 5)] == [5, 5, 7, 7]
    assert all(0.5 <= r["probability"] <= 1 for r in got.values())
    assert {r["vec_id"] for r in spark.read.parquet(f"{out}/unusable").collect()} == set(range(9, 14))


def test_classifier_beats_most_frequent_label(spark, root):
    got = embeddings.embedding_classifier_job(spark, root).where("split = 'train'")
    right = got.agg(F.avg((F.col("label") == F.col("predicted")).cast("int"))).first()[0]
    most = got.groupBy("label").count().agg(F.max("count") / F.sum("count")).first()[0]
    assert right >= most
