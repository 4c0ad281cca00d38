"""Links and mentions of entities, monthly levels and word maps on small made-up tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from loom.plans import entities, word_maps


def test_links_count_sentences_and_articles(spark):
    docs = spark.createDataFrame([
        (1, "Ärger über x ärger. Über ÄRGER? alone ñ. über ärger"), (2, "ärger b über."), (3, ""), (4, None)],
        "id long, text string")
    links, named = entities.entity_links(docs, "id", "text", entities.foreign_words)
    assert [tuple(r) for r in links.collect()] == [("ärger", "über", 4, 2)]
    assert sorted(map(tuple, named.collect())) == [("ärger", 2), ("ñ", 1), ("über", 2)]


def test_graph_takes_any_tagger(spark):
    @F.pandas_udf("array<string>")
    def digits(texts):
        return texts.map(lambda t: [c for c in t if c.isdigit()])

    links, _ = entities.entity_links(spark.createDataFrame([(1, "3 1 2. 1 1")], "id long, text string"),
                                     "id", "text", digits)
    assert sorted(map(tuple, links.collect())) == [("1", "2", 1, 1), ("1", "3", 1, 1), ("2", "3", 1, 1)]


def test_mentions_per_type(spark):
    docs = spark.createDataFrame([(1, "Ñu ñu Bo bo"), (2, None)], "id long, text string")
    got = entities.entity_mentions(docs, "id", "text", entities.ENTITY_TYPES).collect()
    assert sorted(map(tuple, got)) == [(1, "bo", 1, 0), (1, "ñu", 1, 2)]


def test_words_of_one_direction_share_a_group(spark):
    directions = np.eye(3)[[0, 1, 2, 0, 1, 2]] * [[1], [2], [3], [4], [5], [6]]
    rows = [(f"w{i}", v.tolist()) for i, v in enumerate(directions)]
    got = {r["token"]: tuple(r)[1:] for r in word_maps.map_words(
        spark.createDataFrame(rows, "token string, vector array<float>")).collect()}
    assert len({g[0] for g in got.values()}) == 3
    assert all(got[f"w{i}"] == pytest.approx(got[f"w{i + 3}"]) for i in range(3))
