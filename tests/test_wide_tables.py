"""Pivoted counts, grouped codes, delimited files, crops and grids against values worked out by hand."""

import numpy as np
import pytest

from loom.functions.columns import grouped_codes
from loom.plans import articles, passengers, photo_features
from loom.sources.tables import read_csv, read_table, write_csv

ODD_TEXTS = [None, "", " a ", "\ta\t", "a,b", '"', '""', 'a"b', "\\", '\\"', "a\\", "\r", "a\r\nb", "\n", "x\n",
             "#c", "é😀", "null", "\\N", "\x00", " ", ",", '",', '"\n', " ", "﻿a"]


@pytest.mark.parametrize("sep", [",", "\t", ";"])
def test_delimited_files_give_back_every_text(spark, tmp_path, sep):
    rows = [(i, t, None if t is None else t[::-1]) for i, t in enumerate(ODD_TEXTS)]
    schema = "id long, text string, summary string"
    write_csv(spark.createDataFrame(rows, schema), str(tmp_path / "out"), sep)
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "out"), schema, sep).collect())) == rows


def test_articles_survive_the_round_trip(spark, root):
    got = articles.article_csv_export(spark, root)
    want = set(map(tuple, read_table(spark, root, "articles").select(got.columns).collect()))
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_survivors_by_deck_and_class(spark, tmp_path):
    rows = [(1, 1, 1, "C85"), (1, 1, 1, "C85"), (2, 0, 1, "C1"), (3, 0, 2, "D"), (4, 1, 3, None), (5, 1, 3, ""),
            (6, None, 2, "C9")]
    table = spark.createDataFrame(rows, "passenger_id long, survived int, pclass int, cabin string")
    table.write.parquet(str(tmp_path / "passengers.parquet"))
    assert sorted(map(tuple, passengers.survivors_by_deck_class(spark, str(tmp_path)).collect())) == [
        ("C", 1, None, None), ("D", None, 0, None), ("missing", None, None, 2)]


def test_codes_outside_every_list_take_the_open_group(spark):
    rows = spark.createDataFrame([(1,), (2,), (9,), (None,)], "code int")
    got = rows.select(grouped_codes("code", {"rest": [], "low": [1], "high": [9]})).collect()
    assert [r[0] for r in got] == ["low", "rest", "high", "rest"]
    for wrong in ({"a": [1]}, {"a": [], "b": []}, {"a": [1], "b": [1], "c": []}):
        with pytest.raises(ValueError):
            grouped_codes("code", wrong)


def test_crops_hold_the_pixels_inside_the_box(spark):
    image = np.random.default_rng(3).integers(0, 256, (7, 5, 3), np.uint8)
    boxes = [(1, 2, 4, 6), (0, 0, 5, 7), (2, 2, 2, 5)]
    rows = [(5, 3, bytearray(image.tobytes()), *box) for box in boxes]
    got = photo_features.crop_boxes(spark.createDataFrame(
        rows, "width int, channels int, pixels binary, xmin int, ymin int, xmax int, ymax int")).collect()
    assert [bytes(r["crop"]) for r in got] == [image[b:d, a:c].tobytes() for a, b, c, d in boxes]


def plain_words(text):
    word, out = "", []
    for c in text + " ":
        if c.isalnum():
            word += c
        else:
            out.append(word)
            word = ""
    return [w for w in out if len(w) > 1]
