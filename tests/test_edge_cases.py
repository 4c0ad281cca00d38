"""Odd inputs of the jobs, on small tables written by the test."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from loom.operators.text import mean_pooled_embeddings
from loom.plans import houses, movies, store_sales


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_equal_areas_make_one_bin(spark, root, tmp_path):
    table = spark.read.parquet(f"{root}/houses.parquet").withColumn("gr_liv_area", F.lit(90))
    table.write.parquet(f"{tmp_path}/houses.parquet")
    found = houses.price_by_area_decile(spark, str(tmp_path)).collect()
    assert [(r["lo"], r["hi"]) for r in found] == [(90.0, 90.0)]


def test_every_word_of_a_long_text_counts(spark):
    docs = spark.createDataFrame([(1, "a " * 900 + "b"), (2, "a " * 900 + "c"), (3, " ")],
                                 "id long, text string")

    def windows(text):
        ids = [ord(c) for c in text.split()]
        return [[0, *ids[i:i + 100]] for i in range(0, len(ids), 100)]

    found = mean_pooled_embeddings(docs, "id", "text", windows,
                                   lambda batch: [[[float(t)] for t in ids] for ids in batch], (0,))
    got = {r["id"]: r["embedding"] for r in found.collect()}
    assert got[1][0] == pytest.approx((97 * 900 + 98) / 901)
    assert got[2][0] == pytest.approx((97 * 900 + 99) / 901)
    assert got[3] is None


def test_rated_films_are_not_recommended(spark, tmp_path):
    rows = [(u, m, float(1 + (u * m) % 5), 1_600_000_000 + u * 100 + m)
            for u in range(1, 9) for m in range(1, 13) if (u + m) % 3]
    folder = write(spark, tmp_path, "ratings", rows,
                   "user_id long, movie_id long, rating double, timestamp long")
    found = {(r["user_id"], r["movie_id"])
             for r in movies.collaborative_recommendations(spark, folder, rank=4).collect()}
    every = {(u, m) for u in range(1, 9) for m in range(1, 13)}
    assert found == every - {r[:2] for r in rows}


def test_forecast_band_holds_after_a_week_of_returns(spark, tmp_path):
    """A year ago more units came back than were sold in one week; the band stays in order."""
    days = pd.date_range("2022-01-01", "2023-12-31")
    rows = [(d.strftime("%d.%m.%Y"), 1, 1, 1.0,
             -50.0 if 340 <= (days[-1] - d).days <= 360 else 10.0 + d.weekday() + d.day % 3, None)
            for d in days]
    write(spark, tmp_path, "shop_sales", rows,
          "date string, store_id long, item_id long, item_price double, item_cnt_day double, "
          "recorded_at timestamp_ntz")
    found = store_sales.store_forecast_job(spark, str(tmp_path))
    assert found.count() and found.where("lower > forecast or forecast > upper").isEmpty()
