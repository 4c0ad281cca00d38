"""Queries over the shared test tables: reference SQL in DuckDB, and quality laws."""

import datetime as dt
import math

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from loom.plans import (articles, houses, movies, passengers, store_sales,
                        trading)

TABLES = ["passengers", "houses", "shop_sales", "stores", "movies", "ratings", "articles",
          "price_bars", "sales_panel", "agent_actions"]


@pytest.fixture(scope="module")
def duck(root):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v):
    """Dates and midnight timestamps compare as their calendar day."""
    if isinstance(v, (dt.date, pd.Timestamp)):
        return pd.Timestamp(v).date().isoformat()
    return str(v)


def is_null(v):
    """None, NaN and pandas' NA all count as a missing value."""
    if v is None:
        return True
    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def same(spark_df, duck_df, keys, tol=1e-6):
    a = spark_df.toPandas().sort_values(keys).reset_index(drop=True)
    b = duck_df.sort_values(keys).reset_index(drop=True)[list(a.columns)]
    assert len(a) == len(b)
    for c in a.columns:
        x, y = a[c].tolist(), b[c].tolist()
        for u, v in zip(x, y):
            if is_null(u) or is_null(v):
                assert is_null(u) and is_null(v), c
            elif isinstance(u, float) or isinstance(v, float):
                assert u == pytest.approx(v, rel=tol, abs=tol), c
            else:
                assert norm(u) == norm(v), c


def test_rolling_bands_match_sql(spark, root, duck):
    same(store_sales.store_rolling_bands(spark, root),
         duck.execute(store_sales.ROLLING_BANDS_SQL).df(), ["store_id", "ds"])


def test_class_balance_matches_sql(spark, root, duck):
    same(passengers.passenger_class_balance(spark, root),
         duck.execute(passengers.CLASS_BALANCE_SQL).df(), ["survived"])


def test_missing_age_matches_sql(spark, root, duck):
    same(passengers.missing_age_effect(spark, root),
         duck.execute(passengers.MISSING_AGE_SQL).df(), ["age_missing"])


def test_class_sex_matches_sql(spark, root, duck):
    same(passengers.survival_by_class_sex(spark, root),
         duck.execute(passengers.CLASS_SEX_SQL).df(), ["pclass", "sex", "survived"])


def test_median_price_matches_sql(spark, root, duck):
    same(houses.median_price_by_year_built(spark, root),
         duck.execute(houses.MEDIAN_PRICE_BY_YEAR_SQL).df(), ["year_built"])


def test_describe_matches_sql(spark, root, duck):
    got = houses.house_describe(spark, root)
    cols = [r["column"] for r in got.select("column").collect()]
    want = pd.concat([duck.execute(houses.DESCRIBE_COLUMN_SQL.format(c=c)).df() for c in cols])
    same(got, want, ["column"])


def test_folds_are_balanced_within_each_class(spark, root):
    f = passengers.passenger_folds(spark, root).join(
        passengers.labelled(spark, root).select("passenger_id", "survived"), "passenger_id")
    sizes = f.groupBy("survived", "fold").count().toPandas()
    for _, g in sizes.groupby("survived"):
        assert g["count"].max() - g["count"].min() <= 1 and len(g) == 5


def test_downsample_balances_classes(spark, root):
    d = passengers.passenger_downsample(spark, root)
    counts = {r["survived"]: r["count"] for r in d.groupBy("survived").count().collect()}
    assert len(set(counts.values())) == 1
    assert d.join(passengers.labelled(spark, root), "passenger_id", "left_anti").count() == 0


def test_forecast_beats_seasonal_naive_for_the_flagship_store(spark, root):
    fc = store_sales.store_forecast_job(spark, root, out=None)
    assert fc.filter(~((F.col("lower") <= F.col("forecast")) &
                       (F.col("forecast") <= F.col("upper")))).count() == 0
    n_stores = store_sales.daily_store_units(spark, root).select("store_id").distinct().count()
    assert fc.count() == 28 * n_stores
    d = store_sales.daily_store_units(spark, root).persist()
    last = d.groupBy("store_id").agg(F.max("ds").alias("_last"))
    cut = last.select("store_id", F.date_sub("_last", 28).alias("cutoff"))
    hold = store_sales.weekday_yearly_forecast(d, cut, 28).join(d, ["store_id", "ds"])
    naive = store_sales.seasonal_naive(d, 28)
    mae = hold.filter("store_id = 1").agg(F.avg(F.abs(F.col("units") - F.col("forecast")))).first()[0]
    base = naive.filter("store_id = 1").agg(F.avg(F.abs("error"))).first()[0]
    assert mae <= base


def test_survival_classifier_reaches_the_auc_floor(spark, root):
    out = spark.conf.get("spark.checkpoint.dir") + "/survival-test"
    preds = passengers.survival_classifier_job(spark, root, out=out)
    unl = passengers.passengers(spark, root).filter(F.col("survived").isNull()).count()
    assert preds.count() == unl
    auc = spark.read.parquet(out + "/holdout_metrics").first()["auc"]
    assert auc >= 0.72


def test_house_price_regressor_reaches_r2_floor(spark, root):
    out = spark.conf.get("spark.checkpoint.dir") + "/house-test"
    preds = houses.house_price_job(spark, root, out=out)
    assert preds.filter(F.col("predicted_price") <= 0).count() == 0
    assert spark.read.parquet(out + "/holdout_metrics").first()["r2"] >= 0.6


def test_ledgers_run_on_odd_rows(spark):
    odd = data_root("0.01").replace("sf0.01", "odd")
    assert trading.trading_ledger_job(spark, odd).count() > 0
    assert trading.cash_ledger(spark, odd).count() > 0


@pytest.mark.parametrize("where", ["0.01", "odd"])
def test_genre_profile_recommendations_match_sql(spark, where):
    import os
    folder = data_root(where) if where != "odd" else os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    con = duckdb.connect()
    for t in ["movies", "ratings"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    recs, _ = movies.content_recommendations(spark, folder)
    same(recs, con.execute(movies.CONTENT_RECOMMENDATIONS_SQL).df(), ["user_id", "rank"])


def test_similar_articles_match_sql(spark, root, duck):
    same(articles.similar_articles(spark, root), duck.execute(articles.SIMILAR_ARTICLES_SQL).df(),
         ["article_id", "rank"])


def test_store_item_daily_units_match_sql(spark, root, duck):
    same(store_sales.store_item_daily_units(spark, root),
         duck.execute(store_sales.STORE_ITEM_DAILY_SQL).df(), ["store_id", "item_id", "ds"])


@pytest.mark.parametrize("job, statement, keys", [
    (movies.genre_frequency, movies.GENRE_FREQUENCY_SQL, ["tag"]),
    (movies.top_films_per_genre, movies.TOP_FILMS_PER_GENRE_SQL, ["tag", "rank"]),
    (movies.ratings_key_check, movies.RATINGS_KEY_CHECK_SQL, ["user_id", "movie_id"]),
    (movies.ratings_item_split, movies.RATINGS_ITEM_SPLIT_SQL,
     ["user_id", "movie_id", "timestamp", "rating"]),
    (movies.rating_scale_per_film, movies.RATING_SCALE_SQL, ["user_id", "movie_id"]),
    (passengers.passenger_split, passengers.PASSENGER_SPLIT_SQL, ["passenger_id"]),
])
def test_catalogue_ratings_and_split_queries_match_sql(spark, root, duck, job, statement, keys):
    same(job(spark, root), duck.execute(statement).df(), keys)


@pytest.mark.parametrize("job, statement, keys", [
    (store_sales.store_baseline_band, store_sales.BASELINE_BAND_SQL, ["store_id"]),
    (store_sales.store_difference, store_sales.DIFFERENCE_SQL, ["store_id", "ds"]),
    (store_sales.weekly_store_units, store_sales.WEEKLY_UNITS_SQL, ["store_id", "week_end"]),
    (passengers.embarked_label_encode, passengers.EMBARKED_CODES_SQL, ["passenger_id"]),
])
def test_series_store_and_code_queries_match_sql(spark, root, duck, job, statement, keys):
    same(job(spark, root), duck.execute(statement).df(), keys)


def test_article_tfidf_matches_sql(spark, root, duck):
    same(articles.article_tfidf(spark, root), duck.execute(articles.ARTICLE_TFIDF_SQL).df(),
         ["article_id", "term"])


@pytest.mark.parametrize("job, statement, keys", [
    (articles.article_ingest, articles.ARTICLE_INGEST_SQL, ["article_id"]),
    (articles.article_text_lengths, articles.ARTICLE_TEXT_LENGTHS_SQL, ["article_id"]),
    (store_sales.store_seasonal_indices, store_sales.SEASONAL_INDICES_SQL,
     ["store_id", "kind", "slot"]),
    (passengers.fare_histogram, passengers.FARE_HISTOGRAM_SQL, ["bin"]),
])
def test_ingest_indices_and_histogram_match_sql(spark, root, duck, job, statement, keys):
    same(job(spark, root), duck.execute(statement).df(), keys)


@pytest.mark.parametrize("job, statement, keys", [
    (movies.rating_context_features, movies.RATING_CONTEXT_SQL,
     ["user_id", "movie_id", "timestamp", "rating"]),
    (houses.house_robust_scale, houses.ROBUST_SCALE_SQL, ["id"]),
    (passengers.sex_rule_report, passengers.SEX_RULE_SQL, ["class"]),
])
def test_context_scale_map_and_rule_match_sql(spark, root, duck, job, statement, keys):
    same(job(spark, root), duck.execute(statement).df(), keys)


@pytest.mark.parametrize("job, statement, keys", [
    (trading.price_bars_ingest, trading.PRICE_BARS_INGEST_SQL, ["symbol", "date"]),
    (trading.market_features, trading.MARKET_FEATURES_SQL, ["symbol", "date"]),
    (trading.cash_ledger, trading.CASH_LEDGER_SQL, ["account_id", "episode", "step"]),
    (trading.episode_stats, trading.EPISODE_STATS_SQL, ["account_id", "episode"]),
    (trading.strategy_returns, trading.STRATEGY_RETURNS_SQL, ["account_id", "episode", "step"]),
    (store_sales.store_seasonal_naive_forecast, store_sales.SEASONAL_NAIVE_SQL, ["store_id", "ds"]),
    (houses.quality_mean_price_report, houses.QUALITY_MEAN_REPORT_SQL, ["n"]),
    (articles.article_ngram_frequency, articles.NGRAM_FREQUENCY_SQL, ["n", "ngram"]),
    (store_sales.store_ewm_stats, store_sales.EWM_STATS_SQL, ["store_id"]),
    (houses.house_describe, houses.HOUSE_DESCRIBE_SQL, ["column"]),
])
def test_bars_and_panel_match_sql(spark, root, duck, job, statement, keys):
    same(job(spark, root), duck.execute(statement).df(), keys)
