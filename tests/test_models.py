"""Model comparison, local effects, up-sampling and class shares."""

import numpy as np
import pytest
from pyspark.ml import Estimator, Model
from pyspark.sql import functions as F

from loom.operators.bivariate import class_lines, class_shares
from loom.operators.models import compare_predictions, local_effects
from loom.plans import house_models, passengers


class AreaPrice(Estimator):
    """A model made for the test: a fixed price per area, without any parameters."""

    def _fit(self, dataset):
        per_area = dataset.agg(F.avg("sale_price")).first()[0]

        class Fitted(Model):
            def _transform(self, rows):
                return rows.withColumn("prediction", F.lit(per_area) * 2)

        return Fitted()


def test_callers_models_are_compared(spark, root, tmp_path):
    models = house_models.default_models() | {"area": AreaPrice()}
    got = {r["model"]: r for r in house_models.house_price_model_comparison(
        spark, root, models, out=str(tmp_path / "out")).collect()}
    assert set(got) == {"linear", "boosted", "mean", "area"}
    sold = spark.read.parquet(f"{root}/houses.parquet").where("sale_price is not null").orderBy("id").toPandas()
    cut = len(sold) - int(np.ceil(0.3 * len(sold)))
    mean, test = sold["sale_price"][:cut].mean(), sold["sale_price"][cut:].to_numpy()
    for name, guess in (("mean", mean), ("area", 2 * mean)):
        row, error = got[name], test - guess
        assert row["n"] == len(test)
        assert row["r2"] == pytest.approx(1 - (error ** 2).sum() / ((test - test.mean()) ** 2).sum())
        assert row["mae"] == pytest.approx(np.abs(error).mean())
        assert row["rmse"] == pytest.approx(np.sqrt((error ** 2).mean()))
        assert row["mape"] == pytest.approx((np.abs(error) / test).mean())
    (best,) = [r for r in got.values() if r["best"]]
    assert best["r2"] >= 0.6 and best["mae"] == min(r["mae"] for r in got.values())


def test_comparison_leaves_out_prices_of_zero(spark):
    rows = [("b", 1, 0.0, 1.0), ("b", 2, 2.0, 1.0), ("a", 1, 0.0, -1.0), ("a", 2, 2.0, 3.0)]
    got = compare_predictions(spark.createDataFrame(rows, "model string, id int, actual double, predicted double"))
    assert {r["model"]: (r["r2"], r["mape"], r["best"]) for r in got.collect()} == {
        "a": (0, 0.5, True), "b": (0, 0.5, False)}


def test_local_effects_return_linear_coefficients(spark):
    rows = spark.createDataFrame([(1, 5.0, 2.0, 1.0), (2, None, -3.0, 1.0)], "id long, a double, b double, c double")
    got = local_effects(rows, "id", {"a": 2.0, "b": 0.5, "c": 0.0}, lambda moved: moved.withColumn(
        "prediction", 3 * F.col("a") - 7 * F.col("b") + 100 * F.col("c")), samples=20).collect()
    effects = {(r["id"], r["feature"]): r["effect"] for r in got}
    assert effects == pytest.approx({(i, f): e for i in (1, 2) for f, e in (("a", 3), ("b", -7), ("c", 0))})


def test_local_effects_of_a_bend_differ_by_place(spark):
    rows = spark.createDataFrame([(1, -9.0), (2, 9.0)], "id long, a double")
    got = {r["id"]: r["effect"] for r in local_effects(rows, "id", {"a": 1.0}, lambda moved: moved.withColumn(
        "prediction", F.abs("a"))).collect()}
    assert got == pytest.approx({1: -1, 2: 1})


def test_upsampling_balances(spark, root):
    got = passengers.passenger_upsample(spark, root).collect()
    known = {r["passenger_id"]: r["survived"] for r in passengers.labelled(spark, root).collect()}
    by = {v: [r["passenger_id"] for r in got if r["survived"] == v] for v in (0, 1)}
    assert len(by[0]) == len(by[1]) == max(list(known.values()).count(v) for v in (0, 1))
    assert all(known[r["passenger_id"]] == r["survived"] for r in got)
    minority = min(by, key=lambda v: list(known.values()).count(v))
    assert len(set(by[1 - minority])) == len(by[1 - minority])
    assert len(set(by[minority])) > 0.5 * list(known.values()).count(minority)
    assert sorted(map(tuple, got)) == sorted(map(tuple, passengers.passenger_upsample(spark, root).collect()))


def test_class_shares_match_plain_bins(spark):
    draw = np.random.default_rng(8)
    values, labels = draw.choice([1.0, 2.0, 3.0, 5.0, 9.0, 9.5], 97), draw.integers(0, 2, 97)
    rows = [*zip(values.tolist(), labels.tolist()), (None, 1), (4.0, None)]
    got = {(r["bin"], r["label"]): r for r in class_shares(
        spark.createDataFrame(rows, "x double, label int"), "x", "label").collect()}
    edges = np.unique(np.quantile(values, np.linspace(0, 1, 11)))
    assert len(got) == 2 * (len(edges) - 1)
    for i, (lo, hi) in enumerate(zip(edges, edges[1:]), 1):
        inside = (values > lo) & (values <= hi) | (values == lo) & (i == 1)
        for label in (0, 1):
            row, n = got[i, label], int((inside & (labels == label)).sum())
            assert (row["lo"], row["hi"], row["n"]) == (pytest.approx(lo), pytest.approx(hi), n)
            assert row["share"] == pytest.approx(n / inside.sum() if inside.any() else None)


def test_class_shares_of_one_value(spark):
    rows = spark.createDataFrame([(2.0, 0), (2.0, 1), (2.0, 1)], "x double, label int")
    got = class_shares(rows, "x", "label").collect()
    assert sorted((r["bin"], r["label"], r["lo"], r["hi"], r["n"]) for r in got) == [(1, 0, 2, 2, 1), (1, 1, 2, 2, 2)]
    assert class_shares(rows.limit(0), "x", "label").isEmpty()


def test_class_lines(spark):
    rows = [(0, 1.0, 5.0), (0, 2.0, 7.0), (0, 4.0, 11.0), (1, 3.0, 1.0), (1, 3.0, 2.0), (1, None, 9.0)]
    got = class_lines(spark.createDataFrame(rows, "label int, x double, y double"), "x", "y", "label").collect()
    assert {r["label"]: (r["n"], r["slope"], r["intercept"]) for r in got} == {
        0: (3, pytest.approx(2), pytest.approx(3)), 1: (2, None, None)}
