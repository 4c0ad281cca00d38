"""Any models under one preparation, and local explanations of what a model predicts."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.ml import Estimator, Transformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.functions.columns import seeded_uniform


def holdout_predictions(models: dict[str, Estimator], train: DataFrame, test: DataFrame, label: str,
                        keys: Sequence[str]) -> DataFrame:
    """(model, keys, actual, predicted) of every model on the same prepared rows.

    ``train`` and ``test`` have ``features`` and the label.  A model is anything
    that fits a DataFrame and adds a column of predictions; if it has parameters
    for its input columns, they are set here.
    """
    out = None
    for name, model in models.items():
        inputs = {p: c for p, c in (("labelCol", label), ("featuresCol", "features")) if model.hasParam(p)}
        fitted = model.copy({model.getParam(p): c for p, c in inputs.items()}).fit(train)
        column = model.getOrDefault("predictionCol") if model.hasParam("predictionCol") else "prediction"
        found = fitted.transform(test).select(F.lit(name).alias("model"), *keys,
                                              F.col(label).cast("double").alias("actual"),
                                              F.col(column).cast("double").alias("predicted"))
        out = found if out is None else out.unionAll(found)
    if out is None:
        raise ValueError("no models to compare")
    return out


def compare_predictions(found: DataFrame) -> DataFrame:
    """(model, n, r2, mae, rmse, mape, best) over predictions as from ``holdout_predictions``.

    Squared deviations are taken from the mean itself, so large values lose no
    digits.  ``mape`` leaves out actual values of 0 and less; ``best`` marks the
    lowest mae, ties going to the first name.
    """
    middle = found.groupBy("model").agg(F.avg("actual").alias("middle"))
    error, actual = F.col("actual") - F.col("predicted"), F.col("actual")
    away = actual - F.col("middle")
    x = found.join(middle, "model").groupBy("model").agg(
        F.count("*").alias("n"), (1 - F.try_divide(F.sum(error * error), F.sum(away * away))).alias("r2"),
        F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.when(actual > 0, F.try_divide(F.abs(error), actual))).alias("mape"))
    first = x.agg(F.min(F.struct("mae", "model")).alias("first"))
    return x.join(first).select(*x.columns, (F.col("model") == F.col("first.model")).alias("best"))


def _normal(seed: int, *keys: str | Column) -> Column:
    """A standard normal number that depends on the seed and keys only."""
    size = F.sqrt(-2 * F.log(1 - seeded_uniform(seed, *keys)))
    return size * F.cos(2 * math.pi * seeded_uniform(seed + 1, *keys))


def _fit_lines(moved: pd.Series, weight: pd.Series, prediction: pd.Series) -> pd.Series:
    """Weighted least-squares slopes of each row's predictions over its moved features."""
    out = []
    for z, w, y in zip(moved, weight, prediction):
        root = np.sqrt(np.asarray(w))
        design = np.column_stack([np.ones(len(root)), np.stack(list(z))]) * root[:, None]
        out.append(np.linalg.lstsq(design, np.asarray(y) * root, rcond=None)[0][1:])
    return pd.Series(out)


def local_effects(rows: DataFrame, key: str, features: dict[str, float],
                  predict: Callable[[DataFrame], DataFrame], samples: int = 100, seed: int = 42) -> DataFrame:
    """(key, feature, value, effect): how a prediction changes with each feature around a row.

    Each row is repeated ``samples`` times with its features moved by seeded
    normal steps of the given size (a standard deviation as a rule).  ``predict``
    adds ``prediction`` to the moved rows, and a line is fitted to them per row,
    near ones weighing more.  ``effect`` is the change for one unit of the
    feature.  ``key`` is unique; null features count as 0; a feature whose size
    is 0 is not moved and has the effect 0.
    """
    names = [f for f, size in features.items() if size > 0]
    if samples <= len(names) + 1:
        raise ValueError(f"{len(names)} features need more than {len(names) + 1} samples")
    held = rows.withColumns({f: F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in features})
    steps = [_normal(seed + 2 * i, key, "_sample") for i in range(len(names))]
    moved = (held.withColumn("_sample", F.explode(F.sequence(F.lit(1), F.lit(samples))))
             .withColumn("_moved", F.array(*steps)))
    moved = moved.withColumns({f: F.col(f) + features[f] * F.col("_moved")[i] for i, f in enumerate(names)})
    far = F.aggregate("_moved", F.lit(0.0), lambda s, z: s + z * z)
    scored = predict(moved).select(key, "_moved", F.exp(-far / (2 * len(names))).alias("w"), "prediction")
    fit = F.pandas_udf(_fit_lines, "array<double>")
    slopes = scored.groupBy(key).agg(*[F.collect_list(c).alias(c) for c in ("_moved", "w", "prediction")]).select(
        key, fit("_moved", "w", "prediction").alias("_slopes"))
    each = [F.struct(F.lit(f).alias("feature"), F.col(f).alias("value"),
                     (F.col("_slopes")[names.index(f)] / features[f] if f in names else F.lit(0.0)).alias("effect"))
            for f in features]
    return held.join(slopes, key).select(key, F.inline(F.array(*each)))


def prediction_grid(model: Transformer, spark: SparkSession, features: Sequence[str], start: float = -1.0,
                    steps: int = 300, per_unit: int = 100) -> DataFrame:
    """``model`` applied to every point of a square grid over two features.

    Points are numbered by ``i`` and ``j`` from 0; their features are ``start``
    plus that many steps of 1 / ``per_unit``.
    """
    places = spark.range(steps * steps).select(F.floor(F.col("id") / steps).cast("int").alias("i"),
                                               (F.col("id") % steps).cast("int").alias("j"))
    return model.transform(places.select("i", "j", *[
        (F.lit(start) + F.col(n) / per_unit).alias(f) for n, f in zip("ij", features)]))
