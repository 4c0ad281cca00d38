"""Price models of the caller's choice, compared and explained under one preparation."""

from __future__ import annotations

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.operators.models import compare_predictions, holdout_predictions, local_effects
from loom.operators.ordering import head_split
from loom.plans.houses import HOUSE_NUMERIC, SEED, houses, sold
from loom.session import cut_lineage, output_dir


def default_models() -> dict[str, Estimator]:
    """A linear model, boosted trees, and the train mean: a tree without any split."""
    return {"linear": LinearRegression(regParam=1.0, elasticNetParam=0.0),
            "boosted": GBTRegressor(maxIter=40, maxDepth=4, seed=SEED),
            "mean": DecisionTreeRegressor(maxDepth=0)}


def fit_preparation(train: DataFrame) -> tuple[dict[str, float], PipelineModel]:
    """Fill values and a pipeline that turns houses into ``features``, learned from ``train`` only."""
    means = train.agg(*[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in HOUSE_NUMERIC]).first().asDict()
    steps = Pipeline(stages=[
        StringIndexer(inputCol="ms_class", outputCol="ms_index", handleInvalid="keep"),
        OneHotEncoder(inputCol="ms_index", outputCol="ms_vector", handleInvalid="keep"),
        VectorAssembler(inputCols=HOUSE_NUMERIC, outputCol="numbers"),
        StandardScaler(inputCol="numbers", outputCol="scaled", withMean=True, withStd=True),
        VectorAssembler(inputCols=["scaled", "ms_vector"], outputCol="features")])
    return means, steps.fit(_filled(train, means))


def _filled(rows: DataFrame, means: dict[str, float]) -> DataFrame:
    """Missing numbers replaced, and the dwelling class as a category."""
    return rows.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(m)) for c, m in means.items()}
                            | {"ms_class": F.coalesce(F.col("ms_sub_class").cast("string"), F.lit("none"))})


def house_price_model_comparison(spark: SparkSession, root: str, models: dict[str, Estimator] | None = None,
                                 test_size: float = 0.3, out: str | None = None) -> DataFrame:
    """Error measures of each model on the last 30% of sold houses, in price units.

    ``models`` maps names to anything that can fit and predict.  The holdout
    predictions of every model are written below ``out``.
    """
    out = out or output_dir(spark, "house_price_model_comparison")
    rows = cut_lineage(head_split(sold(spark, root), ["id"], test_size))
    means, steps = fit_preparation(rows.where("split = 'train'"))
    ready = cut_lineage(steps.transform(_filled(rows, means)).select("id", "split", "sale_price", "features"))
    found = holdout_predictions(models or default_models(), ready.where("split = 'train'"),
                                ready.where("split = 'test'"), "sale_price", ["id"])
    found.write.parquet(f"{out}/predictions")
    return compare_predictions(spark.read.parquet(f"{out}/predictions"))


def house_price_local_effects(spark: SparkSession, root: str, test_size: float = 0.3) -> DataFrame:
    """What one more unit of each feature adds to the boosted trees' price, around every house."""
    train = head_split(sold(spark, root), ["id"], test_size).where("split = 'train'")
    means, steps = fit_preparation(train)
    model = default_models()["boosted"].setLabelCol("sale_price").fit(steps.transform(_filled(train, means)))
    spread = train.agg(*[F.coalesce(F.stddev(c), F.lit(0.0)).alias(c) for c in HOUSE_NUMERIC]).first().asDict()
    return local_effects(_filled(houses(spark, root), means), "id", spread,
                         lambda moved: model.transform(steps.transform(moved)))
