"""Jobs over house sales: summaries, tests, scaling, components and a price model.

``ms_sub_class`` is a numeric-coded dwelling class: it is summarised as a
number where a profile asks for every numeric column, and treated as groups
in tests and models.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.functions.columns import grouped_codes
from loom.operators import correlation, metrics, profile, stats
from loom.operators.ordering import head_split
from loom.session import output_dir
from loom.sources.tables import check_schema, read_table

SEED = 42
# Dwelling classes whose prices are lowest and highest; 'mean' takes the others.
CLASS_GROUPS = {"min": [30, 45, 180], "max": [60, 120], "mean": []}


def houses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "houses")


def sold(spark: SparkSession, root: str) -> DataFrame:
    return houses(spark, root).filter(F.col("sale_price").isNotNull())


def house_describe(spark: SparkSession, root: str) -> DataFrame:
    """count, mean, sd, min, quartiles and max of every numeric column but id."""
    h = houses(spark, root)
    return profile.describe(h, profile.numeric_columns(h, exclude=["id"]))


def price_by_area_decile(spark: SparkSession, root: str) -> DataFrame:
    """Mean, median and count of sale price per decile bin of living area."""
    h = sold(spark, root).filter(F.col("gr_liv_area").isNotNull())
    edges, b = profile.quantile_bins(h, "gr_liv_area", 10)
    arr = F.array(*[F.lit(float(e)) for e in edges])
    hb = h.withColumn("bin", b)
    med = profile.exact_quantiles(hb, ["bin"], "sale_price", [0.5]).select(
        "bin", F.col("q")[0].alias("median_price"))
    g = hb.groupBy("bin").agg(F.avg("sale_price").alias("mean_price"),
                              F.count("*").alias("n")).join(med, "bin", "left")
    return g.select("bin", F.element_at(arr, F.col("bin")).alias("lo"),
                    F.coalesce(F.try_element_at(arr, F.col("bin") + 1),
                               F.element_at(arr, F.col("bin"))).alias("hi"),
                    "mean_price", "median_price", "n")


def median_price_by_year_built(spark: SparkSession, root: str) -> DataFrame:
    """Count and median sale price of sold houses per construction year."""
    s = sold(spark, root)
    med = profile.exact_quantiles(s, ["year_built"], "sale_price", [0.5]).select(
        "year_built", F.col("q")[0].alias("median_price"))
    return s.groupBy("year_built").agg(F.count("*").alias("n")).join(
        med, "year_built", "left").select("year_built", "n", "median_price")


def anova_price_by_class(spark: SparkSession, root: str) -> DataFrame:
    """One-way ANOVA of sale price across dwelling classes and quality levels."""
    a = stats.anova_oneway(sold(spark, root), ["ms_sub_class", "overall_qual"], "sale_price")
    return a.select("column", "groups", "n", "f", "p_value", "eta_sq")


def house_f_test_selection(spark: SparkSession, root: str) -> DataFrame:
    """Rank features by the univariate regression F statistic against sale price."""
    h = sold(spark, root)
    cols = [c for c in profile.numeric_columns(h) if c not in ("id", "sale_price")]
    return stats.f_regression(h, cols, "sale_price").withColumn("rank", F.col("rank").cast("int"))


ROBUST_COLUMNS = ["gr_liv_area", "total_bsmt_sf", "garage_area", "lot_frontage"]


def robust_scale(df: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """(x - median) / IQR with exact quartiles over non-null values; null for IQR 0."""
    found = {r["column"]: r["q"] for r in profile.exact_quantiles(
        profile.melt_numeric(df, columns), ["column"], "value", [0.25, 0.5, 0.75]).collect()}
    out = []
    for c in columns:
        q25, q50, q75 = found.get(c) or (None, None, None)
        iqr = None if q25 is None else q75 - q25
        expr = ((F.col(c) - F.lit(q50)) / F.lit(iqr)) if iqr else F.lit(None)
        out.append(expr.cast("double").alias(c))
    return df.select(*keep, *out)


def house_robust_scale(spark: SparkSession, root: str) -> DataFrame:
    """Median- and IQR-scaled living, basement, garage areas and lot frontage."""
    return robust_scale(houses(spark, root), ROBUST_COLUMNS, ["id"])


PCA_COLUMNS = ["overall_qual", "gr_liv_area", "total_bsmt_sf", "garage_area", "year_built",
               "full_bath"]


def house_pca(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """First two principal components of z-scored house features.

    Means, population deviations and the covariance of the z-scores are one
    aggregate; the 6x6 eigenproblem is solved on the driver (model-sized) and
    the projection runs as column expressions.  Loadings and explained
    variance are written as a table.
    """
    out = out or output_dir(spark, "house_pca")
    h = houses(spark, root).dropna(subset=PCA_COLUMNS)
    k = len(PCA_COLUMNS)
    m = h.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(PCA_COLUMNS)],
              *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(PCA_COLUMNS)]).first()
    z = [((F.col(c) - F.lit(m[f"m{i}"])) / F.lit(m[f"s{i}"] or 1.0)) for i, c in enumerate(PCA_COLUMNS)]
    zz = h.select("id", *[e.alias(f"z{i}") for i, e in enumerate(z)])
    cov_row = zz.agg(*[F.avg(F.col(f"z{i}") * F.col(f"z{j}")).alias(f"c{i}_{j}")
                       for i in range(k) for j in range(i, k)]).first()
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            cov[i, j] = cov[j, i] = cov_row[f"c{i}_{j}"]
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for j in range(k):
        if vecs[np.argmax(np.abs(vecs[:, j])), j] < 0:
            vecs[:, j] = -vecs[:, j]
    spark.createDataFrame(
        [(f"pc{j + 1}", c, float(vecs[i, j]), float(vals[j] / vals.sum()))
         for j in range(2) for i, c in enumerate(PCA_COLUMNS)],
        "component string, feature string, loading double, explained double",
    ).write.parquet(f"{out}/loadings")
    pcs = [sum(F.col(f"z{i}") * float(vecs[i, j]) for i in range(k)).alias(f"pc{j + 1}")
           for j in range(2)]
    return zz.select("id", *pcs)


def quality_mean_price_report(spark: SparkSession, root: str, test_size: float = 0.3) -> DataFrame:
    """Score the baseline 'train mean price of the quality level' on the last 30% by id."""
    h = head_split(sold(spark, root), ["id"], test_size)
    train = h.filter(F.col("split") == "train")
    overall = train.agg(F.avg("sale_price")).first()[0]
    per_q = train.groupBy("overall_qual").agg(F.avg("sale_price").alias("_qm"))
    test = (h.filter(F.col("split") == "test").join(F.broadcast(per_q), "overall_qual", "left")
              .withColumn("pred", F.coalesce("_qm", F.lit(overall))))
    r = metrics.regression_report(test, "sale_price", "pred", "id")
    return r.select("n", "r2", "mape", "mae", "rmse", "max_error")


HOUSE_NUMERIC = ["lot_frontage", "overall_qual", "year_built", "year_remod_add", "total_bsmt_sf",
                 "gr_liv_area", "full_bath", "garage_cars", "garage_area"]


def house_price_job(spark: SparkSession, root: str, test_size: float = 0.3,
                    out: str | None = None) -> DataFrame:
    """Train a sale-price regressor on sold houses and price every unsold house.

    Steps: validate the schema; hold out the last 30% of sold houses by id;
    fill lot frontage with the train mean; one-hot the dwelling class with
    levels learned on train; scale features with train statistics; fit
    boosted trees on log price; write holdout R2, MAE, RMSE and MAPE; persist
    the model; write predictions in price units.
    """
    out = out or output_dir(spark, "house_price_job")
    h = check_schema(houses(spark, root), "houses")
    lab = head_split(h.filter(F.col("sale_price").isNotNull()), ["id"], test_size)
    train = lab.filter(F.col("split") == "train")
    lot_mean = train.agg(F.avg("lot_frontage")).first()[0]

    def prep(df):
        return (df.withColumn("lot_frontage", F.coalesce("lot_frontage", F.lit(lot_mean)))
                  .withColumn("ms_class", F.col("ms_sub_class").cast("string"))
                  .withColumn("age_at_remod", F.col("year_remod_add") - F.col("year_built")))

    pipe = Pipeline(stages=[
        StringIndexer(inputCol="ms_class", outputCol="ms_idx", handleInvalid="keep"),
        OneHotEncoder(inputCol="ms_idx", outputCol="ms_vec", handleInvalid="keep"),
        VectorAssembler(inputCols=HOUSE_NUMERIC + ["age_at_remod"], outputCol="num"),
        StandardScaler(inputCol="num", outputCol="num_s", withMean=True, withStd=True),
        VectorAssembler(inputCols=["num_s", "ms_vec"], outputCol="features"),
        GBTRegressor(labelCol="log_price", featuresCol="features", maxIter=80, maxDepth=4,
                     stepSize=0.1, seed=SEED),
    ])
    model = pipe.fit(prep(train).withColumn("log_price", F.log("sale_price")))
    model.write().save(f"{out}/model")
    model = PipelineModel.load(f"{out}/model")
    test = (model.transform(prep(lab.filter(F.col("split") == "test")))
                 .withColumn("pred", F.exp("prediction")))
    metrics.regression_report(test, "sale_price", "pred", "id").write.parquet(
        f"{out}/holdout_metrics")
    unsold = h.filter(F.col("sale_price").isNull())
    (model.transform(prep(unsold))
          .select("id", F.exp("prediction").alias("predicted_price"))
          .write.parquet(f"{out}/predictions"))
    return spark.read.parquet(f"{out}/predictions")


# DuckDB statement of median_price_by_year_built over a view named houses.
MEDIAN_PRICE_BY_YEAR_SQL = """
SELECT year_built, COUNT(*) AS n, quantile_cont(sale_price, 0.5) AS median_price
FROM houses WHERE sale_price IS NOT NULL GROUP BY 1
"""

# DuckDB statement of house_describe for one column, formatted with the column name.
DESCRIBE_COLUMN_SQL = """
SELECT '{c}' AS "column", COUNT({c}) AS count, AVG({c}) AS mean,
       CASE WHEN COUNT({c}) >= 2 THEN STDDEV_SAMP({c}) END AS sd, MIN({c})::DOUBLE AS min,
       quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50,
       quantile_cont({c}, 0.75) AS q75, MAX({c})::DOUBLE AS max
FROM houses
"""


def house_price_explanations(spark: SparkSession, root: str, test_size: float = 0.3) -> DataFrame:
    """Additive contributions of each feature to every house's predicted log price.

    A linear model on standardised features is fitted to the training split
    of sold houses (lot frontage filled with the train mean, other missing
    values counted as 0).  For a house,
    contribution = coefficient x standardised value, so base (the intercept,
    the prediction for an average house) plus the contributions equals its
    predicted log price exactly.  One row per house and feature.
    """
    h = houses(spark, root)
    lab = head_split(h.filter(F.col("sale_price").isNotNull()), ["id"], test_size)
    train = lab.filter(F.col("split") == "train")
    lot_mean = train.agg(F.avg("lot_frontage")).first()[0]
    feats = HOUSE_NUMERIC + ["age_at_remod"]

    def prep(df):
        return (df.withColumn("lot_frontage", F.coalesce("lot_frontage", F.lit(lot_mean)))
                  .withColumn("age_at_remod", F.col("year_remod_add") - F.col("year_built"))
                  .fillna(0, subset=feats))

    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=feats, outputCol="num"),
        StandardScaler(inputCol="num", outputCol="features", withMean=True, withStd=True),
        LinearRegression(labelCol="log_price", featuresCol="features", regParam=0.01)])
    model = pipe.fit(prep(train).withColumn("log_price", F.log("sale_price")))
    scaler, lr = model.stages[1], model.stages[2]
    mean, std = scaler.mean.toArray().tolist(), scaler.std.toArray().tolist()
    coef = lr.coefficients.toArray().tolist()
    x = prep(h)
    parts = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"),
                      (F.lit(c) * (F.col(f) - F.lit(m)) / F.lit(sd if sd else 1.0))
                      .alias("contribution"))
             for f, c, m, sd in zip(feats, coef, mean, std)]
    total = sum((p["contribution"] for p in parts), F.lit(float(lr.intercept)))
    return x.select("id", F.lit(float(lr.intercept)).alias("base"), total.alias("prediction"),
                    F.explode(F.array(*parts)).alias("_c")).select(
        "id", "_c.feature", "_c.value", "_c.contribution", "base", "prediction")


def house_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson, Spearman and Kendall tau-b between every two house columns (id excluded).

    Each pair uses the rows where both values are present; n counts them and
    p_pearson is the two-sided t-test p-value of Pearson's r.  Statistics are
    null when n < 2 or a side is constant.
    """
    return correlation.correlation_table(houses(spark, root), CORRELATION_COLUMNS, "id")


# Columns of the houses table that enter the pairwise correlations (all but id).
CORRELATION_COLUMNS = ["full_bath", "garage_area", "garage_cars", "gr_liv_area", "lot_frontage",
                       "ms_sub_class", "overall_qual", "sale_price", "total_bsmt_sf",
                       "year_built", "year_remod_add"]

_PAIR_STRUCTS = ",\n    ".join(
    f"{{'a': '{a}', 'b': '{b}', 'x': {a}::DOUBLE, 'y': {b}::DOUBLE}}"
    for i, a in enumerate(CORRELATION_COLUMNS) for b in CORRELATION_COLUMNS[i + 1:])

# DuckDB statement of house_correlations without its p-value column; the
# Kendall numerator is a plain self-join, fine for test-sized tables.
HOUSE_CORRELATIONS_SQL = f"""
WITH h AS (SELECT *, row_number() OVER () AS rid FROM houses),
m AS (SELECT rid, unnest([
    {_PAIR_STRUCTS}]) AS q FROM h),
p AS (SELECT rid, q.a AS a, q.b AS b, q.x AS x, q.y AS y FROM m
      WHERE q.x IS NOT NULL AND q.y IS NOT NULL),
r AS (SELECT *,
        rank() OVER (PARTITION BY a, b ORDER BY x)
          + (count(*) OVER (PARTITION BY a, b, x) - 1) / 2.0 AS rx,
        rank() OVER (PARTITION BY a, b ORDER BY y)
          + (count(*) OVER (PARTITION BY a, b, y) - 1) / 2.0 AS ry
      FROM p),
base AS (SELECT a, b, count(*) AS n, corr(x, y) AS r, stddev_pop(x) AS sx, stddev_pop(y) AS sy,
                corr(rx, ry) AS rs FROM r GROUP BY ALL),
k AS (SELECT p1.a, p1.b, sum(sign(p1.x - p2.x) * sign(p1.y - p2.y)) AS s
      FROM p p1 JOIN p p2 ON p1.a = p2.a AND p1.b = p2.b AND p1.rid < p2.rid GROUP BY ALL),
t1 AS (SELECT a, b, sum(c * (c - 1) / 2) AS n1
       FROM (SELECT a, b, x, count(*) AS c FROM p GROUP BY ALL) GROUP BY ALL),
t2 AS (SELECT a, b, sum(c * (c - 1) / 2) AS n2
       FROM (SELECT a, b, y, count(*) AS c FROM p GROUP BY ALL) GROUP BY ALL)
SELECT base.a, base.b, n,
       CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN r END AS pearson,
       CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN rs END AS spearman,
       CASE WHEN n >= 2 AND sx > 0 AND sy > 0
            THEN coalesce(k.s, 0) / sqrt((n * (n - 1) / 2 - n1) * (n * (n - 1) / 2 - n2)) END
         AS kendall
FROM base LEFT JOIN k USING (a, b) JOIN t1 USING (a, b) JOIN t2 USING (a, b)
"""

# DuckDB statement of house_robust_scale over a view named houses.
ROBUST_SCALE_SQL = "WITH q AS (SELECT " + ", ".join(
    f"quantile_cont({c}, [0.25, 0.5, 0.75]) AS q_{c}" for c in ROBUST_COLUMNS) + \
    " FROM houses)\nSELECT id, " + ", ".join(
    f"CASE WHEN q_{c}[3] - q_{c}[1] <> 0 THEN ({c} - q_{c}[2]) / (q_{c}[3] - q_{c}[1]) END AS {c}"
    for c in ROBUST_COLUMNS) + " FROM houses, q\n"

# DuckDB statement of quality_mean_price_report over a view named houses.
QUALITY_MEAN_REPORT_SQL = """
WITH h AS (SELECT * FROM houses WHERE sale_price IS NOT NULL),
o AS (SELECT *, row_number() OVER (ORDER BY id) - 1 AS pos, count(*) OVER () AS n FROM h),
s AS (SELECT *, pos >= n - ceil(n * 0.3) AS is_test FROM o),
q AS (SELECT overall_qual, avg(sale_price) AS qm FROM s WHERE NOT is_test GROUP BY 1),
g AS (SELECT avg(sale_price) AS gm FROM s WHERE NOT is_test),
t AS (SELECT s.id, s.sale_price AS y, coalesce(q.qm, g.gm) AS p
      FROM s LEFT JOIN q ON q.overall_qual = s.overall_qual JOIN g ON true WHERE s.is_test)
SELECT count(*) AS n, 1 - sum((y - p) ^ 2) / sum((y - (SELECT avg(y) FROM t)) ^ 2) AS r2,
       avg(abs(y - p) / y) AS mape, avg(abs(y - p)) AS mae, sqrt(avg((y - p) ^ 2)) AS rmse,
       (SELECT y - p FROM t ORDER BY abs(y - p) DESC, id LIMIT 1) AS max_error
FROM t
"""

# DuckDB statement of house_describe: the per-column statement for every column but id.
HOUSE_DESCRIBE_SQL = "\nUNION ALL\n".join(DESCRIBE_COLUMN_SQL.format(c=c).strip()
                                         for c in CORRELATION_COLUMNS)


def house_class_groups(spark: SparkSession, root: str,
                       groups: dict[str, list[int]] = CLASS_GROUPS) -> DataFrame:
    """Each house's dwelling class and the group of classes it belongs to.

    ``groups`` maps group names to class codes; the one with an empty list
    takes every code that no other lists.
    """
    return houses(spark, root).select("id", "ms_sub_class", grouped_codes("ms_sub_class", groups).alias("group"))
