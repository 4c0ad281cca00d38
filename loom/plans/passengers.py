"""Jobs over the passenger manifest: profiling, tests, features and a classifier.

Labelled passengers are those with a known ``survived``; repeated manifest
rows are exact copies, so one row per ``passenger_id`` is kept.  Splits
follow passenger id order and are computed with range-bucketed positions
(:mod:`loom.operators.ordering`), never in a single task.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.functions.columns import fold_case, seeded_uniform
from loom.operators import metrics, profile, stats
from loom.operators.bivariate import class_lines, class_shares
from loom.operators.ordering import dense_codes, global_position, head_split
from loom.session import output_dir
from loom.sources.tables import check_schema, read_table

SEED = 42


def passengers(spark: SparkSession, root: str) -> DataFrame:
    """One row per passenger id (repeated rows are copies)."""
    return read_table(spark, root, "passengers").dropDuplicates(["passenger_id"])


def labelled(spark: SparkSession, root: str) -> DataFrame:
    return passengers(spark, root).filter(F.col("survived").isNotNull())


def passenger_split(spark: SparkSession, root: str, test_size: float = 0.3,
                    out: str | None = None) -> DataFrame:
    """Last ceil(n*test_size) labelled passengers by id are 'test', the rest 'train'.

    Writes the survival share of each side.
    """
    out = out or output_dir(spark, "passenger_split")
    s = head_split(labelled(spark, root), ["passenger_id"], test_size)
    s.select("passenger_id", "split", "survived").write.parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    (rows.groupBy("split").agg(F.count("*").alias("n"), F.avg("survived").alias("survival_share"))
         .write.parquet(f"{out}/sides"))
    return rows.select("passenger_id", "split")


def passenger_class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Count and percent of labelled passengers per survival class."""
    g = labelled(spark, root).groupBy("survived").agg(F.count("*").alias("n"))
    total = g.agg(F.sum("n")).first()[0]
    return g.withColumn("pct", 100.0 * F.col("n") / F.lit(total))


def survival_by_class_sex(spark: SparkSession, root: str) -> DataFrame:
    """Survival counts and share within each class and (normalised) sex."""
    x = labelled(spark, root).withColumn("sex", fold_case("sex"))
    g = x.groupBy("pclass", "sex", "survived").agg(F.count("*").alias("n"))
    t = g.groupBy("pclass", "sex").agg(F.sum("n").alias("_t"))
    return g.join(t, ["pclass", "sex"]).select("pclass", "sex", "survived", "n",
                                               (100.0 * F.col("n") / F.col("_t")).alias("pct"))


def missing_age_effect(spark: SparkSession, root: str) -> DataFrame:
    """Survival where age is missing against where it is present."""
    x = labelled(spark, root).withColumn("age_missing", F.col("age").isNull())
    return x.groupBy("age_missing").agg(F.count("*").alias("n"),
                                        F.sum("survived").cast("long").alias("survived_n")) \
            .withColumn("rate", F.col("survived_n") / F.col("n"))


def passenger_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile every manifest column over all rows, repeats included."""
    return profile.table_profile(read_table(spark, root, "passengers"))


def embarked_label_encode(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Sorted 0-based codes of the port of embarkation, -1 for null; writes the mapping."""
    out = out or output_dir(spark, "embarked_label_encode")
    p = passengers(spark, root)
    codes = dense_codes(p, "embarked")
    codes.write.parquet(f"{out}/mapping")
    mapping = spark.read.parquet(f"{out}/mapping")
    return (p.join(F.broadcast(mapping), "embarked", "left")
             .select("passenger_id", "embarked",
                     F.coalesce("code", F.lit(-1)).cast("int").alias("code")))


def fare_histogram(spark: SparkSession, root: str, bins: int = 100) -> DataFrame:
    """Histogram of mean-filled fares strictly between the lowest and highest decile edges."""
    p = passengers(spark, root)
    mean = p.agg(F.avg("fare")).first()[0]
    filled = p.select(F.coalesce(F.col("fare"), F.lit(mean)).alias("fare"))
    lo, hi = filled.agg(F.min("fare"), F.max("fare")).first()
    kept = filled.filter((F.col("fare") > lo) & (F.col("fare") < hi))
    return profile.equal_width_histogram(kept, "fare", bins)


def fare_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts of fare per class."""
    p = passengers(spark, root).filter(F.col("fare").isNotNull())
    return profile.box_stats(p, ["pclass"], "fare")


def age_density_by_survival(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian density of age per survival class on ages 0..80 (Scott bandwidth)."""
    x = labelled(spark, root).filter(F.col("age").isNotNull())
    d = profile.gaussian_density(x, ["survived"], "age", list(range(81)))
    return d.select("survived", F.col("_x").cast("int").alias("age"), "density")


def fare_roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """ROC curve and AUC of fare as a survival score."""
    x = labelled(spark, root).filter(F.col("fare").isNotNull())
    return metrics.roc_curve(x, "fare", "survived")


def fare_pr_curve(spark: SparkSession, root: str) -> DataFrame:
    """Precision-recall curve and area of fare as a survival score."""
    x = labelled(spark, root).filter(F.col("fare").isNotNull())
    return metrics.pr_curve(x, "fare", "survived")


def sex_rule_report(spark: SparkSession, root: str) -> DataFrame:
    """Classification report of the rule 'female survives'."""
    x = labelled(spark, root).withColumn(
        "predicted", F.when(fold_case("sex") == "female", 1).otherwise(0))
    return metrics.binary_report(x, "survived", "predicted")


CATEGORICAL = ["sex", "pclass", "embarked", "cabin", "sibsp", "parch"]


def cramers_v_survival(spark: SparkSession, root: str) -> DataFrame:
    """Chi-square, p-value and bias-corrected Cramer's V of survival with each category."""
    x = (labelled(spark, root).withColumn("sex", fold_case("sex"))
         .withColumn("cabin", F.substring("cabin", 1, 1)))
    return stats.chi2_against(x, CATEGORICAL, "survived", [0, 1])


def _prepared(spark: SparkSession, root: str, test_size: float = 0.3) -> DataFrame:
    x = head_split(labelled(spark, root), ["passenger_id"], test_size)
    return x.withColumn("sex", fold_case("sex"))


def passenger_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Impute, one-hot and min-max scale passenger features.

    Means of age and fare come from all labelled rows; the scaling bounds
    from the train split only.  The fitted values are written as a table.
    """
    out = out or output_dir(spark, "passenger_features")
    x = _prepared(spark, root)
    means = x.agg(F.avg("age").alias("age_mean"), F.avg("fare").alias("fare_mean")).first()
    x = (x.withColumn("age", F.coalesce("age", F.lit(means["age_mean"])))
          .withColumn("fare", F.coalesce("fare", F.lit(means["fare_mean"])))
          .withColumn("embarked", F.coalesce("embarked", F.lit("missing"))))
    b = x.filter(F.col("split") == "train").agg(
        F.min("age").alias("age_min"), F.max("age").alias("age_max"),
        F.min("fare").alias("fare_min"), F.max("fare").alias("fare_max")).first()
    fitted = spark.createDataFrame([{**means.asDict(), **b.asDict()}])
    fitted.write.parquet(f"{out}/fitted")

    def scaled(c):
        lo, hi = b[f"{c}_min"], b[f"{c}_max"]
        return ((F.col(c) - F.lit(lo)) / F.lit((hi - lo) if hi != lo else 1.0)).alias(f"{c}_s")

    onehot = [F.when(F.col("sex") == v, 1).otherwise(0).alias(f"sex_{v}") for v in ("female", "male")]
    onehot += [F.when(F.col("embarked") == v, 1).otherwise(0).alias(f"embarked_{v.lower()}")
               for v in ("C", "Q", "S", "missing")]
    return x.select("passenger_id", "split", "survived", "pclass", scaled("age"), scaled("fare"),
                    *onehot)


def passenger_folds(spark: SparkSession, root: str, k: int = 5, seed: int = SEED) -> DataFrame:
    """Five folds stratified by survival: a seeded shuffle, then positions mod k per class."""
    x = labelled(spark, root).withColumn("_u", seeded_uniform(seed, "passenger_id"))
    x = global_position(x, ["_u", "passenger_id"], keys=["survived"], name="_p")
    return x.select("passenger_id", F.pmod("_p", F.lit(k)).cast("int").alias("fold"))


def passenger_downsample(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Keep every minority row and as many seeded-random majority rows."""
    x = labelled(spark, root)
    counts = {r["survived"]: r["n"] for r in x.groupBy("survived").count()
              .withColumnRenamed("count", "n").collect()}
    if len(counts) < 2:
        return x.select("passenger_id", "survived")
    minority = min(counts, key=lambda c: (counts[c], c))
    size = counts[minority]
    x = x.withColumn("_u", seeded_uniform(seed, "passenger_id"))
    x = global_position(x, ["_u", "passenger_id"], keys=["survived"], name="_p")
    keep = (F.col("survived") == minority) | (F.col("_p") < size)
    return x.filter(keep).select("passenger_id", "survived")


def passenger_upsample(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Every majority row once, and as many seeded draws with replacement from the minority."""
    x = labelled(spark, root).select("passenger_id", "survived")
    counts = {r["survived"]: r["count"] for r in x.groupBy("survived").count().collect()}
    if len(counts) < 2:
        return x
    majority = min(counts, key=lambda c: (-counts[c], c))
    (minority,) = counts.keys() - {majority}
    placed = global_position(x.where(F.col("survived") == minority), ["passenger_id"], name="_p")
    draws = (spark.range(counts[majority])
             .select(F.floor(seeded_uniform(seed, "id") * counts[minority]).alias("_p")))
    return (x.where(F.col("survived") == majority)
            .unionAll(draws.join(placed, "_p").select("passenger_id", "survived")))


def survival_by_fare_decile(spark: SparkSession, root: str) -> DataFrame:
    """Shares of survivors and victims in each decile of fare."""
    return class_shares(labelled(spark, root), "fare", "survived").select(
        "bin", "survived", "lo", "hi", "n", "share")


def survivors_by_deck_class(spark: SparkSession, root: str) -> DataFrame:
    """Survivors per cabin deck, one column per class; null where nobody had that deck and class."""
    deck = F.when(F.col("cabin") != "", F.substring("cabin", 1, 1)).otherwise("missing")
    wide = (labelled(spark, root).groupBy(deck.alias("deck")).pivot("pclass", [1, 2, 3])
            .agg(F.sum((F.col("survived") == 1).cast("long"))))
    return wide.withColumnsRenamed({str(c): f"class_{c}" for c in (1, 2, 3)})


def fare_age_line_by_survival(spark: SparkSession, root: str) -> DataFrame:
    """The regression line of fare on age, for survivors and victims apart."""
    return class_lines(labelled(spark, root), "age", "fare", "survived")


# ---------------------------------------------------------------- classifier

MODEL_NUMERIC = ["pclass", "age", "fare", "sibsp", "parch"]
MODEL_CATEGORICAL = ["sex", "embarked", "deck", "title", "sex_class"]
# Honorifics common enough to stand alone; every other title counts as 'other'.
TITLES = ["Mr", "Mrs", "Miss", "Master", "Mme"]


def prepare_for_model(df: DataFrame, fitted: dict) -> DataFrame:
    """Apply the train-fitted imputation: means for age and fare, mode for embarked."""
    return (df.withColumn("sex", fold_case("sex"))
              .withColumn("age", F.coalesce("age", F.lit(fitted["age"])))
              .withColumn("fare", F.coalesce("fare", F.lit(fitted["fare"])))
              .withColumn("embarked", F.coalesce("embarked", F.lit(fitted["embarked"])))
              .withColumn("deck", F.coalesce(F.substring("cabin", 1, 1), F.lit("missing")))
              .withColumn("family", F.col("sibsp") + F.col("parch"))
              .withColumn("title", title_of("name"))
              .withColumn("sex_class", F.concat_ws("_", F.col("sex"), F.col("pclass").cast("string"))))


def title_of(name: str) -> F.Column:
    """The honorific between the comma and the first full stop of a manifest name."""
    t = F.trim(F.regexp_extract(F.col(name), r",\s*([^.]+)\.", 1))
    return F.when(t.isin(*TITLES), t).otherwise(F.lit("other"))


def survival_pipeline() -> Pipeline:
    idx = StringIndexer(inputCols=MODEL_CATEGORICAL,
                        outputCols=[f"{c}_idx" for c in MODEL_CATEGORICAL],
                        handleInvalid="keep", stringOrderType="alphabetAsc")
    ohe = OneHotEncoder(inputCols=[f"{c}_idx" for c in MODEL_CATEGORICAL],
                        outputCols=[f"{c}_vec" for c in MODEL_CATEGORICAL], handleInvalid="keep")
    vec = VectorAssembler(inputCols=MODEL_NUMERIC + ["family"] +
                          [f"{c}_vec" for c in MODEL_CATEGORICAL], outputCol="features")
    lr = LogisticRegression(labelCol="survived", featuresCol="features", regParam=0.01,
                            standardization=True)
    return Pipeline(stages=[idx, ohe, vec, lr])


def survival_classifier_job(spark: SparkSession, root: str, test_size: float = 0.3,
                            out: str | None = None) -> DataFrame:
    """Train a survival classifier on labelled passengers and score the unlabelled ones.

    Steps: validate the input schema, drop repeated rows, hold out the last
    30% of labelled ids, fit imputation values and levels on train only, fit a
    regularised logistic-regression pipeline, write holdout metrics (accuracy, AUC, precision,
    recall, F1), persist the fitted values and model, write predictions.
    """
    out = out or output_dir(spark, "survival_classifier_job")
    raw = check_schema(read_table(spark, root, "passengers"), "passengers")
    p = raw.dropDuplicates(["passenger_id"])
    lab = head_split(p.filter(F.col("survived").isNotNull()), ["passenger_id"], test_size)
    train = lab.filter(F.col("split") == "train")
    mode = (train.filter(F.col("embarked").isNotNull()).groupBy("embarked").count()
                 .orderBy(F.col("count").desc(), "embarked").first())
    means = train.agg(F.avg("age").alias("age"), F.avg("fare").alias("fare")).first()
    fitted = {"age": means["age"], "fare": means["fare"],
              "embarked": mode["embarked"] if mode else "missing"}
    spark.createDataFrame([fitted]).write.parquet(f"{out}/preparation")
    model = survival_pipeline().fit(prepare_for_model(train, fitted))
    model.write().save(f"{out}/model")
    model = PipelineModel.load(f"{out}/model")
    p1 = vector_to_array(F.col("probability"))[1]
    test = model.transform(prepare_for_model(lab.filter(F.col("split") == "test"), fitted)) \
                .withColumn("p", p1).withColumn("pred", (F.col("p") > 0.5).cast("int"))
    test = test.select("passenger_id", "survived", "p", "pred").persist()
    auc = metrics.roc_curve(test, "p", "survived").first()["auc"]
    rep = {r["class"]: r for r in metrics.binary_report(test, "survived", "pred").collect()}
    spark.createDataFrame([{
        "n": int(test.count()), "accuracy": float(rep["1"]["accuracy"]), "auc": float(auc),
        "precision": float(rep["1"]["precision"]), "recall": float(rep["1"]["recall"]),
        "f1": float(rep["1"]["f1"])}]).write.parquet(f"{out}/holdout_metrics")
    test.unpersist()
    unl = p.filter(F.col("survived").isNull())
    pred = model.transform(prepare_for_model(unl, fitted)).withColumn("probability", p1)
    (pred.select("passenger_id", "probability",
                 (F.col("probability") > 0.5).cast("int").alias("survived"))
         .write.parquet(f"{out}/predictions"))
    return spark.read.parquet(f"{out}/predictions")


# DuckDB statement of passenger_class_balance over a view named passengers.
CLASS_BALANCE_SQL = """
WITH p AS (SELECT DISTINCT ON (passenger_id) * FROM passengers WHERE survived IS NOT NULL),
g AS (SELECT survived, COUNT(*) AS n FROM p GROUP BY 1)
SELECT survived, n, 100.0 * n / SUM(n) OVER () AS pct FROM g
"""


# DuckDB statement of missing_age_effect over a view named passengers.
MISSING_AGE_SQL = """
WITH p AS (SELECT DISTINCT ON (passenger_id) * FROM passengers WHERE survived IS NOT NULL)
SELECT age IS NULL AS age_missing, COUNT(*) AS n, SUM(survived)::BIGINT AS survived_n,
       SUM(survived) / COUNT(*) AS rate
FROM p GROUP BY 1
"""

# DuckDB statement of survival_by_class_sex over a view named passengers.
CLASS_SEX_SQL = """
WITH p AS (SELECT DISTINCT ON (passenger_id) pclass, lower(trim(sex)) AS sex, survived
           FROM passengers WHERE survived IS NOT NULL),
g AS (SELECT pclass, sex, survived, COUNT(*) AS n FROM p GROUP BY ALL)
SELECT pclass, sex, survived, n, 100.0 * n / SUM(n) OVER (PARTITION BY pclass, sex) AS pct FROM g
"""

# DuckDB statement of passenger_split over a view named passengers.
PASSENGER_SPLIT_SQL = """
WITH p AS (SELECT DISTINCT passenger_id FROM passengers WHERE survived IS NOT NULL),
o AS (SELECT passenger_id, row_number() OVER (ORDER BY passenger_id) - 1 AS pos,
             count(*) OVER () AS n FROM p)
SELECT passenger_id, CASE WHEN pos >= n - ceil(n * 0.3) THEN 'test' ELSE 'train' END AS split
FROM o
"""

# DuckDB statement of embarked_label_encode over a view named passengers.
EMBARKED_CODES_SQL = """
WITH p AS (SELECT DISTINCT ON (passenger_id) passenger_id, embarked FROM passengers),
l AS (SELECT embarked, row_number() OVER (ORDER BY embarked) - 1 AS code
      FROM (SELECT DISTINCT embarked FROM p WHERE embarked IS NOT NULL))
SELECT p.passenger_id, p.embarked, CAST(coalesce(l.code, -1) AS INTEGER) AS code
FROM p LEFT JOIN l USING (embarked)
"""

# DuckDB statement of fare_histogram over a view named passengers.
FARE_HISTOGRAM_SQL = """
WITH p AS (SELECT DISTINCT ON (passenger_id) * FROM passengers),
m AS (SELECT avg(fare) AS mf FROM p),
f AS (SELECT coalesce(fare, mf) AS fare FROM p, m),
e AS (SELECT min(fare) AS lo0, max(fare) AS hi0 FROM f),
k AS (SELECT fare FROM f, e WHERE fare > lo0 AND fare < hi0),
b AS (SELECT min(fare) AS lo, max(fare) AS hi, (max(fare) - min(fare)) / 100 AS w FROM k),
c AS (SELECT least(greatest(CAST(floor((fare - lo) / CASE WHEN w > 0 THEN w ELSE 1 END) AS INTEGER)
                            + 1, 1), 100) AS bin, count(*) AS n
      FROM k, b GROUP BY 1),
g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 101))
SELECT g.bin, b.lo + (g.bin - 1) * b.w AS lo, b.lo + g.bin * b.w AS hi, coalesce(c.n, 0) AS n
FROM g JOIN b ON true LEFT JOIN c ON c.bin = g.bin
"""

# DuckDB statement of sex_rule_report over a view named passengers.
SEX_RULE_SQL = """
WITH p AS (SELECT DISTINCT ON (passenger_id) * FROM passengers WHERE survived IS NOT NULL),
x AS (SELECT survived AS y, CASE WHEN lower(trim(sex)) = 'female' THEN 1 ELSE 0 END AS yhat FROM p),
cls AS (SELECT c.k AS cls,
               sum(CASE WHEN y = c.k AND yhat = c.k THEN 1 ELSE 0 END) AS tp,
               sum(CASE WHEN y <> c.k AND yhat = c.k THEN 1 ELSE 0 END) AS fp,
               sum(CASE WHEN y = c.k AND yhat <> c.k THEN 1 ELSE 0 END) AS fn
        FROM x, (VALUES (0), (1)) AS c(k) GROUP BY c.k),
acc AS (SELECT avg(CASE WHEN y = yhat THEN 1.0 ELSE 0.0 END) AS accuracy, count(*) AS n FROM x),
m AS (SELECT cls, tp, fp, fn, tp + fn AS support,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall FROM cls),
m2 AS (SELECT *, CASE WHEN precision + recall > 0
                      THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1 FROM m)
SELECT CAST(cls AS VARCHAR) AS class, precision, recall, f1, support, tp, fp, fn, accuracy
FROM m2, acc
UNION ALL
SELECT 'macro', avg(precision), avg(recall), avg(f1), any_value(n), NULL, NULL, NULL,
       any_value(accuracy) FROM m2, acc
UNION ALL
SELECT 'weighted', sum(precision * support) / any_value(n), sum(recall * support) / any_value(n),
       sum(f1 * support) / any_value(n), any_value(n), NULL, NULL, NULL, any_value(accuracy)
FROM m2, acc
"""
