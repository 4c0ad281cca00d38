"""Word vectors of the whole article vocabulary: as a matrix by token id, and as groups on a plane."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.operators.text import frequency_ids
from loom.plans.articles import article_word_vectors, word_docs
from loom.session import output_dir

SIZE = 300


def article_vocabulary_vectors(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The vector of every token by its frequency rank; zeros for the padding id 0 and for words without one."""
    out = out or output_dir(spark, "article_vocabulary_vectors")
    article_word_vectors(spark, root, SIZE, out=f"{out}/trained")
    vectors = spark.read.parquet(f"{out}/trained/vectors").select(
        F.col("word").alias("token"), vector_to_array("vector", "float32").alias("vector"))
    ids = frequency_ids(word_docs(spark, root), "article_id", "tokens").select(F.col("id").cast("long"), "token")
    padding = spark.range(1).select("id", F.lit(None).cast("string").alias("token"))
    zeros = F.array_repeat(F.lit(0.0).cast("float"), SIZE)
    (ids.unionAll(padding).join(vectors, "token", "left")
     .select("id", "token", F.coalesce("vector", zeros).alias("vector")).write.parquet(f"{out}/matrix"))
    return spark.read.parquet(f"{out}/matrix")


def map_words(words: DataFrame, clusters: int = 3, seed: int = 42) -> DataFrame:
    """(token, cluster, x, y) from (token, vector): groups by direction, and the two main components.

    Vectors are brought to length 1, so distances between them follow their
    cosine; a zero vector stays zero.
    """
    rows = words.select("token", array_to_vector("vector").alias("raw"))
    model = Pipeline(stages=[Normalizer(inputCol="raw", outputCol="unit"),
                             KMeans(k=clusters, seed=seed, featuresCol="unit", predictionCol="cluster"),
                             PCA(k=2, inputCol="unit", outputCol="plane")]).fit(rows)
    place = vector_to_array("plane")
    return model.transform(rows).select("token", "cluster", place[0].alias("x"), place[1].alias("y"))


def article_word_map(spark: SparkSession, root: str) -> DataFrame:
    """Every word of the articles in one of three groups by meaning, and its place on a plane."""
    return map_words(article_vocabulary_vectors(spark, root).where("token is not null"))
