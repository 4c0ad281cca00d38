"""Labels of embedded texts: by a classifier, by likeness to each label, and how right they are."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.operators.metrics import label_confusion, label_curves, multiclass_report
from loom.operators.ordering import head_split
from loom.session import cut_lineage, output_dir
from loom.sources.tables import read_table


def split_vectors(vectors: DataFrame, test_size: float = 0.3) -> DataFrame:
    """(vec_id, label, embedding, usable, split), one row per vector.

    Usable vectors hold finite numbers only and have the most frequent length
    among such vectors (ties: the longer).  Of the usable ones with a label, the
    last by id are the holdout; the split of all others is null.
    """
    numbers = F.col("embedding").cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    x = vectors.select("vec_id", "label", numbers.alias("embedding"),
                       F.when(finite, F.size(numbers)).alias("size"))
    usual = (x.where("size > 0").groupBy("size").count()
             .orderBy(F.desc("count"), F.desc("size")).first())
    size = F.lit(usual["size"] if usual else None).cast("int")
    x = x.withColumn("usable", F.coalesce(F.col("size") == size, F.lit(False))).drop("size")
    known = F.col("usable") & F.col("label").isNotNull()
    return head_split(x.where(known), ["vec_id"], test_size).unionByName(
        x.where(~known).withColumn("split", F.lit(None).cast("string")))


def label_vectors(train: DataFrame) -> DataFrame:
    """(label, centre): the mean embedding of each label, element by element."""
    mean = Summarizer.mean(array_to_vector("embedding"))
    return train.groupBy("label").agg(vector_to_array(mean).alias("centre"))


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def label_by_similarity(vectors: DataFrame, centres: DataFrame) -> DataFrame:
    """The cosine of every vector to every label's centre, and the closest label.

    ``share`` divides the positive cosines of a vector to a sum of one.  A
    cosine with a vector of length 0 is 0, so a vector without direction goes
    to the smallest label.  Returns the columns of ``vectors`` but the
    embedding, with label_seen (its own label), label, cosine, share, predicted.
    """
    # all centres in one row: each vector then meets them in place, and no row is paired twice
    length = F.sqrt(_dot(F.col("centre"), F.col("centre")))
    one_row = centres.select("label", "centre", length.alias("length")).agg(
        F.sort_array(F.collect_list(F.struct("label", "centre", "length"))).alias("centres"))
    own = F.col("embedding")
    scaled = vectors.withColumn("size", F.sqrt(_dot(own, own))).join(one_row)
    cosine = F.transform("centres", lambda c: F.struct(
        c["label"].alias("label"), F.coalesce(F.try_divide(
            _dot(own, c["centre"]), F.col("size") * c["length"]), F.lit(0.0)).alias("cosine")))
    kept = [c for c in vectors.columns if c not in ("embedding", "label")]
    found = scaled.select(*kept, F.col("label").alias("label_seen"), cosine.alias("all"))
    total = F.aggregate("all", F.lit(0.0), lambda s, x: s + F.greatest(x["cosine"], F.lit(0.0)))
    best = F.array_min(F.transform("all", lambda x: F.struct(-x["cosine"], x["label"])))
    found = found.select("*", total.alias("total"), best["label"].alias("best"))
    return found.select(*kept, "label_seen", "total", "best", F.inline("all")).select(
        *kept, "label_seen", "label", "cosine",
        F.coalesce(F.try_divide(F.greatest("cosine", F.lit(0.0)), F.col("total")), F.lit(0.0)).alias("share"),
        (F.col("label") == F.col("best")).alias("predicted"))


def embedding_label_by_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Closest label of every usable vector by cosine to the labels' mean vectors."""
    x = cut_lineage(split_vectors(read_table(spark, root, "embeddings")))
    return (label_by_similarity(x.where("usable"), label_vectors(x.where("split = 'train'")))
            .select("vec_id", "label", "cosine", "share", "predicted"))


def embedding_multiclass_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """How right the closest label is on the holdout, per label and over all.

    Counts of true against predicted labels and the points of each label's ROC
    and precision-recall curves are written below ``out``.
    """
    out = out or output_dir(spark, "embedding_multiclass_report")
    x = cut_lineage(split_vectors(read_table(spark, root, "embeddings")))
    centres = label_vectors(x.where("split = 'train'"))
    scores = cut_lineage(label_by_similarity(x.where("split = 'test'"), centres)
                         .withColumnRenamed("label_seen", "actual"))
    labels = centres.select("label")
    label_confusion(scores, labels).write.parquet(f"{out}/confusion")
    label_curves(scores, "share").write.parquet(f"{out}/curves")
    return multiclass_report(scores, labels, "share")


def embedding_classifier_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """A classifier on frozen embeddings: the label and its probability for every usable vector.

    A multinomial logistic regression learns from the first 70% of the labelled
    vectors.  Below ``out`` lie the fitted model, the report, confusion counts
    and curves of the holdout, and the vectors that cannot be used.
    """
    out = out or output_dir(spark, "embedding_classifier_job")
    x = cut_lineage(split_vectors(read_table(spark, root, "embeddings")))
    x.where(~F.col("usable")).select("vec_id", "label").write.parquet(f"{out}/unusable")
    train, usable = x.where("split = 'train'"), x.where("usable")
    labels = [r["label"] for r in train.select("label").distinct().orderBy("label").collect()]
    if len(labels) < 2:  # nothing to tell apart
        only = F.lit(labels[0] if labels else None).cast("int")
        return usable.select("vec_id", "label", "split", only.alias("predicted"),
                             F.when(only.isNotNull(), 1.0).alias("probability"))
    names = F.array(*[F.lit(v) for v in labels])
    features = array_to_vector("embedding")
    model = (LogisticRegression(labelCol="code", regParam=1e-3, maxIter=50, family="multinomial")
             .fit(train.select(features.alias("features"),
                               (F.array_position(names, F.col("label")) - 1).cast("double").alias("code"))))
    model.write().save(f"{out}/model")
    scored = (model.transform(usable.withColumn("features", features))
              .withColumn("chances", vector_to_array("probability")))
    best = F.array_max("chances")
    found = scored.select("vec_id", "label", "split", "chances", best.alias("probability"),
                          names[F.array_position("chances", best).cast("int") - 1].alias("predicted"))
    found = cut_lineage(found)
    each = F.inline(F.arrays_zip(names.alias("label"), F.col("chances").alias("chance")))
    scores = cut_lineage(
        found.where("split = 'test'").select("vec_id", F.col("label").alias("actual"),
                                             F.col("predicted").alias("best"), each)
        .withColumn("predicted", F.col("label") == F.col("best")))
    known = train.select("label").distinct()
    multiclass_report(scores, known, "chance").write.parquet(f"{out}/report")
    label_confusion(scores, known).write.parquet(f"{out}/confusion")
    label_curves(scores, "chance").write.parquet(f"{out}/curves")
    return found.select("vec_id", "label", "split", "predicted", "probability")
