"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame, which
is written as Parquet and read again as the next stage's ``docs``.  All stages
but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.llm.batches import read_documents
from loom.llm.language_id import language_columns, train_language_model
from loom.llm.ngram_join import link_near_duplicates
from loom.llm.packing import pack_tokens
from loom.llm.personal_data import redact
from loom.llm.substring_dedup import remove_repeats
from loom.session import output_dir

LEAST_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the labelled languages; the rest goes.

    The classifier learns from the labels in ``docs``.  Rejected are texts
    without a letter and those for which no language is more likely than all others together.
    Without any label to learn from, every text with a letter stays.
    """
    model = train_language_model(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_columns(docs, model)
    return found.where(F.col("score") >= LEAST_SCORE).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of exact and near copies."""
    kept = link_near_duplicates(docs).where("kept").select("row_key").distinct()
    keyed = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    return keyed.join(kept, "row_key").dropDuplicates(["row_key"]).select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the passages of 20 words and more that occur earlier.

    A text that loses nothing stays as it is; one that loses every word goes.
    """
    found = remove_repeats(docs, carry=docs.columns)
    text = F.when(F.col("n_removed") == 0, F.col("carried.text")).otherwise(F.col("kept"))
    return _with_text(docs, found.where((F.col("n_removed") == 0) | (F.col("kept") != ""))
                      .select("carried.*", text.alias("new_text")).drop("_", "text")
                      .withColumnRenamed("new_text", "text"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts with e-mail and IP addresses, card and phone numbers replaced by their kind."""
    return _with_text(docs, redact(docs))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of 2048 ids, one row per piece of a document."""
    return pack_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``docs`` and a number of characters that fits its texts."""
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed = changed.withColumn("n_chars", F.length("text").cast(kind))
    return changed.select(docs.columns)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; every stage's result stays in the run's output folder."""
    docs, out = read_documents(spark, sf_dir), output_dir(spark, "corpus-pipeline")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{out}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
