"""Entities that articles name: a graph of those named together, and mentions as features."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.functions.columns import tokens
from loom.plans.articles import corpus
from loom.session import output_dir

Tagger = Callable[[Column], Column]


def foreign_words(sentence: Column) -> Column:
    """Lower-cased words with a letter other than a to z: a tagger for texts without any marks."""
    return F.filter(tokens(sentence), lambda t: t.rlike(r"[\p{L}&&[^a-z]]"))


def entity_links(docs: DataFrame, key: str, text: str, tagger: Tagger) -> tuple[DataFrame, DataFrame]:
    """Entities named in one sentence, and how many documents name each entity.

    ``tagger`` maps a column of sentences to arrays of entities; a pandas
    function serves as well as an expression.  Sentences end in a full stop or
    question mark.  Returns (source, target, sentences, articles), source before
    target, and (entity, articles).
    """
    sentences = docs.select(key, F.explode(F.split(text, r"[.?]")).alias("sentence"))
    named = sentences.select(key, F.array_sort(F.array_distinct(F.array_compact(
        tagger(F.col("sentence"))))).alias("named")).where(F.size("named") > 0)
    entities = (named.select(key, F.explode("named").alias("entity")).distinct()
                .groupBy("entity").agg(F.count("*").alias("articles")))
    pairs = (named.select(key, "named", F.posexplode("named").alias("place", "source"))
             .select(key, "source", F.explode(F.slice("named", F.col("place") + 2, F.size("named")))
                     .alias("target")))
    # sums within a document come first, so that a common pair is one row per document
    links = (pairs.groupBy(key, "source", "target").agg(F.count("*").alias("sentences"))
             .groupBy("source", "target").agg(F.sum("sentences").alias("sentences"),
                                              F.count("*").alias("articles")))
    return links, entities


def article_entity_graph_job(spark: SparkSession, root: str, tagger: Tagger = foreign_words,
                             out: str | None = None) -> DataFrame:
    """Link the entities that sentences of the articles name together.

    Writes the links, and each entity with its articles and linked entities.
    """
    out = out or output_dir(spark, "article_entity_graph_job")
    links, entities = entity_links(corpus(spark, root), "article_id", "clean_text", tagger)
    links.write.parquet(f"{out}/links")
    links = spark.read.parquet(f"{out}/links")
    linked = (links.select(F.explode(F.array("source", "target")).alias("entity"))
              .groupBy("entity").agg(F.count("*").alias("linked")))
    (entities.join(linked, "entity", "left").fillna(0, ["linked"])
     .write.parquet(f"{out}/entities"))
    return links


def entity_mentions(docs: DataFrame, key: str, text: str, taggers: dict[str, Tagger]) -> DataFrame:
    """(key, entity, n_<type>...): how often a document names an entity, per type.

    ``taggers`` maps each type to the expression that finds its entities.
    """
    def typed(kind: str) -> Column:
        return F.transform(F.array_compact(taggers[kind](F.col(text))), lambda e: F.struct(
            e.alias("entity"), F.lit(kind).alias("kind")))

    found = F.concat(*map(typed, taggers))
    return (docs.select(key, F.explode(found).alias("_e")).groupBy(key, F.col("_e.entity").alias("entity"))
            .agg(*[F.count_if(F.col("_e.kind") == kind).alias(f"n_{kind}") for kind in taggers]))


def capitalised(text: Column) -> Column:
    """Words that start with a capital letter, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"(?<![\p{L}\p{N}])\p{Lu}[\p{L}\p{N}]*"), F.lit(0)), F.lower)


ENTITY_TYPES: dict[str, Tagger] = {"name": capitalised, "foreign": foreign_words}


def article_entity_features(spark: SparkSession, root: str,
                            taggers: dict[str, Tagger] = ENTITY_TYPES) -> DataFrame:
    """Mentions of each entity in each article, with one count column per type."""
    return entity_mentions(corpus(spark, root), "article_id", "clean_text", taggers)
