"""Word statistics of the document corpus: stems and given keywords."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.functions.columns import tokens
from loom.functions.stems import english_stem
from loom.operators.lexicon import phrase_columns
from loom.session import cut_lineage, output_dir
from loom.sources.tables import read_table

LETTERS = r"\p{L}+"
KEYWORDS = ("the", "of the", "der", "que", "les", "de la")


def stemmed_texts(texts: DataFrame, key: str, words: str, stems: DataFrame) -> DataFrame:
    """(key, stemmed): the words of each text in order, each replaced by its stem.

    ``stems`` has (word, stem) once per word.  ``key`` is unique.
    """
    changed = stems.where("stem <> word").select("word", "stem")
    placed = texts.select(key, F.posexplode(words).alias("at", "word")).join(changed, "word", "left")
    joined = F.sort_array(F.collect_list(F.struct("at", F.coalesce("stem", "word").alias("stem"))))
    done = placed.groupBy(key).agg(F.array_join(F.transform(joined, lambda w: w["stem"]), " ").alias("stemmed"))
    return texts.select(key).join(done, key, "left").fillna("", ["stemmed"])


def document_word_stems(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every word of the English documents with its occurrences and its stem.

    Stems are made once per distinct word; the documents with each word replaced
    by its stem are written below ``out``.
    """
    out = out or output_dir(spark, "document_word_stems")
    docs = (read_table(spark, root, "documents").where("lang = 'en' and text is not null")
            .select("doc_id", tokens("text", LETTERS).alias("words")))
    counts = docs.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    stems = cut_lineage(counts.withColumn("stem", english_stem(F.col("word"))))
    stemmed_texts(docs, "doc_id", "words", stems).write.parquet(f"{out}/stemmed")
    return stems


def document_keyword_counts(spark: SparkSession, root: str, keywords: Sequence[str] = KEYWORDS,
                            out: str | None = None) -> DataFrame:
    """Occurrences of each keyword or phrase in every document, one column each.

    The number of documents that hold each is written below ``out``.
    """
    out = out or output_dir(spark, "document_keyword_counts")
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = cut_lineage(phrase_columns(docs, "text", keywords).drop("text"))
    names = found.columns[1:]
    held = found.agg(*[F.count_if(F.col(f"`{n}`") > 0).alias(n) for n in names])
    held.unpivot([], names, "keyword", "documents").write.parquet(f"{out}/documents")
    return found
