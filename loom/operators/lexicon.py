"""Texts measured by given words: counts of words and phrases, polarity, and stems in place."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loom.functions.columns import TERM2, tokens

# words that turn the meaning of the next few around
NEGATIONS = ("not", "no", "never", "neither", "nor", "none", "nobody", "nothing", "without", "cannot")


def phrase_count(words: Column, phrase: Sequence[str]) -> Column:
    """How often the words of ``phrase`` follow each other in the array ``words``, overlaps included."""
    def starts_here(word: Column, at: Column) -> Column:
        found = word == phrase[0]
        for i, later in enumerate(phrase[1:], 1):
            found = found & F.coalesce(F.get(words, at + i) == later, F.lit(False))
        return found

    return F.size(F.filter(words, starts_here)).cast("long")


def phrase_columns(texts: DataFrame, text_col: str, phrases: Sequence[str],
                   names: Sequence[str] | None = None) -> DataFrame:
    """Add one column per word or phrase with its number of occurrences in each text.

    Words are lower-cased runs of two or more letters or digits; a phrase may
    cross punctuation and line ends.  Columns are named after their phrase, with
    ``_`` for spaces, unless ``names`` are given.  Null texts count 0.  A phrase
    without any such word is an error.
    """
    names = names or ["_".join(p.lower().split()) for p in phrases]
    if len(set(names)) < len(phrases):
        raise ValueError("each phrase needs a column name of its own")
    spark = texts.sparkSession
    cut = spark.createDataFrame([(i, p) for i, p in enumerate(phrases)], "i int, phrase string")
    words = {r["i"]: r["words"] for r in cut.select("i", tokens("phrase", TERM2).alias("words")).collect()}
    empty = [p for i, p in enumerate(phrases) if not words[i]]
    if empty:
        raise ValueError(f"no word of two or more letters in {empty}")
    held = texts.withColumn("_words", tokens(text_col, TERM2))
    return held.withColumns({name: phrase_count(F.col("_words"), words[i])
                             for i, name in enumerate(names)}).drop("_words")


def text_polarity(texts: DataFrame, key: str, words: str, lexicon: DataFrame,
                  negations: Sequence[str] = NEGATIONS, reach: int = 3) -> DataFrame:
    """(key, polarity, n_rated): mean value of each text's rated words, between -1 and 1.

    ``lexicon`` has each ``word`` once with its ``value`` from -1 to 1.  A rated
    word counts with the opposite sign if an odd number of ``negations`` stands
    among the ``reach`` words before it.  Texts without rated words get 0.
    ``key`` is unique and ``words`` an array; a null array has no words.
    """
    no = F.array(*[F.lit(n) for n in negations]).cast("array<string>")

    def turned(at: Column) -> Column:
        before = F.slice(words, F.greatest(at - reach, F.lit(0)) + 1, F.least(at, F.lit(reach)))
        return F.size(F.filter(before, lambda w: F.array_contains(no, w))) % 2

    each = F.transform(words, lambda w, at: F.struct(w.alias("word"), turned(at).alias("turned")))
    # a word counts once per text and direction before it meets the lexicon
    met = (texts.select(key, F.inline(each)).groupBy(key, "word", "turned").agg(F.count("*").alias("n"))
           .join(lexicon.select("word", "value"), "word"))
    sign = 1 - 2 * F.col("turned")
    rated = met.groupBy(key).agg((F.sum(F.col("n") * sign * F.col("value")) / F.sum("n")).alias("polarity"),
                                 F.sum("n").alias("n_rated"))
    return texts.select(key).join(rated, key, "left").fillna(0.0, ["polarity"]).fillna(0, ["n_rated"])
