"""Spelling variants: each word of a corpus with its near words and the usual form of it.

Two words are near if one inserted, deleted or replaced letter separates them.
Every word is walked through a trie of beginnings and a trie of endings.  The
pair (node of the letters before a place, node of the letters after it) names
the word with that place skipped, or whole if nothing lies between.  Near words
meet in one such pair, so no two words are compared that do not share one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loom.session import cut_lineage


def _places(word: Column) -> Column:
    """The node pairs of a word: with each letter skipped, and cut between letters.

    Nodes are numbered by a hash of their path, so that all tasks number alike.
    ``skips`` tells skipped letters from cuts.  Skipping any letter of a run of
    equal ones gives the same shorter word; only the run's first is ``new``.
    """
    size = F.char_length(word)

    def pair(at: Column, skip: int) -> Column:
        letter = F.substring(word, at, F.lit(1))
        return F.struct(
            F.hash(F.substring(word, F.lit(1), at - 1)).alias("before"),
            F.hash(F.substring(word, at + skip, size)).alias("after"),
            F.lit(skip == 1).alias("skips"),
            ((at == 1) | (letter != F.substring(word, at - 1, F.lit(1)))).alias("new"))

    return F.concat(F.transform(F.sequence(F.lit(1), size), lambda at: pair(at, 1)),
                    F.transform(F.sequence(F.lit(1), size + 1), lambda at: pair(at, 0)))


def _near(a: Column, b: Column) -> Column:
    """Two words of one node pair are near, and no other pair shows the same link."""
    replaced = a["skips"] & b["skips"]
    shorter = (a["skips"] & a["new"] & ~b["skips"]) | (b["skips"] & b["new"] & ~a["skips"])
    # node numbers of different paths may agree, so the words themselves decide
    return (replaced | shorter) & (F.levenshtein(a["word"], b["word"]) == 1)


def near_words(counts: DataFrame) -> DataFrame:
    """(word, n_near, best): how many words are near, and the most frequent of them.

    ``counts`` has each word once, with its number n.  ``best`` is a struct of
    minus n and the word; equal numbers go to the first word in code-point order.
    Words without a near word are left out.
    """
    places = counts.select("word", "n", F.explode(_places(F.col("word"))).alias("place"))
    # both node numbers as one long, which Spark sorts fastest; most pairs hold a single word
    pair = F.shiftleft(F.col("place.before").cast("long"), 32) + F.col("place.after")
    meeting = (places.select("word", "n", "place.skips", "place.new", pair.alias("pair"))
               .withColumn("words", F.count("*").over(Window.partitionBy("pair"))).where("words > 1"))
    member = F.struct((-F.col("n")).alias("less"), "word", "skips", "new")
    # words of one pair differ in one letter, so their number is at most the alphabet's
    met = meeting.groupBy("pair").agg(F.sort_array(F.collect_list(member)).alias("words"))
    found = met.select("words", F.explode("words").alias("one")).select(
        "one.word", F.filter("words", lambda other: _near(F.col("one"), other)).alias("near"))
    return (found.where(F.size("near") > 0).groupBy("word")
            .agg(F.sum(F.size("near")).cast("long").alias("n_near"),
                 F.min(F.struct(F.col("near")[0]["less"].alias("less"),
                                F.col("near")[0]["word"].alias("word"))).alias("best")))


def _last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): follow each word's form to the form that has none itself.

    Each turn doubles the steps taken, and every step leads to a more frequent word.
    """
    steps = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if steps.join(ahead, "root", "left_semi").isEmpty():
            return steps
        steps = cut_lineage(steps.join(ahead, "root", "left")
                            .select("word", F.coalesce("next", "root").alias("root")))


def spelling_variants(words: DataFrame, word_col: str = "word", min_length: int = 7,
                      min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Group the spelling variants of words under their usual form.

    ``words`` has one row per occurrence.  Words of at least ``min_length``
    code points and ``min_count`` occurrences take part.  A word's form is its
    most frequent near word (ties: the first in code-point order), if that is at
    least ``ratio`` times as frequent as the word; ``root`` follows forms to the
    last one, and is the word itself if it has none.

    Returns (word, form, root, n, n_near, form_n), one row per word.  Null words
    and other columns are left out; an empty table gives no rows.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, or two words could be each other's form")
    word = F.col(word_col)
    counts = cut_lineage(words.where(F.char_length(word) >= min_length).groupBy(word.alias("word"))
                         .agg(F.count("*").alias("n")).where(F.col("n") >= min_count))
    usual = -F.col("best.less") >= ratio * F.col("n")
    known = cut_lineage(counts.join(near_words(counts), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best.word")).alias("form"),
        F.when(usual, -F.col("best.less")).alias("form_n")))
    roots = _last_forms(known.where("form is not null"))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
