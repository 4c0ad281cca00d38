"""Phrases of words that belong together, counted per language over a whole corpus.

Tasks count pairs and triples of words in a trie of word ids whose leaves are
hash tables.  A table that grows too large bursts in two at a word boundary; when
a task holds too many phrases, its largest subtrees leave as sorted runs.  The
phrases of one first word meet in one part, where Spark adds them up; those of
very frequent first words are dealt over several.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loom.llm.batches import read_documents, slices
from loom.llm.text_words import Words, mix, words_of
from loom.session import cut_lineage

BITS = 21  # of a word's number within one trie: three of them fit into a code
WORD = (1 << BITS) - 1
# words numbered before all tables of a task leave; more may come at once, which BITS has room for
NUMBERED = 1 << BITS - 2
# phrases held by one table, and by all tables of a task
TABLE, HELD = 100_000, 600_000
# first words with more occurrences than this have their phrases dealt over several parts
SPREAD, MOST_SPREAD = 1_000_000, 50_000
# that phrases are dealt to; a fixed number keeps the rows of a run in proportion to its phrases
PARTS = 1 << 12
SLICE = 500_000
# of a language's phrases when they are ranked
SHARES = 16
PIECE_ENDS = b".,;:!?\n\v\f\r"
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + PIECE_ENDS,
                        b"abcdefghijklmnopqrstuvwxyz" + b"\n" * len(PIECE_ENDS))


def _folded_words(texts: list[str]) -> tuple[Words, np.ndarray]:
    """Lower-cased words, and for each the number of its piece: texts, and parts between marks."""
    words = words_of([t.encode("utf-8", "surrogatepass").translate(_FOLD).decode("utf-8", "surrogatepass")
                      for t in texts])
    return words, np.cumsum(words.raw == 10)[words.start]


class PhraseTrie:
    """Counts of word pairs and triples.

    A phrase is a code of three word numbers, the last 0 for pairs.  ``lows``
    are the smallest codes of the tables, so the tables are the leaves of a trie
    that is only as deep as its fullest branches need.
    """

    def __init__(self) -> None:
        self.number: dict[int, int] = {}
        self.lows, self.tables = [0], [Counter()]

    def add(self, words: np.ndarray, piece: np.ndarray, starts: int) -> None:
        """Count the phrases within pieces that begin at one of the first ``starts`` words."""
        different, at = np.unique(words, return_inverse=True)
        number = self.number
        code = np.array([number.setdefault(w, len(number) + 1) for w in different.tolist()])[at]
        pair = np.flatnonzero((piece[1:] == piece[:-1])[:starts])
        triple = np.flatnonzero((piece[2:] == piece[:-2])[:starts])
        codes = np.sort(np.r_[
            code[pair] << 2 * BITS | code[pair + 1] << BITS,
            code[triple] << 2 * BITS | code[triple + 1] << BITS | code[triple + 2]])
        cuts = [*np.searchsorted(codes, self.lows).tolist(), len(codes)]
        for table, a, z in zip(self.tables, cuts, cuts[1:]):
            table.update(codes[a:z].tolist())
        for i in reversed(range(len(self.tables))):
            if len(self.tables[i]) > TABLE:
                self._burst(i)

    def _burst(self, i: int) -> None:
        """Split a table in two where the first word changes, or the second below one first word."""
        codes = np.sort(np.fromiter(self.tables[i], np.int64, len(self.tables[i])))
        for level in (2 * BITS, BITS):
            cut = int(codes[len(codes) // 2] >> level << level)
            if cut > codes[0]:
                break
        else:
            return  # one pair of words holds half of the table
        old = self.tables[i]
        self.lows.insert(i + 1, cut)
        self.tables.insert(i + 1, Counter({c: n for c, n in old.items() if c >= cut}))
        self.tables[i] = Counter({c: n for c, n in old.items() if c < cut})

    def spill(self, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Give away the fullest tables until ``most`` phrases are left: sorted codes and their counts."""
        held, gone = sum(map(len, self.tables)), []
        for i in sorted(range(len(self.tables)), key=lambda i: -len(self.tables[i])):
            if held <= most:
                break
            held -= len(self.tables[i])
            gone.append(i)
        codes, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for i in sorted(gone):  # a table's codes lie below those of the next
            table = self.tables[i]
            code = np.fromiter(table.keys(), np.int64, len(table))
            order = np.argsort(code)
            codes.append(code[order])
            counts.append(np.fromiter(table.values(), np.int64, len(table))[order])
            self.tables[i] = Counter()
        return np.concatenate(codes), np.concatenate(counts)


def _languages(part: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray]]:
    """Each language of a batch, and which rows have it."""
    column = part.column(0).dictionary_encode()
    code = column.indices.to_numpy(zero_copy_only=False)
    for i, lang in enumerate(column.dictionary.to_pylist()):
        yield lang, code == i


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in slices(batches, chars=SLICE):
        words, _ = _folded_words(texts)
        of_text = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
        for lang, rows in _languages(part):
            at = np.flatnonzero(rows[of_text])
            ids, first, times = np.unique(words.hash[at], return_index=True, return_counts=True)
            start, end = words.start[at[first]].tolist(), words.end[at[first]].tolist()
            raw = words.raw.tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(ids), pa.string()), pa.array(ids.view(np.int64)),
                 pa.array([raw[a:z].decode("utf-8", "replace") for a, z in zip(start, end)], pa.string()),
                 pa.array(times)], names=["lang", "id", "word", "n"])


class Parts(NamedTuple):
    """Where the phrases of a first word are added up: in one part, or several for ``often`` ones."""

    often: np.ndarray
    shares: np.ndarray

    def of(self, first: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
        part = first.copy()
        if len(self.often):
            place = np.minimum(np.searchsorted(self.often, first), len(self.often) - 1)
            at = np.flatnonzero(self.often[place] == first)
            part[at] += mix(second[at] + mix(third[at])) % self.shares[place[at]]
        return mix(part) % np.uint64(PARTS)


def _run(lang: str, ids: np.ndarray, codes: np.ndarray, counts: np.ndarray, parts: Parts) -> pa.RecordBatch:
    """A sorted run as one row per part with its phrases."""
    words = [ids[codes >> s & WORD] for s in (2 * BITS, BITS, 0)]
    part = parts.of(*words)
    order = np.argsort(part, kind="stable")
    part = part[order]
    at = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
    bounds = pa.array(np.r_[at, len(part)].astype(np.int32))
    lists = [pa.ListArray.from_arrays(bounds, pa.array(x[order]))
             for x in (*(w.view(np.int64) for w in words), counts.astype(np.int32))]
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(at), pa.string()), pa.array(part[at].view(np.int64)), *lists],
        names=["lang", "part", "a", "b", "c", "n"])


def _count_phrases(parts: Parts):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[str, PhraseTrie] = {}

        def spilled(most: int) -> Iterator[pa.RecordBatch]:
            for lang, trie in tries.items():
                ids = np.array([0, *trie.number], np.uint64)
                codes, counts = trie.spill(most)
                if len(codes):
                    yield _run(lang, ids, codes, counts, parts)

        for part, texts in slices(batches, chars=SLICE):
            words, piece = _folded_words(texts)
            of_text = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
            for lang, rows in _languages(part):
                at = np.flatnonzero(rows[of_text])
                for a in range(0, len(at), NUMBERED):
                    some = at[a:a + NUMBERED + 2]
                    tries.setdefault(lang, PhraseTrie()).add(words.hash[some], piece[some], NUMBERED)
                    if sum(len(trie.number) for trie in tries.values()) > NUMBERED:
                        yield from spilled(0)
                        tries.clear()
            if sum(len(t) for trie in tries.values() for t in trie.tables) > HELD:
                yield from spilled(HELD // 2 // len(tries))
        yield from spilled(0)

    return count


def _parts(words: DataFrame) -> Parts:
    """Parts for the phrases of these words.

    A first word needs more than 1 / MOST_SPREAD of all occurrences to be
    listed, so the list stays short at any size.
    """
    total = words.agg(F.sum("n")).first()[0] or 0
    least = max(SPREAD, total // MOST_SPREAD)
    found = words.where(F.col("n") > least).groupBy("id").agg(F.max("n").alias("n")).collect()
    shares = {r["id"]: -(-r["n"] // least) for r in found}
    ids = np.array(list(shares), np.int64).view(np.uint64)
    order = np.argsort(ids)
    return Parts(ids[order], np.array(list(shares.values()), np.uint64)[order])


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 * a * a / (left * right)), exact beyond 64 bits."""
    def wide(c: Column) -> Column:
        return c.cast("decimal(15,0)")

    above = (wide(a) * wide(a)).cast("decimal(30,0)") * F.lit(1_000_000).cast("decimal(7,0)")
    return F.call_function("div", above, wide(left) * wide(right))


def collocations(docs: DataFrame, top: int = 2000, min_count: int = 10, covered: float = 0.5,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The phrases of two or three words in each language that belong together most.

    Texts are lower-cased (A to Z) and cut into pieces at . , ; : ! ? and line
    ends; words are parted by spaces and tabs.  A phrase with ``min_count``
    occurrences a scores a * a / (left * right) in millionths, where left and
    right count its first words and the rest; the cut with the lowest score
    counts.  Phrases inside a longer one that makes up a share of ``covered`` of
    their occurrences are left out.

    Returns the ``top`` phrases of each language by score, count and spelling:
    (lang, rank, phrase, a, l, r, n, score), n being all words of the language.
    Null languages count as ``und``; null texts have no words; repeated rows
    count again; other columns are left out.  Words are known by 64-bit hashes.
    """
    rows = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"),
                       F.col(text_col).alias("text"))
    words = cut_lineage(rows.mapInArrow(_count_words, "lang string, id long, word string, n long")
                        .groupBy("lang", "id", "word").agg(F.sum("n").alias("n")))
    runs = rows.mapInArrow(_count_phrases(_parts(words)), "lang string, part long, a array<long>, "
                           "b array<long>, c array<long>, n array<int>")
    # one shuffle of compact runs; the sums below need no other
    found = (runs.repartition("lang", "part")
             .select("lang", "part", F.inline(F.arrays_zip("a", "b", "c", "n")))
             .groupBy("lang", "part", "a", "b", "c").agg(F.sum("n").alias("n")))
    phrases = cut_lineage(found.where(F.col("n") >= min_count).drop("part"))

    def named(side: str, key: str) -> DataFrame:
        return words.where(F.col("n") >= min_count).select(
            "lang", F.col("id").alias(key), F.col("word").alias(f"word_{side}"), F.col("n").alias(f"n_{side}"))

    pairs = cut_lineage(phrases.where("c = 0").drop("c").join(named("a", "a"), ["lang", "a"])
                        .join(named("b", "b"), ["lang", "b"]))
    rest = pairs.select("lang", F.col("a").alias("b"), F.col("b").alias("c"), F.col("n").alias("n_rest"),
                        F.col("word_b").alias("word_c"), F.col("n_b").alias("n_c"))
    triples = (phrases.where("c <> 0")
               .join(pairs.withColumnRenamed("n", "n_first").drop("n_b"), ["lang", "a", "b"])
               .join(rest, ["lang", "b", "c"]))

    def cut(words_before: int, left: str, right: str) -> Column:
        return F.struct(_score(F.col("n"), F.col(left), F.col(right)).alias("score"),
                        F.lit(words_before).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))

    long = triples.select("lang", "n", F.concat_ws(" ", "word_a", "word_b", "word_c").alias("phrase"),
                          F.least(cut(1, "n_a", "n_rest"), cut(2, "n_first", "n_c")).alias("best"))
    whole = phrases.where("c <> 0")
    inside = (whole.select("lang", "a", "b", "n")
              .unionAll(whole.select("lang", F.col("b").alias("a"), F.col("c").alias("b"), "n"))
              .groupBy("lang", "a", "b").agg(F.max("n").alias("longer")))
    short = (pairs.join(inside, ["lang", "a", "b"], "left")
             .where(F.col("longer").isNull() | (F.col("longer") < covered * F.col("n")))
             .select("lang", "n", F.concat_ws(" ", "word_a", "word_b").alias("phrase"),
                     cut(1, "n_a", "n_b").alias("best")))
    order = [F.desc("best.score"), F.desc("n"), F.col("phrase")]
    # the first of each share of a language before the first of all, so that no task ranks them all
    share = F.pmod(F.xxhash64("phrase"), F.lit(SHARES))
    ahead = (long.unionAll(short)
             .withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order)))
             .where(F.col("rank") <= top))
    total = words.groupBy("lang").agg(F.sum("n").alias("words"))
    return (ahead.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
            .where(F.col("rank") <= top).join(total, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("n").alias("a"),
                    "best.l", "best.r", F.col("words").alias("n"), "best.score"))


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The first 2,000 phrases of each language of the documents."""
    return collocations(read_documents(spark, root))
