"""Removal of word sequences that occur earlier in the corpus.

A window of 20 words that repeats elsewhere shares an aligned anchor with its
other place: anchors are 8 words long and start only where the word's number
modulo 13 is in {0, 1, 3, 9}.  Any two places differ by a distance that two of
these residues have, so some anchor inside the window lies at the same offset
in both.  Only windows around anchors seen twice are then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from loom.llm.batches import read_documents, slices
from loom.llm.text_words import mix, window_hashes, words_of

WIDTH = 20
PERIOD = 13
COVER = (0, 1, 3, 9)
SLICE = 3_000_000
LAST = 2**63 - 1


def _ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers first[i], first[i] + 1, ... (count[i] of them) for each i, in one array."""
    return np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())


def _anchors(width: int):
    length, in_cover = width - PERIOD + 1, np.isin(np.arange(PERIOD), COVER)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches, chars=SLICE):
            words = words_of(texts)
            sizes = np.diff(words.bounds)
            place = _ranges(np.zeros(len(sizes), np.int64), sizes)
            row = np.repeat(np.arange(len(sizes)), sizes)
            at = np.flatnonzero(in_cover[place % PERIOD] & (place + length <= sizes[row])
                                & (sizes[row] >= width))
            code = window_hashes(words.hash, length)[at]
            _, first, which, times = np.unique(code, return_index=True, return_inverse=True,
                                               return_counts=True)
            # an anchor seen twice here needs no look elsewhere: one of its places stands for all
            known = times[which] > 1
            sent = code.copy()
            away = known.copy()
            away[first] = False
            sent[away] = mix(code[away] + at[away].astype(np.uint64) + np.uint64(1))
            keys = part.column(0).to_numpy(zero_copy_only=False)
            # 48 bits are enough: a chance match only costs a comparison in full
            yield pa.RecordBatch.from_arrays(
                [pa.array((sent >> np.uint64(16)).view(np.int64)), pa.array(keys[row[at]]),
                 pa.array(np.where(known, -1 - place[at], place[at]).astype(np.int32))],
                names=["anchor", "row_key", "place"])

    return find


def _windows(width: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches, chars=SLICE):
            words = words_of(texts)
            sizes = np.diff(words.bounds)
            hits = part.column(part.schema.get_field_index("places"))
            near = np.zeros(len(words.hash) + 1, np.int64)
            at = hits.flatten().to_numpy() + np.repeat(words.bounds[:-1],
                                                       np.diff(hits.offsets.to_numpy()))
            # a window holds an anchor that starts at most PERIOD - 1 words after its own start
            np.add.at(near, np.maximum(at - PERIOD + 1, 0), 1)
            np.add.at(near, at + 1, -1)
            place = _ranges(np.zeros(len(sizes), np.int64), sizes)
            row = np.repeat(np.arange(len(sizes)), sizes)
            copy = part.column(part.schema.get_field_index("copy")).to_numpy(zero_copy_only=False)
            at = np.flatnonzero((np.cumsum(near)[:-1] > 0) & (place + width <= sizes[row])
                                & ~copy[row])
            code = window_hashes(words.hash, width)[at]
            doc = part.column(1).fill_null(LAST).to_numpy(zero_copy_only=False)[row[at]]
            start = place[at]
            order = np.lexsort((start, doc, code))
            group = np.r_[True, np.diff(code[order].view(np.int64)) != 0][: len(order)]
            first = order[np.flatnonzero(group)][np.cumsum(group) - 1]
            later = np.zeros(len(at), bool)
            later[order] = (doc[first] != doc[order]) | (start[first] != start[order])
            # windows that repeat an earlier one of this batch are settled: runs of them go as one row
            seen = np.flatnonzero(later)
            opens = np.r_[True, np.diff(at[seen]) != 1] | np.r_[True, np.diff(row[at[seen]]) != 0] \
                if len(seen) else np.zeros(0, bool)
            heads = np.flatnonzero(opens)
            run = np.diff(np.r_[heads, len(seen)])
            pick = np.r_[np.flatnonzero(~later), seen[heads]]
            count = np.r_[np.zeros(len(at) - len(seen), np.int64), run].astype(np.int32)
            all_keys = part.column(0).to_numpy(zero_copy_only=False)
            keys = all_keys[row[at[pick]]]
            sent = np.where(count > 0, mix(keys.view(np.uint64) + start[pick].astype(np.uint64)),
                            code[pick])
            # a copy of a whole earlier text is one run from its first word on
            again = np.flatnonzero(copy & (sizes >= width))
            none = np.zeros(len(again), np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.r_[sent.view(np.int64), all_keys[again]]),
                 pa.array(np.r_[keys, all_keys[again]]), pa.array(np.r_[doc[pick], none]),
                 pa.array(np.r_[count.astype(np.int64) << 32 | start[pick],
                                (sizes[again] - width + 1) << 32])],
                names=["window", "row_key", "doc", "run"])

    return find


def _kept(width: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches, chars=SLICE):
            words = words_of(texts)
            sizes = np.diff(words.bounds)
            runs = part.column(part.schema.get_field_index("runs"))
            pairs = runs.flatten()
            lists = np.diff(runs.offsets.to_numpy())
            start = pairs.field(0).to_numpy() + np.repeat(words.bounds[:-1], lists)
            covered = np.zeros(len(words.hash) + 1, np.int64)
            np.add.at(covered, start, 1)
            np.add.at(covered, start + pairs.field(1).to_numpy() + width - 1, -1)
            gone = np.cumsum(covered)[:-1] > 0
            stay = np.flatnonzero(~gone)
            # each kept word with the one character after it, which becomes the space between words
            inside = np.zeros(len(words.raw) + 1, np.int8)
            inside[words.start[stay]] = 1
            inside[words.end[stay] + 1] -= 1
            raw = words.raw[np.cumsum(inside, dtype=np.int8)[:-1] > 0]
            ends = np.cumsum(words.end[stay] - words.start[stay] + 1)
            raw[ends - 1] = 32
            joined = raw.tobytes()
            bounds = np.r_[0, ends][np.searchsorted(stay, words.bounds)].tolist()
            removed = np.r_[0, np.cumsum(gone)]
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:2], pa.array([joined[a:max(a, z - 1)].decode("utf-8", "replace")
                                           for a, z in zip(bounds, bounds[1:])], pa.string()),
                 pa.array(sizes, pa.int64()), pa.array(np.diff(removed[words.bounds]), pa.int64())],
                names=["id", "carried", "kept", "n_words", "n_removed"])

    return keep


def remove_repeats(docs: DataFrame, width: int = WIDTH, id_col: str = "doc_id",
                   text_col: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """Drop each word inside a window of ``width`` words that also starts earlier.

    Words are runs of anything but ASCII white space.  Earlier means a smaller
    id, or the same id and an earlier start; windows are judged on the input.

    Returns (id, carried, kept, n_words, n_removed), one row per input row;
    ``carried`` is a struct of the input columns named in ``carry``, and ``kept``
    joins the words left by one space.  Null and empty texts have no words.
    Repeated rows are equally early, so they lose nothing to each other; null
    ids come after all others.  ``width`` is 14 or more; ids are integers.
    """
    if width <= PERIOD:
        raise ValueError(f"width must be more than {PERIOD}")
    text = F.coalesce(F.col(text_col), F.lit(""))
    # both joins below read the same columns of ``rows``, so Spark shuffles the texts once
    rows = docs.select(F.xxhash64(F.col(id_col), text).alias("row_key"),
                       F.col(id_col).cast("long").alias("id"), text.alias("text"),
                       F.struct(F.lit(0).alias("_"), *carry).alias("carried"))
    anchors = rows.select("row_key", "text").mapInArrow(
        _anchors(width), "anchor long, row_key long, place int")
    times = F.count("*").over(Window.partitionBy("anchor"))
    hits = (anchors.withColumn("times", times).where((F.col("times") > 1) | (F.col("place") < 0))
            .select("row_key", F.when(F.col("place") < 0, -1 - F.col("place"))
                    .otherwise(F.col("place")).alias("place"))
            .groupBy("row_key").agg(F.collect_list("place").alias("places")))
    # a copy of a whole text needs no windows: the first such text stands for it
    named = rows.select("row_key", F.coalesce("id", F.lit(LAST)).alias("doc"),
                        F.xxhash64("text").alias("text_key"))
    firsts = named.groupBy("text_key").agg(F.min("doc").alias("first"))
    copies = (named.join(firsts, "text_key").where("doc > first")
              .select("row_key", F.lit(True).alias("copy")).distinct())
    hits = hits.join(copies, "row_key", "left").withColumn("copy", F.coalesce("copy", F.lit(False)))
    windows = (rows.join(hits, "row_key").select("row_key", "id", "text", "carried", "places", "copy")
               .mapInArrow(_windows(width),
                           "window long, row_key long, doc long, run long"))
    # a run holds its first window's start, and above 32 bits its settled windows (0: one, open)
    own = F.struct("doc", "run")
    known = F.shiftright("run", 32)
    start = F.col("run").bitwiseAND(F.lit(2**32 - 1)).cast("int")
    repeats = (windows.withColumn("first", F.min(own).over(Window.partitionBy("window")))
               .where((known > 0) | (F.col("first") < own))
               .groupBy("row_key").agg(F.collect_list(F.struct(
                   start.alias("start"), F.greatest(known, F.lit(1)).cast("int").alias("count"))
               ).alias("runs")))
    none = F.array().cast("array<struct<start:int,count:int>>")
    fields = [rows.schema["id"], rows.schema["carried"], StructField("kept", StringType()),
              StructField("n_words", LongType()), StructField("n_removed", LongType())]
    return (rows.join(repeats, "row_key", "left")
            .select("id", "carried", "text", F.coalesce("runs", none).alias("runs"))
            .mapInArrow(_kept(width), StructType(fields)).withColumnRenamed("id", id_col))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of words and repeated words, with a digest of what is kept."""
    return (remove_repeats(read_documents(spark, root))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")))
