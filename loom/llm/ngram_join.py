"""Near-duplicate texts: a chosen-path similarity join on word shingles.

Every text is a set of five-word shingles, sketched by 64 minimum hashes.  A
run splits the texts on a few sampled positions of the sketch, and splits large
buckets again on others, so that texts which agree on most positions are likely
to stay together.  Small buckets are compared in full.  Runs are repeated until
a pair at the threshold is missed with a probability below 1 - recall.  What
the runs bring together is then compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.llm.batches import read_documents, slices
from loom.llm.similar_groups import (by_bucket, components, in_blocks, label_rows,
                                     pairs_within, smallest_linked, whole_buckets)
from loom.llm.text_words import mix, window_hashes, words_of
from loom.session import cut_lineage

SHINGLE = 5
THRESHOLD = 0.8
RECALL = 0.999
POSITIONS = 64
DEPTH = 3
BUCKET = 100
SLICE = 1_000_000
COLUMNS_AT_ONCE = 4096
NODES_AT_ONCE = 10_000
_FACTORS = np.random.default_rng(11).integers(0, 2**31, POSITIONS, dtype=np.uint32) * 2 + 1


def runs_needed(threshold: float, recall: float, depth: int = DEPTH) -> int:
    """Runs after which a pair at ``threshold`` has shared a bucket of any depth up to ``depth``.

    Each node samples 1 / threshold positions on average, of which such a pair
    shares one; the chance to stay together for d levels is 1 - exp(-chance for d - 1).
    """
    chance = 1.0
    for _ in range(depth):
        chance = 1 - math.exp(-chance)
    return math.ceil(math.log(1 - recall) / math.log(1 - chance))


def _shingles(texts: list[str], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingle hashes of all texts, their bounds, and a hash of each text's words.

    A text shorter than ``width`` words has one shingle, of all its words.
    """
    words = words_of([t.lower() for t in texts])
    sizes, first = np.diff(words.bounds), words.bounds[:-1]
    counts = np.where(sizes >= width, sizes - width + 1, np.minimum(sizes, 1))
    bounds = np.r_[0, np.cumsum(counts)]
    row = np.repeat(np.arange(len(sizes)), counts)
    at = first[row] + np.arange(bounds[-1]) - bounds[row]
    whole = np.zeros(len(sizes), np.uint64)
    full = np.flatnonzero(sizes)
    if len(full):
        place = np.arange(len(words.hash)) - np.repeat(first, sizes)
        value = mix(words.hash + mix(place.astype(np.uint64) + np.uint64(1)))
        whole[full] = mix(np.add.reduceat(value, first[full]))
    code = np.r_[window_hashes(words.hash, width), np.zeros(width, np.uint64)][at]
    return np.where((sizes < width)[row], whole[row], code), bounds, whole


def _sketches(width: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches, chars=SLICE):
            code, bounds, whole = _shingles(texts, width)
            full = np.flatnonzero(np.diff(bounds))
            half, lows = (code >> np.uint64(32)).astype(np.uint32), np.zeros(
                (len(full), POSITIONS), np.uint32)
            for k, factor in enumerate(_FACTORS if len(full) else ()):
                lows[:, k] = np.minimum.reduceat(half * factor, bounds[full])
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(full)), part.column(1).take(pa.array(full)),
                 pa.array(whole[full].view(np.int64)),
                 pa.array([row.tobytes() for row in lows], pa.binary())],
                names=["row_key", "doc", "class", "sketch"])

    return sketch


def _children(first_level: bool, runs: int, threshold: float):
    """Buckets of the next level: each node samples the positions on which it splits."""
    share = np.uint64(2**64 / (threshold * POSITIONS))
    position = np.arange(POSITIONS, dtype=np.uint64)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sketch = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32)
            sketch = sketch.reshape(-1, POSITIONS)
            if first_level:
                node = np.tile(mix(np.arange(1, runs + 1, dtype=np.uint64)), len(sketch))
                row = np.repeat(np.arange(len(sketch)), runs)
            else:
                node = batch.column(2).to_numpy(zero_copy_only=False).view(np.uint64)
                row = np.arange(len(sketch))
            for at in range(0, len(node), NODES_AT_ONCE):
                own = node[at:at + NODES_AT_ONCE]
                which, where = np.nonzero(
                    mix(own[:, None] * np.uint64(0xD1342543DE82EF95) + position + np.uint64(1)) < share)
                source = row[at + which]
                child = mix(mix(own[which] + position[where]) + sketch[source, where])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(child.view(np.int64)), batch.column(0).take(pa.array(source))],
                    names=["node", "class"])

    return split


def _alike(threshold: float):
    """Links inside buckets between texts whose sketches agree nearly as much as the threshold."""
    spread = math.sqrt(threshold * (1 - threshold) / POSITIONS)
    least = math.floor((threshold - 4 * spread) * POSITIONS)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_buckets(batches):
            short = np.frombuffer(b"".join(table["short"].to_pylist()), np.uint8)
            short = short.reshape(-1, POSITIONS)
            classes = table["class"].to_numpy()
            left, right = pairs_within(table["bucket"].to_numpy(), lambda i, j: (
                (short[i] == short[j]).sum(1) >= least))
            first = smallest_linked(left, right, len(classes))
            own = np.flatnonzero(first != np.arange(len(first)))
            yield pa.RecordBatch.from_arrays([pa.array(classes[own]), pa.array(classes[first[own]])],
                                             names=["a", "b"])

    return link


def _sets(width: int):
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches, chars=SLICE):
            code, bounds, _ = _shingles(texts, width)
            sets = [np.unique(code[a:z]).tobytes() for a, z in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(sets, pa.binary())],
                                             names=[*part.schema.names[:-1], "shingles"])

    return make


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common elements of every two sets."""
    flat, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, code, times = np.unique(flat, return_inverse=True, return_counts=True)
    number = np.cumsum(times > 1) - 1  # only elements of two or more sets count
    often = times[code] > 1
    row, code = row[often], number[code[often]]
    order = np.argsort(code, kind="stable")
    row, code = row[order], code[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(number[-1]) + 1, COLUMNS_AT_ONCE):
        a, z = np.searchsorted(code, [at, at + COLUMNS_AT_ONCE])
        held = np.zeros((len(sets), min(COLUMNS_AT_ONCE, int(number[-1]) + 1 - at)), np.float32)
        held[row[a:z], code[a:z] - at] = 1
        total += held @ held.T
    return total


def _exact(threshold: float):
    """Exact links inside buckets: per class the linked rows, and the smallest class linked."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_buckets(batches, rows=2000):
            bucket, classes = table["bucket"].to_numpy(), table["class"].to_numpy()
            copies, side = table["copies"].to_numpy(), table["side"].to_numpy()
            starts = np.r_[np.flatnonzero(np.r_[True, np.diff(bucket) != 0]), len(bucket)]
            rows, first = np.zeros(len(bucket), np.int64), classes.copy()
            for a, z in zip(starts, starts[1:]):
                if z - a < 2:
                    continue
                sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table["shingles"][a:z]]
                both, size = _shared(sets), np.array([len(s) for s in sets], np.float64)
                linked = both >= threshold * (size[:, None] + size - both) - 1e-6
                np.fill_diagonal(linked, False)
                if side[a:z].any():
                    linked &= side[a:z, None] != side[a:z]
                rows[a:z] = linked @ copies[a:z]
                first[a:z] = classes[a + smallest_linked(*np.nonzero(linked), z - a)]
            yield pa.RecordBatch.from_arrays([pa.array(classes), pa.array(rows), pa.array(first)],
                                             names=["class", "links", "first"])

    return count


def link_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, width: int = SHINGLE,
                         recall: float = RECALL, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Link texts whose sets of ``width``-word shingles have a Jaccard similarity of ``threshold``.

    Returns (row_key, id, class_id, n_links, kept), one row per input row.
    ``class_id`` is the smallest id that links lead to, ``n_links`` the number
    of other rows linked directly, and ``kept`` marks one text of each class.
    ``row_key`` is xxhash64(id, text); rows equal in both share it and are
    copies of each other.  Words are lower-cased and cut at white space.  Texts without a
    word (null, empty, blank) link with nothing and are kept; a class of null
    ids has a null class_id.  Other input columns are not returned.
    """
    rows = docs.select(F.xxhash64(id_col, text_col).alias("row_key"), F.col(id_col).alias("doc"),
                       F.col(text_col).alias("text"))
    kind = rows.schema["doc"].dataType.simpleString()
    sketched = cut_lineage(rows.mapInArrow(
        _sketches(width), f"row_key long, doc {kind}, class long, sketch binary"))
    # texts of the same words are one class from here on
    classes = cut_lineage(sketched.groupBy("class").agg(
        F.min("row_key").alias("row_key"), F.count("*").alias("copies"),
        F.max("sketch").alias("sketch")))

    runs = runs_needed(threshold, recall)
    nodes = classes.select("class", "sketch").mapInArrow(
        _children(True, runs, threshold), "node long, class long")
    buckets = None
    for level in range(1, DEPTH + 1):
        nodes = cut_lineage(nodes)
        sizes = nodes.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
        sized = nodes.join(sizes, "node")
        done = sized if level == DEPTH else sized.where(F.col("size") <= BUCKET)
        buckets = done if buckets is None else buckets.unionAll(done)
        if level < DEPTH:
            nodes = (sized.where(F.col("size") > BUCKET).join(classes, "class")
                     .select("class", "sketch", "node")
                     .mapInArrow(_children(False, runs, threshold), "node long, class long"))
    # one byte of each position is enough to tell whether two sketches agree there
    short = classes.select("class", F.expr(
        f"unhex(array_join(transform(sequence(0, {POSITIONS - 1}), "
        "i -> substring(hex(sketch), 8 * i + 1, 2)), ''))").alias("short"))
    met = in_blocks(buckets.join(short, "class"), "node", "size", "class")
    near = components(by_bucket(met.select("bucket", "class", "short"))
                      .mapInArrow(_alike(threshold), "a long, b long"))

    sizes = near.groupBy("component").agg(F.count("*").alias("size"))
    members = near.withColumnRenamed("node", "class").join(sizes, "component").join(
        classes.select("class", "row_key", "copies"), "class")
    texts = (rows.select("row_key", "text").join(members, "row_key").dropDuplicates(["row_key"])
             .select("component", "size", "class", "copies", "text")
             .mapInArrow(_sets(width), "component long, size long, class long, copies long, "
                                       "shingles binary"))
    met = in_blocks(texts, "component", "size", "class")
    exact = cut_lineage(by_bucket(met.select("bucket", "side", "class", "copies", "shingles"))
                        .mapInArrow(_exact(threshold), "class long, links long, first long"))
    result = label_rows(sketched.drop("sketch"), classes, exact)
    wordless = rows.select("row_key", "doc").join(sketched.select("row_key"), "row_key", "left_anti")
    return result.unionByName(wordless.select(
        "row_key", F.col("doc").alias("class_id"), F.lit(0).cast("long").alias("n_links"),
        F.lit(True).alias("kept"), "doc")).select(
        "row_key", F.col("doc").alias(id_col), "class_id", "n_links", "kept")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Class and number of near copies of every document; one document of each class is kept."""
    return link_near_duplicates(read_documents(spark, root)).drop("row_key")
