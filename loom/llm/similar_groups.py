"""Shared steps of the similarity joins: bounded buckets, links inside them, components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loom.session import cut_lineage

BLOCK = 500


def in_blocks(rows: DataFrame, group: str, size: str, member: str, block: int = BLOCK) -> DataFrame:
    """Rows with a ``bucket`` and ``side``, so that any two of a group meet in one bounded bucket.

    A group of up to ``block`` rows is one bucket.  A larger one is dealt into
    blocks by a hash of ``member``; every pair of blocks is a bucket, in which
    only rows of different ``side`` are still to be compared (both sides are 0
    in the bucket of a block with itself).
    """
    blocks = F.ceil(F.col(size) / block).cast("int")
    own = F.pmod(F.xxhash64(member, F.lit(3)), F.col("blocks")).cast("int")
    low, high = F.least("own", "other"), F.greatest("own", "other")
    return (rows.withColumn("blocks", blocks).withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("bucket", F.xxhash64(group, low, high))
            .withColumn("side", F.when(F.col("own") > F.col("other"), 1).otherwise(0))
            .drop("blocks", "own", "other"))


def by_bucket(rows: DataFrame) -> DataFrame:
    """Bring the rows of each bucket together and in order."""
    return rows.repartition("bucket").sortWithinPartitions("bucket")


def whole_buckets(batches: Iterator[pa.RecordBatch], rows: int = 20_000) -> Iterator[pa.Table]:
    """Join ordered batches into tables of about ``rows`` rows that never split a bucket."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) < rows:
            continue
        table = pa.Table.from_batches(held)
        buckets = table["bucket"].to_numpy()
        cut = int(np.searchsorted(buckets, buckets[-1]))
        if cut:
            yield table.slice(0, cut)
        held = table.slice(cut).combine_chunks().to_batches()
    if held:
        yield pa.Table.from_batches(held)


def pairs_within(bucket: np.ndarray, alike: Callable[[np.ndarray, np.ndarray], np.ndarray]
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Places (i, j) of all rows of one bucket for which ``alike(i, j)`` holds."""
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    at, apart = np.arange(len(bucket)), 1
    while True:
        at = at[:np.searchsorted(at, len(bucket) - apart)]
        at = at[bucket[at] == bucket[at + apart]]
        if not len(at):
            return np.concatenate(left), np.concatenate(right)
        hit = at[alike(at, at + apart)]
        left.append(hit)
        right.append(hit + apart)
        apart += 1


def smallest_linked(left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` places, the first place that links lead to."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        np.minimum.at(new, label[left], low)
        np.minimum.at(new, label[right], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node that the links (a, b) of longs lead to.

    Nodes are hung below their smallest neighbour in turns (large stars, then
    small stars) until every component is one star.  Each turn is written to
    the shared checkpoint folder.  Only nodes with a link are returned.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = cut_lineage(edges.distinct())
    state = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = (both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .where("a <> b").distinct())
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a")
        edges = cut_lineage(
            small.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionAll(low.select("a", F.col("low").alias("b"))).where("a <> b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)


def label_rows(rows: DataFrame, classes: DataFrame, exact: DataFrame) -> DataFrame:
    """Links and components of classes of equal rows, put back on the rows.

    ``rows`` has row_key, doc (the id) and class; ``classes`` has class and
    copies; ``exact`` has class, links (rows of other classes linked) and first
    (a class that links lead to), with several rows per class at times.
    Returns row_key, class_id (smallest id of the component), n_links, kept
    (one row key of each component), doc.
    """
    links = exact.groupBy("class").agg(F.sum("links").alias("links"))
    joined = components(exact.select(F.col("class").alias("a"), F.col("first").alias("b")))
    of_class = (classes.select("class", "copies").join(links, "class", "left")
                .join(joined.withColumnRenamed("node", "class"), "class", "left")
                .withColumn("component", F.coalesce("component", "class")))
    first = F.struct(F.col("doc").isNull().alias("last"), "doc", "row_key")
    heads = (rows.groupBy("class").agg(F.min(first).alias("head")).join(of_class, "class")
             .groupBy("component").agg(F.min("head").alias("head")))
    labels = of_class.join(heads, "component").drop("component")
    return rows.join(labels, "class").select(
        "row_key", F.col("head.doc").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        (F.col("row_key") == F.col("head.row_key")).alias("kept"), "doc")
