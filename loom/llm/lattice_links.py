"""Near-duplicate embeddings: hashing to E8 lattice cells, verified by cosine."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.llm.similar_groups import (by_bucket, components, in_blocks, label_rows,
                                     pairs_within, smallest_linked, whole_buckets)
from loom.llm.text_words import mix
from loom.session import cut_lineage
from loom.sources.tables import read_table

THRESHOLD = 0.9
TABLES = 6
PROBES = 2
CELL = 0.7


def roots() -> np.ndarray:
    """The 240 shortest vectors of E8: steps from a lattice point to its neighbours."""
    whole = [[s if k == i else t if k == j else 0 for k in range(8)]
             for i, j in combinations(range(8), 2) for s, t in product((1, -1), repeat=2)]
    half = [h for h in product((0.5, -0.5), repeat=8) if sum(x < 0 for x in h) % 2 == 0]
    return np.array(whole + half)


def nearest_point(x: np.ndarray) -> np.ndarray:
    """The E8 point nearest to each row: of integer points with an even sum, or those plus a half."""
    def even(y: np.ndarray) -> np.ndarray:
        near = np.round(y)
        off = y - near
        odd = np.flatnonzero(near.sum(1) % 2)
        worst = np.abs(off[odd]).argmax(1)
        near[odd, worst] += np.where(off[odd, worst] < 0, -1, 1)
        return near

    a, b = even(x), even(x - 0.5) + 0.5
    return np.where((((x - a) ** 2).sum(1) <= ((x - b) ** 2).sum(1))[:, None], a, b)


def cells(unit: np.ndarray, tables: int = TABLES, probes: int = PROBES,
          cell: float = CELL) -> np.ndarray:
    """Cell hashes of unit vectors: in every table, all pairs of cells of two projections.

    A projection takes a vector to eight random directions, in units of
    ``cell``, and gives its own lattice cell and the ``probes`` nearest others.
    """
    steps, size = roots(), unit.shape[1]
    weight = np.random.default_rng(5).integers(1, 2**62, 8, dtype=np.int64) | 1
    out = []
    for t in range(tables):
        both = []
        for half in (0, 1):
            to = np.random.default_rng(2 * t + half).standard_normal((size, 8)) / (np.sqrt(8) * cell)
            x = unit @ to
            own = nearest_point(x)
            turn = np.argpartition(-((x - own) @ steps.T), probes - 1, axis=1)[:, :probes]
            points = np.concatenate([own[:, None], own[:, None] + steps[turn]], axis=1)
            code = (np.round(2 * points).astype(np.int64) * weight).sum(2)
            both.append(mix(code.view(np.uint64) + np.uint64(2 * t + half + 1)))
        out.append((both[0][:, :, None] * np.uint64(3) + both[1][:, None, :]).reshape(len(unit), -1))
    return mix(np.concatenate(out, axis=1) + np.uint64(size))


def unit_vectors(column: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Vectors of length one in double precision with their places, by number of components.

    Left out are nulls, zero vectors and those with a null or non-finite component.
    """
    found: dict[int, list] = {}
    for i, v in enumerate(column):
        x = np.array(v.as_py() or [], np.float64)  # null components become NaN
        norm = np.sqrt(x @ x)
        if np.isfinite(norm) and norm > 0:
            found.setdefault(len(x), []).append((i, x / norm))
    return {n: (np.array([i for i, _ in f]), np.array([x for _, x in f])) for n, f in found.items()}


def _cells(tables: int):
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                for places, unit in unit_vectors(part.column(1)).values():
                    node = cells(unit, tables)
                    who = part.column(0).take(pa.array(np.repeat(places, node.shape[1])))
                    yield pa.RecordBatch.from_arrays([pa.array(node.ravel().view(np.int64)), who],
                                                     names=["node", "class"])

    return hashed


def _coarse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors with one byte per component, for a first look at cosines."""
    for batch in batches:
        for places, unit in unit_vectors(batch.column(1)).values():
            short = np.round(unit * 127).astype(np.int8)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(places)), pa.array([v.tobytes() for v in short], pa.binary())],
                names=["class", "short"])


def _alike(threshold: float):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_buckets(batches):
            short = [np.frombuffer(s, np.int8) for s in table["short"].to_pylist()]
            size = max(map(len, short))
            unit = np.zeros((len(short), size), np.float32)
            for k, s in enumerate(short):
                unit[k, :len(s)] = s
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            classes = table["class"].to_numpy()
            # rounding moves a component by 1/254 at most, the cosine by less than the margin
            least = threshold - np.sqrt(size) / 254 - 0.01
            left, right = pairs_within(table["bucket"].to_numpy(), lambda i, j: (
                np.einsum("ij,ij->i", unit[i], unit[j]) >= least))
            first = smallest_linked(left, right, len(classes))
            own = np.flatnonzero(first != np.arange(len(first)))
            yield pa.RecordBatch.from_arrays([pa.array(classes[own]), pa.array(classes[first[own]])],
                                             names=["a", "b"])

    return link


def _exact(threshold: float):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_buckets(batches, rows=2000):
            table = table.combine_chunks()
            classes, side = table["class"].to_numpy(), table["side"].to_numpy()
            bucket, copies = table["bucket"].to_numpy(), table["copies"].to_numpy()
            rows, first = np.zeros(len(bucket), np.int64), classes.copy()
            starts = np.r_[np.flatnonzero(np.r_[True, np.diff(bucket) != 0]), len(bucket)]
            for a, z in zip(starts, starts[1:]):
                for places, unit in unit_vectors(table["embedding"][a:z]).values():
                    at = a + places
                    linked = unit @ unit.T >= threshold
                    np.fill_diagonal(linked, False)
                    if side[a:z].any():
                        linked &= side[at][:, None] != side[at]
                    rows[at] = linked @ copies[at]
                    first[at] = classes[at[smallest_linked(*np.nonzero(linked), len(at))]]
            yield pa.RecordBatch.from_arrays([pa.array(classes), pa.array(rows), pa.array(first)],
                                             names=["class", "links", "first"])

    return count


def sound_vector(vector: Column) -> Column:
    """Whether a vector has a direction: not null or zero, all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.exists(vector, lambda x: x != 0) & finite, F.lit(False))


def link_near_vectors(vectors: DataFrame, threshold: float = THRESHOLD, tables: int = TABLES,
                      id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Link vectors whose cosine is ``threshold`` or more.

    Vectors that share a lattice cell, their own or a neighbouring one, in any
    table are candidates; the links inside each group of candidates are then
    counted in double precision.  A pair at cosine 0.9 is found with a chance above 0.99.

    Returns (id, n_links, component_id, kept), one row per input row: the other
    rows linked directly, the smallest id that links lead to, and whether it is
    the row's own.  Null and zero vectors and those with a null or non-finite
    component link with nothing, nor do vectors of different sizes.  Repeated
    rows are linked copies.  Other input columns are not returned.
    """
    rows = vectors.select(F.col(id_col).alias("doc"), F.col(vector_col).alias("embedding"),
                          sound_vector(F.col(vector_col)).alias("sound"),
                          F.xxhash64(id_col, vector_col).alias("row_key"),
                          F.xxhash64(vector_col).alias("class"))
    classes = cut_lineage(rows.where("sound").groupBy("class").agg(
        F.count("*").alias("copies"), F.first("embedding").alias("embedding")))
    own = classes.select("class", "embedding")
    nodes = cut_lineage(own.mapInArrow(_cells(tables), "node long, class long"))
    sizes = nodes.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
    short = own.mapInArrow(_coarse, "class long, short binary")
    met = in_blocks(nodes.join(sizes, "node").join(short, "class"), "node", "size", "class")
    near = components(by_bucket(met.select("bucket", "class", "short"))
                      .mapInArrow(_alike(threshold), "a long, b long"))
    sizes = near.groupBy("component").agg(F.count("*").alias("size"))
    members = near.withColumnRenamed("node", "class").join(sizes, "component").join(classes, "class")
    met = in_blocks(members, "component", "size", "class")
    exact = cut_lineage(by_bucket(met.select("bucket", "side", "class", "copies", "embedding"))
                        .mapInArrow(_exact(threshold), "class long, links long, first long"))
    found = label_rows(rows.where("sound").select("row_key", "doc", "class"), classes, exact)
    alone = rows.where("not sound").select(F.col("doc").alias("class_id"),
                                           F.lit(0).cast("long").alias("n_links"), "doc")
    return found.select("class_id", "n_links", "doc").unionByName(alone).select(
        F.col("doc").alias(id_col), "n_links", F.col("class_id").alias("component_id"),
        F.col("doc").eqNullSafe(F.col("class_id")).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links, component and survivor flag of every vector at cosine 0.9."""
    return link_near_vectors(read_table(spark, root, "embeddings"))
