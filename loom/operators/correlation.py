"""Pairwise Pearson, Spearman and Kendall tau-b correlations of many columns.

The columns are melted into one row per (column pair, table row) where both
values are present, so every statistic is a grouped computation keyed by the
pair.  Ranks come from counts per distinct value and range-bucketed running
sums (:mod:`loom.operators.ordering`).

Kendall's tau-b needs the number of discordant pairs, which is exact here
without any quadratic step: rows are put in (x, y, id) order and cut into
equal chunks of positions; the inversions of the y sequence are counted
inside each chunk (a vectorised merge sort), between chunks through a small
grid of counts per (chunk, y bucket), and inside each y bucket from counts
per (y rank, chunk), so a value held by a third of the rows collapses into
one row per chunk.  Tie terms come from group counts.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loom.functions.distributions import pearson_p_value
from loom.operators.ordering import global_cumsum, global_position

PAIR = ["a", "b"]
_GRID_SIDE = 1000


def melt_pairs(df: DataFrame, columns: Sequence[str], row_id: str) -> DataFrame:
    """(a, b, x, y, _id) for every column pair a < b (by name) where both values exist."""
    cols = sorted(columns)
    parts = [F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"),
                      F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
             for i, a in enumerate(cols) for b in cols[i + 1:]]
    m = df.select(F.col(row_id).alias("_id"), F.explode(F.array(*parts)).alias("_p"))
    return m.select("_p.a", "_p.b", "_p.x", "_p.y", "_id").filter(
        F.col("x").isNotNull() & F.col("y").isNotNull() & ~F.isnan("x") & ~F.isnan("y"))


def average_ranks(pairs: DataFrame, value: str, name: str) -> DataFrame:
    """Average rank (1-based, ties share the mean) of ``value`` within each pair."""
    cnt = pairs.groupBy(*PAIR, value).agg(F.count("*").alias("_c"))
    cum = global_cumsum(cnt, [value], ["_c"], keys=PAIR)
    ranks = cum.select(*PAIR, value, (F.col("_c_cum") - F.col("_c") + (F.col("_c") + 1) / 2.0)
                       .alias(name))
    return pairs.join(ranks, [*PAIR, value])


def inversions(seq: np.ndarray) -> int:
    """Number of i < j with seq[i] > seq[j], by a bottom-up merge sort in numpy."""
    v = np.asarray(seq, dtype=np.int64)
    n = len(v)
    if n < 2:
        return 0
    v = v - v.min()
    span = int(v.max()) + 1
    total = 0
    width = 1
    idx = np.arange(n)
    while width < n:
        block = idx // width
        pair = idx // (2 * width)
        left = (block % 2) == 0
        key = pair * span + v
        lk = key[left]                      # left blocks are sorted and ascend by pair
        rv, rp = v[~left], pair[~left]
        end = np.searchsorted(lk, rp * span + span, "left")
        upto = np.searchsorted(lk, rp * span + rv, "right")
        total += int(np.sum(end - upto))
        v = v[np.argsort(key, kind="stable")]
        width *= 2
    return total


def _chunk_inversions(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("pos")
    return pd.DataFrame({"a": [pdf["a"].iloc[0]], "b": [pdf["b"].iloc[0]],
                         "inv": [inversions(pdf["yr"].to_numpy())]})


def _grid_inversions(pdf: pd.DataFrame) -> pd.DataFrame:
    """Pairs in different chunks and different y buckets: earlier chunk, higher bucket."""
    p = int(pdf["chunk"].max()) + 1
    k = int(pdf["bucket"].max()) + 1
    m = np.zeros((p, k))
    np.add.at(m, (pdf["chunk"].to_numpy(), pdf["bucket"].to_numpy()), pdf["n"].to_numpy())
    above = np.cumsum(m[:, ::-1], axis=1)[:, ::-1] - m          # same chunk, higher buckets
    before = np.cumsum(above, axis=0) - above                   # earlier chunks only
    return pd.DataFrame({"a": [pdf["a"].iloc[0]], "b": [pdf["b"].iloc[0]],
                         "inv": [int(round(float(np.sum(m * before))))]})


def _bucket_inversions(pdf: pd.DataFrame) -> pd.DataFrame:
    """Pairs in one y bucket and different chunks: earlier chunk, strictly higher y."""
    p = int(pdf["chunk"].max()) + 1
    seen = np.zeros(p + 1)
    total = 0
    for _, g in pdf.sort_values("yr", ascending=False).groupby("yr", sort=False):
        below = np.concatenate([[0.0], np.cumsum(seen)])       # below[c] = seen in chunks < c
        total += float(np.sum(g["n"].to_numpy() * below[g["chunk"].to_numpy()]))
        np.add.at(seen, g["chunk"].to_numpy(), g["n"].to_numpy())
    return pd.DataFrame({"a": [pdf["a"].iloc[0]], "b": [pdf["b"].iloc[0]],
                         "inv": [int(round(total))]})


def kendall_tau_b(pairs: DataFrame, chunk_rows: int = 100_000,
                  bucket_values: int = 2_000) -> DataFrame:
    """(a, b, kendall) for every column pair, exact.

    ``chunk_rows`` bounds the rows one task orders and ``bucket_values`` the
    distinct y values of one bucket; both grow with the largest pair so that
    a pair has at most 1000 chunks and 1000 buckets.
    """
    inv_schema = "a string, b string, inv long"
    # The chunk-by-bucket grid of a pair is one task: keep it within 1000 x 1000
    # cells by growing chunks and buckets with the largest pair.
    size = pairs.groupBy(*PAIR).agg(F.count("*").alias("n"),
                                    F.count_distinct("y").alias("d")).agg(
        F.max("n").alias("n"), F.max("d").alias("d")).first()
    chunk_rows = max(chunk_rows, -(-(size["n"] or 0) // _GRID_SIDE))
    bucket_values = max(bucket_values, -(-(size["d"] or 0) // _GRID_SIDE))
    pos = global_position(pairs, ["x", "y", "_id"], keys=PAIR, name="pos")
    yr = global_position(pairs.select(*PAIR, "y").distinct(), ["y"], keys=PAIR, name="yr")
    x = (pos.join(yr, [*PAIR, "y"])
            .withColumn("chunk", (F.col("pos") / chunk_rows).cast("long"))
            .withColumn("bucket", (F.col("yr") / bucket_values).cast("long")))
    within = x.select(*PAIR, "chunk", "pos", "yr").groupBy(*PAIR, "chunk").applyInPandas(
        _chunk_inversions, inv_schema)
    grid = x.groupBy(*PAIR, "chunk", "bucket").agg(F.count("*").alias("n"))
    across = grid.groupBy(*PAIR).applyInPandas(_grid_inversions, inv_schema)
    same = x.groupBy(*PAIR, "bucket", "yr", "chunk").agg(F.count("*").alias("n"))
    in_bucket = same.groupBy(*PAIR, "bucket").applyInPandas(_bucket_inversions, inv_schema)
    inv = within.unionByName(across).unionByName(in_bucket).groupBy(*PAIR).agg(
        F.sum("inv").alias("inv"))

    def ties(cols):
        g = pairs.groupBy(*PAIR, *cols).agg(F.count("*").alias("t"))
        return g.groupBy(*PAIR).agg(F.sum(F.col("t") * (F.col("t") - 1) / 2).alias("_s"))

    n = pairs.groupBy(*PAIR).agg(F.count("*").alias("n"))
    t = (n.join(ties(["x"]).withColumnRenamed("_s", "n1"), PAIR)
          .join(ties(["y"]).withColumnRenamed("_s", "n2"), PAIR)
          .join(ties(["x", "y"]).withColumnRenamed("_s", "n3"), PAIR)
          .join(inv, PAIR, "left"))
    n0 = F.col("n") * (F.col("n") - 1) / 2
    s = n0 - F.col("n2") - 2 * F.coalesce(F.col("inv"), F.lit(0)) - (F.col("n1") - F.col("n3"))
    den = (n0 - F.col("n1")) * (n0 - F.col("n2"))
    tau = F.when((F.col("n") >= 2) & (den > 0), s / F.sqrt(den))
    return t.select(*PAIR, tau.alias("kendall"))


def correlation_table(df: DataFrame, columns: Sequence[str], row_id: str,
                      chunk_rows: int = 100_000, bucket_values: int = 2_000) -> DataFrame:
    """Pearson, Spearman and Kendall tau-b for every column pair, with n and Pearson's p."""
    pairs = melt_pairs(df, columns, row_id).persist()
    base = pairs.groupBy(*PAIR).agg(
        F.count("*").alias("n"), F.corr("x", "y").alias("_r"),
        F.stddev_pop("x").alias("_sx"), F.stddev_pop("y").alias("_sy"))
    ok = (F.col("n") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0)
    ranked = average_ranks(average_ranks(pairs, "x", "rx"), "y", "ry")
    spear = ranked.groupBy(*PAIR).agg(F.corr("rx", "ry").alias("spearman"))
    kend = kendall_tau_b(pairs, chunk_rows, bucket_values)
    out = (base.join(spear, PAIR, "left").join(kend, PAIR, "left")
               .withColumn("pearson", F.when(ok, F.col("_r")))
               .withColumn("spearman", F.when(ok, F.col("spearman")))
               .withColumn("kendall", F.when(ok, F.col("kendall"))))
    return out.select(*PAIR, F.col("n").cast("long"), "pearson", "spearman", "kendall",
                      F.when(ok, pearson_p_value(F.col("pearson"), F.col("n"))).alias("p_pearson"))
