"""Global order statistics without a single-partition window.

A window with no ``partitionBy`` moves the whole table into one task.  These
helpers instead cut the ordering into range buckets, total each bucket, turn
the bucket totals into offsets, and finish with a window inside each bucket.

The bucket of a row is a pure function of its sort key: bucket bounds are
taken once from a bounded sample and compiled into a binary-search
expression.  Every use of the bucket (the totals and the rows) therefore
agrees, also when a lost task is recomputed, and a hot key spreads over many
buckets because the bounds include the ordering columns.
"""

from __future__ import annotations

import functools
import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SPEC = re.compile(r"^(.*?)(?: (ASC|DESC))?(?: NULLS (FIRST|LAST))?$", re.S)
_SAMPLE_PER_BUCKET = 20


def _spec(c: str | Column) -> tuple[Column, bool, bool]:
    """(expression, ascending, nulls first) of one ordering item."""
    if isinstance(c, str):
        return F.col(c), True, True
    text = str(c)
    inner = text[len("Column<'"):-2] if text.startswith("Column<'") else text
    m = _SPEC.match(inner)
    asc = m.group(2) != "DESC"
    nulls_first = (m.group(3) == "FIRST") if m.group(3) else asc
    return F.expr(m.group(1)), asc, nulls_first


def _cmp_value(a, b, asc: bool, nulls_first: bool) -> int:
    """Compare two sampled values the way Spark orders them (NaN above numbers)."""
    if a is None or b is None:
        if a is None and b is None:
            return 0
        return (-1 if a is None else 1) * (1 if nulls_first else -1)
    nan_a = isinstance(a, float) and math.isnan(a)
    nan_b = isinstance(b, float) and math.isnan(b)
    if nan_a or nan_b:
        r = (nan_a > nan_b) - (nan_a < nan_b)
    else:
        r = (a > b) - (a < b)
    return r if asc else -r


def _after(col: Column, b, asc: bool, nulls_first: bool) -> Column:
    """``col`` sorts strictly after the constant ``b``."""
    if b is None:
        return col.isNotNull() if nulls_first else F.lit(False)
    strictly = (col > F.lit(b)) if asc else (col < F.lit(b))
    if nulls_first:
        return col.isNotNull() & strictly
    return col.isNull() | strictly


def _equal(col: Column, b) -> Column:
    return col.isNull() if b is None else col.eqNullSafe(F.lit(b))


def _at_or_after(specs: list[tuple[Column, bool, bool]], bound: tuple) -> Column:
    """The row's key sorts at or after the key ``bound`` (lexicographic)."""
    cond = None
    for (col, asc, nf), b in reversed(list(zip(specs, bound))):
        tail = _equal(col, b) if cond is None else (_equal(col, b) & cond)
        cond = _after(col, b, asc, nf) | tail
    return F.coalesce(cond, F.lit(False))


def range_buckets(df: DataFrame, order: Sequence[str | Column], buckets: int,
                  seed: int = 17) -> Column:
    """A deterministic bucket id in [0, buckets) that grows with the sort key.

    Bounds are quantiles of a uniform sample of at most 20 keys per bucket,
    so what reaches the driver is bounded by the bucket count, not the data.
    """
    specs = [_spec(c) for c in order]
    keys = df.select(*[c.alias(f"_k{i}") for i, (c, _, _) in enumerate(specs)])
    want = _SAMPLE_PER_BUCKET * buckets
    # One pass: each task keeps its ``want`` smallest random draws and the
    # driver merges them.  The sample is collected once, so later recomputation
    # of the input cannot move a bound.
    rows = [tuple(r)[:-1] for r in keys.withColumn("_draw", F.rand(seed))
            .orderBy("_draw").limit(want).collect()]

    def cmp(a, b):
        for x, y, (_, asc, nf) in zip(a, b, specs):
            r = _cmp_value(x, y, asc, nf)
            if r:
                return r
        return 0

    rows.sort(key=functools.cmp_to_key(cmp))
    bounds = []
    for j in range(1, buckets):
        if not rows:
            break
        cand = rows[min(len(rows) - 1, (j * len(rows)) // buckets)]
        if not bounds or cmp(cand, bounds[-1]) > 0:
            bounds.append(cand)

    def tree(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(_at_or_after(specs, bounds[mid - 1]), tree(mid, hi)).otherwise(
            tree(lo, mid - 1))

    return tree(0, len(bounds))


def _cols(cs: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def global_cumsum(df: DataFrame, order: Sequence[str | Column], values: Sequence[str],
                  keys: Sequence[str] = (), buckets: int | None = None,
                  suffix: str = "_cum", how: str = "sum") -> DataFrame:
    """Running sums (or maxima, ``how="max"``) of ``values`` in ``order``, inclusive.

    Adds ``{v}{suffix}`` for every value column.  ``order`` must be a total
    order within a key for the result to be deterministic.  Without keys the
    offsets table has one row per bucket and is broadcast; with keys it has
    one row per key and bucket and is joined by a shuffle.
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    spark = df.sparkSession
    n = buckets or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    keys = list(keys)
    order_cols = _cols(order)
    x = df.withColumn("_bucket", range_buckets(df, [*keys, *order], n))
    tot = x.groupBy(*keys, "_bucket").agg(*[agg(v).alias(f"_t_{v}") for v in values])
    before = Window.partitionBy(*keys).orderBy("_bucket") \
                   .rowsBetween(Window.unboundedPreceding, -1)
    offs = tot.select(*keys, "_bucket",
                      *[(F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)) if how == "sum"
                         else F.max(f"_t_{v}").over(before)).alias(f"_o_{v}")
                        for v in values])
    x = x.join(offs if keys else F.broadcast(offs), [*keys, "_bucket"], "left")
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*order_cols) \
                  .rowsBetween(Window.unboundedPreceding, 0)
    for v in values:
        run = agg(v).over(inner)
        x = x.withColumn(f"{v}{suffix}", run + F.col(f"_o_{v}") if how == "sum"
                         else F.greatest(run, F.col(f"_o_{v}")))
    return x.drop("_bucket", *[f"_o_{v}" for v in values])


def global_position(df: DataFrame, order: Sequence[str | Column], keys: Sequence[str] = (),
                    name: str = "pos", buckets: int | None = None) -> DataFrame:
    """0-based position of each row in ``order`` (within each key)."""
    x = df.withColumn("_one", F.lit(1))
    x = global_cumsum(x, order, ["_one"], keys, buckets)
    return x.withColumn(name, F.col("_one_cum") - 1).drop("_one", "_one_cum")


def dense_codes(values: DataFrame, col: str, name: str = "code") -> DataFrame:
    """0-based code of each distinct non-null value of ``col`` in sorted order."""
    distinct = values.select(col).filter(F.col(col).isNotNull()).distinct()
    return global_position(distinct, [col], name=name).withColumn(name, F.col(name).cast("int"))


def head_split(df: DataFrame, order: Sequence[str | Column], test_size: float,
               keys: Sequence[str] = (), name: str = "split") -> DataFrame:
    """Mark the last ceil(n * test_size) rows in ``order`` as 'test', the rest 'train'."""
    x = global_position(df, order, keys, name="_pos")
    if keys:
        x = x.join(df.groupBy(*keys).agg(F.count("*").alias("_n")), list(keys))
    else:
        x = x.withColumn("_n", F.lit(df.count()))
    cut = F.col("_n") - F.ceil(F.col("_n") * F.lit(test_size))
    return x.withColumn(name, F.when(F.col("_pos") >= cut, "test").otherwise("train")) \
            .drop("_pos", "_n")
