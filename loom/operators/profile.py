"""Table profiling: column kinds, null counts, summaries, bins and densities.

Each profile is one grouped aggregate over the table (one scan), reshaped
into one row per column with ``stack``-style explodes.  Quantiles are exact
(``percentile``, linear interpolation between order statistics, the
convention of pandas), as the profiles promise exact figures.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loom.operators.ordering import global_cumsum, global_position

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
           T.DecimalType)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC) and f.name not in exclude]


def _rows(per_column: list[F.Column]) -> F.Column:
    return F.explode(F.array(*per_column)).alias("_r")


def table_profile(df: DataFrame, max_cat: int = 20) -> DataFrame:
    """One row per column: kind, nulls, null_pct, distinct, min, max, key_like.

    kind is 'cat' for strings or fewer than ``max_cat`` distinct values, else
    'dt' for timestamps and dates, else 'num'; min and max (as text) are
    given for 'num' columns only.
    """
    fields = df.schema.fields
    aggs = [F.count("*").alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs += [F.count(c).alias(f"_nn{i}"), F.count_distinct(c).alias(f"_d{i}"),
                 F.min(c).cast("string").alias(f"_min{i}"), F.max(c).cast("string").alias(f"_max{i}")]
    s = df.agg(*aggs)
    per = []
    for i, f in enumerate(fields):
        is_str = isinstance(f.dataType, T.StringType)
        is_dt = isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType, T.DateType))
        d = F.col(f"_d{i}")
        kind = (F.when(F.lit(is_str) | (d < max_cat), "cat")
                 .when(F.lit(is_dt), "dt").otherwise("num"))
        nulls = F.col("_rows") - F.col(f"_nn{i}")
        per.append(F.struct(
            F.lit(f.name).alias("column"), kind.alias("kind"), nulls.alias("nulls"),
            (F.floor(F.lit(100.0) * nulls / F.col("_rows") * 100) / 100).cast("double")
            .alias("null_pct"),
            d.alias("distinct"),
            F.when(kind == "num", F.col(f"_min{i}")).alias("min"),
            F.when(kind == "num", F.col(f"_max{i}")).alias("max"),
            ((d == F.col("_rows")) & (nulls == 0)).alias("key_like")))
    return s.select(_rows(per)).select("_r.*")


def exact_quantiles(df: DataFrame, keys: Sequence[str], col: str, probs: Sequence[float],
                    name: str = "q") -> DataFrame:
    """Exact quantiles of ``col`` per key (linear interpolation between order statistics).

    Position p*(n-1) over the non-null values, as Spark's ``percentile``,
    but without holding a group's values in one task: values are counted
    per distinct value (combined before the shuffle), running counts come
    from range-bucketed positions, and only the two order statistics around
    each position are kept.  Returns (keys..., name) with ``name`` an array
    in the order of ``probs``.
    """
    keys = list(keys)
    v = df.select(*keys, F.col(col).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    g = v.groupBy(*keys, "_v").agg(F.count("*").alias("_c"))
    cum = global_cumsum(g, ["_v"], ["_c"], keys=keys)
    if keys:
        cum = cum.join(g.groupBy(*keys).agg(F.sum("_c").alias("_n")), keys)
    else:
        cum = cum.withColumn("_n", F.lit(g.agg(F.sum("_c")).first()[0] or 0))
    pr = F.array(*[F.lit(float(p)) for p in probs])
    x = cum.select(*keys, "_v", (F.col("_c_cum") - F.col("_c")).alias("_start"),
                   (F.col("_c_cum") - 1).alias("_end"), "_n",
                   F.posexplode(pr).alias("_i", "_p"))
    x = x.withColumn("_h", F.col("_p") * (F.col("_n") - 1))
    lo_hit = F.floor("_h").between(F.col("_start"), F.col("_end"))
    hi_hit = F.ceil("_h").between(F.col("_start"), F.col("_end"))
    r = x.filter(lo_hit | hi_hit).groupBy(*keys, "_i", "_h").agg(
        F.max(F.when(lo_hit, F.col("_v"))).alias("_lo"),
        F.max(F.when(hi_hit, F.col("_v"))).alias("_hi"))
    val = F.col("_lo") + (F.col("_h") - F.floor("_h")) * (F.col("_hi") - F.col("_lo"))
    val = F.when(F.col("_h") == F.floor("_h"), F.col("_lo")).otherwise(val)
    out = r.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("_i", val.alias("_x"))))
                               .alias("_a"))
    return out.select(*keys, F.transform("_a", lambda e: e["_x"]).alias(name))


def melt_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, value) rows for the given columns, values as doubles."""
    parts = [F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
             for c in columns]
    return df.select(F.explode(F.array(*parts)).alias("_m")).select("_m.column", "_m.value")


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample sd (null under 2 values), min, exact quartiles, max."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"),
                 F.stddev_samp(x).alias(f"s{i}"), F.min(x).alias(f"lo{i}"),
                 F.max(x).alias(f"hi{i}")]
    s = df.agg(*aggs)
    per = [F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("count"),
                    F.col(f"m{i}").alias("mean"),
                    F.when(F.col(f"n{i}") >= 2, F.col(f"s{i}")).alias("sd"),
                    F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
           for i, c in enumerate(columns)]
    base = s.select(_rows(per)).select("_r.*")
    q = exact_quantiles(melt_numeric(df, columns), ["column"], "value", [0.25, 0.5, 0.75])
    return base.join(q, "column", "left").select(
        "column", "count", "mean", "sd", "min", F.col("q")[0].alias("q25"),
        F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"), "max")


def frequency_table(df: DataFrame, col: str, top: int | None = None) -> DataFrame:
    """Counts per value, rank by count descending then value; pct of the rows shown."""
    g = df.groupBy(col).agg(F.count("*").alias("n"))
    g = global_position(g, [F.col("n").desc(), F.col(col)], name="rank").withColumn(
        "rank", F.col("rank") + 1)
    if top is not None:
        g = g.filter(F.col("rank") <= top)
    total = g.agg(F.sum("n")).first()[0] or 0
    return g.withColumn("pct", 100.0 * F.col("n") / F.lit(float(total) if total else None))


def equal_width_histogram(values: DataFrame, col: str, bins: int) -> DataFrame:
    """Counts in ``bins`` equal-width bins over [min, max]; the last bin holds the max.

    Empty bins are listed with n = 0 (the bin numbers come from a sequence,
    not from the data).
    """
    s = values.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    lo, hi = s["lo"], s["hi"]
    if lo is None:
        lo, hi = 0.0, 0.0
    width = (hi - lo) / bins
    b = (F.floor((F.col(col) - F.lit(lo)) / F.lit(width if width > 0 else 1.0)) + 1).cast("int")
    b = F.least(F.greatest(b, F.lit(1)), F.lit(bins))
    counts = values.filter(F.col(col).isNotNull()).groupBy(b.alias("bin")).agg(
        F.count("*").alias("n"))
    spark = values.sparkSession
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counts, "bin", "left")
                .select("bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lo"),
                        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("hi"),
                        F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def box_stats(df: DataFrame, keys: Sequence[str], col: str, k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers (most extreme values within k IQR) and outlier counts."""
    q = exact_quantiles(df, keys, col, [0.25, 0.5, 0.75], "_q")
    q = q.select(*keys, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                 F.col("_q")[2].alias("q3"))
    x = df.join(q, list(keys))
    lo_f = F.col("q1") - k * (F.col("q3") - F.col("q1"))
    hi_f = F.col("q3") + k * (F.col("q3") - F.col("q1"))
    v = F.col(col)
    return x.groupBy(*keys, "q1", "median", "q3").agg(
        F.min(F.when(v >= lo_f, v)).alias("lo_whisker"),
        F.max(F.when(v <= hi_f, v)).alias("hi_whisker"),
        F.count(F.when((v < lo_f) | (v > hi_f), v)).alias("outliers"))


def quantile_bins(df: DataFrame, x: str, q: int = 10) -> tuple[list[float], F.Column]:
    """Edges at the 0, 1/q, ..., 1 quantiles (equal edges merged) and a bin column.

    Bins are right-closed (lo, hi]; the first also holds the minimum.  The
    edge list has at most q+1 values, so it travels as a literal.
    """
    probs = [i / q for i in range(q + 1)]
    row = exact_quantiles(df, [], x, probs).first()
    edges = sorted(set(row["q"] or [])) if row else []
    arr = F.array(*[F.lit(float(e)) for e in edges])
    b = F.greatest(F.size(F.filter(arr, lambda e: e < F.col(x))), F.lit(1)).cast("int")
    return edges, b


def gaussian_density(df: DataFrame, keys: Sequence[str], col: str, grid: Sequence[float]) -> DataFrame:
    """Gaussian kernel density per group on a fixed grid, Scott bandwidth s*n^(-1/5).

    Values are first counted per distinct value (ages repeat a lot), then each
    distinct value is expanded over the grid, so the work is distinct values
    times grid points rather than rows times grid points.
    """
    stats = df.groupBy(*keys).agg(F.count(col).alias("_n"), F.stddev_samp(col).alias("_s"))
    vals = df.groupBy(*keys, col).agg(F.count("*").alias("_c"))
    g = F.array(*[F.lit(float(v)) for v in grid])
    x = vals.join(stats, list(keys)).withColumn("_h", F.col("_s") * F.pow(F.col("_n"), -0.2))
    x = x.select(*keys, "_c", "_n", "_h", F.col(col).alias("_v"), F.explode(g).alias("_x"))
    kern = F.exp(-0.5 * ((F.col("_x") - F.col("_v")) / F.col("_h")) ** 2) / \
        (F.col("_h") * math.sqrt(2 * math.pi))
    return x.groupBy(*keys, "_x").agg((F.sum(F.col("_c") * kern) / F.first("_n")).alias("density"))
