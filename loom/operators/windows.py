"""Ordered-series operators built from window functions.

Every operator takes the series keys and an ordering column.  Windows are
always partitioned by the keys, so one series lands in one task and the
series count sets the parallelism; no operator uses an unpartitioned window.
Frames count rows, as the row-position semantics require.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _w(keys: Sequence[str], order: str | Sequence[str]):
    order = [order] if isinstance(order, str) else list(order)
    return Window.partitionBy(*keys).orderBy(*order)


def rolling_stats(df: DataFrame, keys: Sequence[str], order: str, value: str, window: int,
                  prefix: str = "") -> DataFrame:
    """Trailing mean and sample deviation over ``window`` rows.

    Both are null unless all ``window`` values of the frame are present,
    like a pandas rolling window with the default ``min_periods``.
    """
    frame = _w(keys, order).rowsBetween(1 - window, 0)
    full = F.count(value).over(frame) == window
    return (df.withColumn(f"{prefix}mean", F.when(full, F.avg(value).over(frame)))
              .withColumn(f"{prefix}sd", F.when(full, F.stddev_samp(value).over(frame))))


def rolling_bands(df: DataFrame, keys: Sequence[str], order: str, value: str, window: int,
                  z: float = 1.96) -> DataFrame:
    """Trailing mean with a band of ``z`` trailing sample deviations."""
    out = rolling_stats(df, keys, order, value, window, prefix="_r")
    return (out.withColumn("mean", F.col("_rmean"))
               .withColumn("lower", F.col("_rmean") - z * F.col("_rsd"))
               .withColumn("upper", F.col("_rmean") + z * F.col("_rsd"))
               .drop("_rmean", "_rsd"))


def row_position(df: DataFrame, keys: Sequence[str], order: str | Sequence[str],
                 name: str = "t") -> DataFrame:
    """0-based gapless position within each series."""
    return df.withColumn(name, F.row_number().over(_w(keys, order)) - 1)


def ewm_stats(df: DataFrame, keys: Sequence[str], order: str, value: str,
              span: float) -> DataFrame:
    """Latest exponentially weighted mean and deviation per series.

    The value of age g (0 = latest row) has weight (1-a)^g with a = 2/(span+1).
    The variance is bias-corrected by S1^2/(S1^2 - S2) for the weight sum S1
    and squared-weight sum S2.  Age comes from a descending row number, and
    the weighted sums are a grouped aggregate (partial aggregation applies).
    """
    a = 2.0 / (span + 1.0)
    desc = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    aged = (df.filter(F.col(value).isNotNull())
              .withColumn("_g", F.row_number().over(desc) - 1)
              .withColumn("_w", F.pow(F.lit(1.0 - a), F.col("_g"))))
    v = F.col(value)
    s = aged.groupBy(*keys).agg(F.sum("_w").alias("s1"), F.sum(F.col("_w") ** 2).alias("s2"),
                                F.sum(F.col("_w") * v).alias("sx"),
                                F.sum(F.col("_w") * v * v).alias("sxx"))
    mean = F.col("sx") / F.col("s1")
    var_b = F.col("sxx") / F.col("s1") - mean * mean
    corr = F.try_divide(F.col("s1") ** 2, F.col("s1") ** 2 - F.col("s2"))
    return s.select(*keys, mean.alias("mean"),
                    F.sqrt(F.greatest(var_b, F.lit(0.0)) * corr).alias("sd"))


def interpolate_linear(df: DataFrame, keys: Sequence[str], order: str, value: str,
                       pos: str, out: str) -> DataFrame:
    """Linear interpolation by row position ``pos``.

    A null between two known values is interpolated; leading nulls stay null
    and trailing nulls repeat the last known value.  The previous and next
    known (position, value) pairs come from two running windows; the "next"
    one runs over the reversed order instead of a frame to unbounded
    following, which Spark would recompute for each row.
    """
    asc = _w(keys, order).rowsBetween(Window.unboundedPreceding, 0)
    desc = Window.partitionBy(*keys).orderBy(F.col(order).desc()) \
                 .rowsBetween(Window.unboundedPreceding, 0)
    known_t = F.when(F.col(value).isNotNull(), F.col(pos))
    x = (df.withColumn("_pt", F.last(known_t, ignorenulls=True).over(asc))
           .withColumn("_pv", F.last(F.col(value), ignorenulls=True).over(asc))
           .withColumn("_nt", F.last(known_t, ignorenulls=True).over(desc))
           .withColumn("_nv", F.last(F.col(value), ignorenulls=True).over(desc)))
    frac = (F.col(pos) - F.col("_pt")) / (F.col("_nt") - F.col("_pt"))
    filled = (F.when(F.col(value).isNotNull(), F.col(value).cast("double"))
               .when(F.col("_pt").isNull(), F.lit(None).cast("double"))
               .when(F.col("_nt").isNull(), F.col("_pv").cast("double"))
               .otherwise(F.col("_pv") + (F.col("_nv") - F.col("_pv")) * frac))
    return x.withColumn(out, filled).drop("_pt", "_pv", "_nt", "_nv")


def fill_directional(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str,
                     direction: str = "forward") -> DataFrame:
    """Carry the nearest known value forward (or backward) in series order."""
    o = F.col(order) if direction == "forward" else F.col(order).desc()
    w = Window.partitionBy(*keys).orderBy(o).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(out, F.last(F.col(value), ignorenulls=True).over(w))


def running_totals(df: DataFrame, keys: Sequence[str], order: str | Sequence[str],
                   value: str) -> DataFrame:
    """Running sum, product and peak of ``value`` in series order."""
    w = _w(keys, order).rowsBetween(Window.unboundedPreceding, 0)
    return (df.withColumn(f"{value}_cumsum", F.sum(value).over(w))
              .withColumn(f"{value}_cumprod", F.product(value).over(w))
              .withColumn(f"{value}_peak", F.max(value).over(w)))


def lagged(df: DataFrame, keys: Sequence[str], order: str, value: str,
           lags: Sequence[int]) -> DataFrame:
    """Columns ``{value}_lag{k}`` holding the value k rows earlier."""
    w = _w(keys, order)
    for k in lags:
        df = df.withColumn(f"{value}_lag{k}", F.lag(value, k).over(w))
    return df


def pct_change(value: Column, previous: Column) -> Column:
    return F.try_divide(value, previous) - F.lit(1.0)


def support_resistance(df: DataFrame, keys: Sequence[str], order: str, value: str,
                       window: int = 30) -> DataFrame:
    """Support and resistance levels from extrema of the rolling mean of ``value``.

    At each strict local maximum (minimum) of the trailing ``window``-row mean,
    the highest (lowest) value within ``window`` rows either side marks a
    resistance (support) point; the levels carry the last marked point
    forward.  Extrema closer than ``window`` rows to either end are skipped.
    Adds rolling_mean, is_max, is_min, resistance and support.
    """
    w = _w(keys, order)
    pos = F.row_number().over(w)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    trail = w.rowsBetween(-(window - 1), 0)
    x = (df.withColumn("_p", pos).withColumn("_n", n)
           .withColumn("rolling_mean", F.when(F.count(value).over(trail) == window,
                                              F.avg(value).over(trail))))
    prev, nxt = F.lag("rolling_mean").over(w), F.lead("rolling_mean").over(w)
    inner = (F.col("_p") > window) & (F.col("_p") <= F.col("_n") - window)
    around = w.rowsBetween(-window, window - 1)
    x = (x.withColumn("_top", F.when(inner & (F.col("rolling_mean") > prev)
                                     & (F.col("rolling_mean") > nxt),
                                     F.max(F.struct(F.col(value).alias("v"), (-F.col("_p")).alias("q"))).over(around)))
           .withColumn("_bot", F.when(inner & (F.col("rolling_mean") < prev)
                                      & (F.col("rolling_mean") < nxt),
                                      F.min(F.struct(F.col(value).alias("v"), F.col("_p").alias("q"))).over(around))))
    tops = x.filter(F.col("_top").isNotNull()).select(
        *keys, (-F.col("_top.q")).alias("_p")).distinct().withColumn("is_max", F.lit(True))
    bots = x.filter(F.col("_bot").isNotNull()).select(
        *keys, F.col("_bot.q").alias("_p")).distinct().withColumn("is_min", F.lit(True))
    x = (x.drop("_top", "_bot").join(tops, [*keys, "_p"], "left").join(bots, [*keys, "_p"], "left")
          .fillna({"is_max": False, "is_min": False}))
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    return (x.withColumn("resistance", F.last(F.when(F.col("is_max"), F.col(value)),
                                              ignorenulls=True).over(upto))
             .withColumn("support", F.last(F.when(F.col("is_min"), F.col(value)),
                                           ignorenulls=True).over(upto))
             .drop("_p", "_n"))
