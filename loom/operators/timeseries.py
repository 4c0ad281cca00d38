"""Time-series analysis across many series at once.

Series are long rows ``(keys..., ds, y)``.  Statistics are grouped
aggregates or windows partitioned by the keys; only short recursions that
SQL cannot state (Durbin-Levinson, curve fitting) run as pandas functions,
one series per group, and a group holds one series of bounded length.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def complete_days(df: DataFrame, keys: Sequence[str], ds: str, value: str,
                  end: F.Column | None = None) -> DataFrame:
    """Give every series one row per day from its first day to ``end``.

    ``end`` defaults to the last day over all series.  Missing days get 0.
    The calendar is generated per series with ``sequence`` (no join against a
    global calendar), then left-joined on (keys, ds).
    """
    spans = df.groupBy(*keys).agg(F.min(ds).alias("_first"), F.max(ds).alias("_last"))
    if end is None:
        spans = spans.withColumn("_end", F.lit(df.agg(F.max(ds)).first()[0]))
    else:
        spans = spans.withColumn("_end", end)
    grid = spans.select(*keys, F.explode(F.sequence("_first", "_end")).alias(ds))
    return (grid.join(df, [*keys, ds], "left")
                .withColumn(value, F.coalesce(F.col(value), F.lit(0.0))))


def trend_fit(df: DataFrame, keys: Sequence[str], t: str, y: str) -> DataFrame:
    """Least-squares polynomials of degree 1 (b0, b1) and 2 (c0, c1, c2) in t.

    Moments are summed in one grouped aggregate.  Positions are scaled to
    s = t / L (L the largest t) before the normal equations are solved, which
    keeps them well conditioned; coefficients are then mapped back to t.
    """
    L = F.greatest(F.max(t), F.lit(1)).cast("double")
    g = df.groupBy(*keys).agg(L.alias("L"))
    x = df.join(g, list(keys)).withColumn("_s", F.col(t) / F.col("L"))
    s, v = F.col("_s"), F.col(y)
    m = x.groupBy(*keys, "L").agg(
        F.count(v).alias("n"), F.sum(s).alias("s1"), F.sum(s * s).alias("s2"),
        F.sum(s ** 3).alias("s3"), F.sum(s ** 4).alias("s4"), F.sum(v).alias("y0"),
        F.sum(s * v).alias("y1"), F.sum(s * s * v).alias("y2"))
    n, s1, s2, s3, s4 = (F.col(c) for c in ("n", "s1", "s2", "s3", "s4"))
    y0, y1, y2 = F.col("y0"), F.col("y1"), F.col("y2")
    d1 = n * s2 - s1 * s1
    b1 = F.try_divide(n * y1 - s1 * y0, d1)
    b0 = (y0 - b1 * s1) / n

    def det3(a, b, c, d, e, f, g_, h, i):
        return a * (e * i - f * h) - b * (d * i - f * g_) + c * (d * h - e * g_)

    D = det3(n, s1, s2, s1, s2, s3, s2, s3, s4)
    c0 = F.try_divide(det3(y0, s1, s2, y1, s2, s3, y2, s3, s4), D)
    c1 = F.try_divide(det3(n, y0, s2, s1, y1, s3, s2, y2, s4), D)
    c2 = F.try_divide(det3(n, s1, y0, s1, s2, y1, s2, s3, y2), D)
    Lc = F.col("L")
    return m.select(*keys, b0.alias("b0"), (b1 / Lc).alias("b1"), c0.alias("c0"),
                    (c1 / Lc).alias("c1"), (c2 / (Lc * Lc)).alias("c2"))


def autocorrelation(df: DataFrame, keys: Sequence[str], order: str, y: str,
                    max_lag: int) -> DataFrame:
    """acf(k) for k = 1..max_lag with the whole-series mean and variance.

    Lagged values come from one window per series; products are summed in a
    grouped aggregate and unpivoted to one row per lag.  Null for a constant
    series or a lag not shorter than the series.
    """
    w = Window.partitionBy(*keys)
    x = df.withColumn("_c", F.col(y) - F.avg(y).over(w))
    wo = Window.partitionBy(*keys).orderBy(order)
    for k in range(1, max_lag + 1):
        x = x.withColumn(f"_l{k}", F.lag("_c", k).over(wo))
    aggs = [F.count("_c").alias("n"), F.sum(F.col("_c") ** 2).alias("den")]
    aggs += [F.sum(F.col("_c") * F.col(f"_l{k}")).alias(f"p{k}") for k in range(1, max_lag + 1)]
    s = x.groupBy(*keys).agg(*aggs)
    stack = F.explode(F.array(*[F.struct(F.lit(k).alias("lag"), F.col(f"p{k}").alias("num"))
                                for k in range(1, max_lag + 1)])).alias("_e")
    long = s.select(*keys, "n", "den", stack).select(*keys, "n", "den", "_e.lag", "_e.num")
    acf = F.when((F.col("den") > 0) & (F.col("lag") < F.col("n")),
                 F.coalesce(F.col("num"), F.lit(0.0)) / F.col("den"))
    return long.select(*keys, "lag", acf.alias("acf"))


def _durbin_levinson(r: np.ndarray) -> np.ndarray:
    """Partial autocorrelations from autocorrelations r[1..K]."""
    K = len(r)
    out = np.full(K, np.nan)
    if K == 0 or not np.isfinite(r[0]):
        return out
    phi = np.zeros(K + 1)
    prev = np.zeros(K + 1)
    v = 1.0
    for k in range(1, K + 1):
        if not np.isfinite(r[k - 1]):
            break
        num = r[k - 1] - sum(prev[j] * r[k - j - 1] for j in range(1, k))
        if v <= 0:
            break
        a = num / v
        phi[:] = prev
        phi[k] = a
        for j in range(1, k):
            phi[j] = prev[j] - a * prev[k - j]
        v = v * (1 - a * a)
        out[k - 1] = a
        prev[:] = phi
    return out


def partial_autocorrelation(acf: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``pacf`` to the rows of :func:`autocorrelation` (one group per series)."""
    schema = T.StructType([*[f for f in acf.schema.fields], T.StructField("pacf", T.DoubleType())])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("lag")
        r = pdf["acf"].to_numpy(dtype=float, na_value=np.nan)
        pdf["pacf"] = _durbin_levinson(r)
        return pdf

    return acf.groupBy(*keys).applyInPandas(run, schema)


def decompose_additive(df: DataFrame, keys: Sequence[str], order: str, t: str, y: str,
                       period: int = 7) -> DataFrame:
    """Additive decomposition with a centred moving average (odd period).

    trend is the centred ``period``-row mean (null near the ends); season is
    the mean detrended value of the row's phase (t mod period) minus the mean
    of the phase means; remainder is y - trend - season.
    """
    half = period // 2
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(-half, half)
    x = (df.withColumn("trend", F.when(F.count(y).over(w) == period, F.avg(y).over(w)))
           .withColumn("_phase", F.pmod(F.col(t), F.lit(period))))
    phase = (x.groupBy(*keys, "_phase").agg(F.avg(F.col(y) - F.col("trend")).alias("_pm")))
    centre = Window.partitionBy(*keys)
    phase = phase.withColumn("_season", F.col("_pm") - F.avg("_pm").over(centre))
    return (x.join(phase.select(*keys, "_phase", "_season"), [*keys, "_phase"], "left")
             .withColumn("season", F.col("_season"))
             .withColumn("remainder", F.col(y) - F.col("trend") - F.col("season"))
             .drop("_phase", "_season"))


def weekday0(ds: str) -> F.Column:
    """Weekday with Monday as 0."""
    return F.weekday(F.col(ds))


def week_ending_sunday(ds: str) -> F.Column:
    """The Sunday that ends the date's week (weeks run Monday to Sunday)."""
    return F.date_add(F.col(ds), 6 - F.weekday(F.col(ds)))


def month_end(ds: F.Column) -> F.Column:
    return F.last_day(ds)


def forecast_errors(df: DataFrame, keys: Sequence[str], actual: str, forecast: str) -> DataFrame:
    """MAE, MAPE over non-zero actuals, MSE and RMSE per series."""
    e = F.col(actual) - F.col(forecast)
    ape = F.when(F.col(actual) != 0, F.abs(e) / F.abs(F.col(actual)))
    return (df.groupBy(*keys).agg(F.count(e).alias("n"), F.avg(F.abs(e)).alias("mae"),
                                  F.avg(ape).alias("mape"), F.avg(e * e).alias("mse"))
              .withColumn("rmse", F.sqrt("mse")))


SPREAD_DAYS = 100      # days of a long series that all grid cells are compared with
FULL_CELLS = 200       # best grid cells that are compared with every day


def _logistic_profile(t, y, k, t0):
    g = 1.0 / (1.0 + np.exp(-np.clip(k[:, None] * (t[None, :] - t0[:, None]), -700, 700)))
    gg = (g * g).sum(axis=1)
    L = np.where(gg > 0, (g * y[None, :]).sum(axis=1) / np.where(gg > 0, gg, 1), 0.0)
    sse = ((y[None, :] - L[:, None] * g) ** 2).sum(axis=1)
    return L, sse


def fit_logistic(t: np.ndarray, y: np.ndarray) -> tuple[float, float, float, float]:
    """Least-squares fit of y = L / (1 + exp(-k (t - t0))).

    L enters linearly, so for each (k, t0) it has a closed form; the search
    runs over (k, t0) only: a log-spaced grid, then a shrinking pattern
    search around the best cell.  A long series is first compared with the
    grid at evenly spread days; all its days decide between the best cells.
    Returns (L, k, t0, sse).
    """
    t = np.asarray(t, float)
    y = np.asarray(y, float)
    n = max(len(t), 2)
    span = max(t.max() - t.min(), 1.0)
    ks = np.geomspace(1e-4 / span, 200.0 / span, 90)
    t0s = np.linspace(t.min() - 3 * span, t.max() + 3 * span, 121)
    K, T0 = np.meshgrid(ks, t0s, indexing="ij")
    K, T0 = K.ravel(), T0.ravel()
    if len(t) > 2 * SPREAD_DAYS:
        some = np.linspace(0, len(t) - 1, SPREAD_DAYS).astype(int)
        rough = np.concatenate([_logistic_profile(t[some], y[some], K[i:i + 2000], T0[i:i + 2000])[1]
                                for i in range(0, len(K), 2000)])
        best = np.argpartition(rough, FULL_CELLS)[:FULL_CELLS]
        K, T0 = K[best], T0[best]
    best = (np.inf, 0.0, 0.0, 0.0)
    for i in range(0, len(K), 2000):
        L, sse = _logistic_profile(t, y, K[i:i + 2000], T0[i:i + 2000])
        j = int(np.argmin(sse))
        if sse[j] < best[0]:
            best = (float(sse[j]), float(L[j]), float(K[i + j]), float(T0[i + j]))
    sse, L, k, t0 = best
    lk, step_lk, step_t0 = np.log(k), 0.5, span / 4
    for _ in range(200):
        cand_lk = np.array([lk + a * step_lk for a in (-1, 0, 1) for _b in (-1, 0, 1)])
        cand_t0 = np.array([t0 + b * step_t0 for _a in (-1, 0, 1) for b in (-1, 0, 1)])
        Ls, sses = _logistic_profile(t, y, np.exp(cand_lk), cand_t0)
        j = int(np.argmin(sses))
        if sses[j] < sse - 1e-12 * max(sse, 1.0):
            sse, L, lk, t0 = float(sses[j]), float(Ls[j]), float(cand_lk[j]), float(cand_t0[j])
        else:
            step_lk /= 2
            step_t0 /= 2
            if step_lk < 1e-9 and step_t0 < 1e-9 * n:
                break
    return L, float(np.exp(lk)), t0, sse
