"""Statistical tests computed from grouped aggregates.

Every statistic is reduced to sums, counts and group moments in Spark; only
the distribution tails run in Python, over the few aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loom.functions.distributions import chi2_p_value, f_p_value


def melt_as_text(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """(column, value, target) rows, one per non-null cell of ``columns``."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column"),
                                         F.col(c).cast("string").alias("value"))
                                for c in columns])).alias("_c")
    return (df.select(F.col(target).alias("_y"), cells)
              .select("_c.column", "_c.value", "_y")
              .filter(F.col("value").isNotNull()))


def chi2_against(df: DataFrame, columns: Sequence[str], target: str,
                 target_levels: Sequence) -> DataFrame:
    """Chi-square test and bias-corrected Cramer's V of each column against ``target``.

    Cell counts are aggregated per (column, value, target); every value is
    paired with every target level from ``target_levels`` (a short literal
    list), so empty cells count.  2x2 tables get Yates' correction: each
    |O - E| shrinks by min(0.5, |O - E|).  V follows Bergsma (2013).
    """
    m = melt_as_text(df, columns, target)
    obs = m.groupBy("column", "value", "_y").agg(F.count("*").alias("o"))
    rows = obs.groupBy("column", "value").agg(F.sum("o").alias("r"))
    cols = obs.groupBy("column", "_y").agg(F.sum("o").alias("c"))
    tot = rows.groupBy("column").agg(F.sum("r").alias("n"), F.count("*").alias("nr"))
    ncols = cols.groupBy("column").agg(F.count("*").alias("nc"))
    levels = F.array(*[F.lit(v) for v in target_levels])
    cells = rows.select("column", "value", "r", F.explode(levels).alias("_y"))
    full = (cells.join(cols, ["column", "_y"])
                 .join(obs, ["column", "value", "_y"], "left")
                 .join(tot, "column").join(ncols, "column")
                 .withColumn("o", F.coalesce("o", F.lit(0)))
                 .withColumn("e", F.col("r") * F.col("c") / F.col("n")))
    yates = (F.col("nr") == 2) & (F.col("nc") == 2)
    d = F.abs(F.col("o") - F.col("e"))
    d = F.when(yates, d - F.least(F.lit(0.5), d)).otherwise(d)
    s = full.groupBy("column", "n", "nr", "nc").agg(F.sum(d * d / F.col("e")).alias("chi2"))
    n, r, k = F.col("n").cast("double"), F.col("nr").cast("double"), F.col("nc").cast("double")
    phi2c = F.greatest(F.lit(0.0), F.col("chi2") / n - (k - 1) * (r - 1) / (n - 1))
    rc = r - (r - 1) ** 2 / (n - 1)
    kc = k - (k - 1) ** 2 / (n - 1)
    v = F.sqrt(F.try_divide(phi2c, F.least(kc - 1, rc - 1)))
    dof = (r - 1) * (k - 1)
    return s.select("column", "n", "chi2", chi2_p_value(F.col("chi2"), dof).alias("p_value"),
                    v.alias("cramers_v"))


def anova_oneway(df: DataFrame, group_columns: Sequence[str], y: str) -> DataFrame:
    """One-way ANOVA of ``y`` across the groups of each column.

    Returns column, groups, n, f, df_between, df_within, p_value and eta_sq
    (between over total sum of squares).
    """
    m = melt_as_text(df.filter(F.col(y).isNotNull()), group_columns, y)
    g = m.groupBy("column", "value").agg(F.count("*").alias("ng"), F.avg("_y").alias("mg"),
                                         F.sum(F.col("_y") * F.col("_y")).alias("ssg"))
    t = g.groupBy("column").agg(
        F.count("*").alias("groups"), F.sum("ng").alias("n"),
        (F.sum(F.col("ng") * F.col("mg")) / F.sum("ng")).alias("grand"),
        F.sum("ssg").alias("sumsq"))
    x = g.join(t, "column")
    s = x.groupBy("column", "groups", "n", "grand", "sumsq").agg(
        F.sum(F.col("ng") * (F.col("mg") - F.col("grand")) ** 2).alias("ssb"))
    sst = F.col("sumsq") - F.col("n") * F.col("grand") ** 2
    ssw = sst - F.col("ssb")
    d1, d2 = F.col("groups") - 1, F.col("n") - F.col("groups")
    f = F.try_divide(F.col("ssb") / d1, ssw / d2)
    return s.select("column", F.col("groups").cast("int"), "n", f.alias("f"),
                    d1.alias("df_between"), d2.alias("df_within"),
                    f_p_value(f, d1, d2).alias("p_value"),
                    F.try_divide(F.col("ssb"), sst).alias("eta_sq"))


def pearson_against(df: DataFrame, columns: Sequence[str], y: str) -> DataFrame:
    """Pearson r of each column with ``y`` over pairwise-complete rows, with n."""
    aggs = []
    for i, c in enumerate(columns):
        both = F.col(c).isNotNull() & F.col(y).isNotNull()
        aggs += [F.corr(F.col(c).cast("double"), F.col(y).cast("double")).alias(f"r{i}"),
                 F.count(F.when(both, 1)).alias(f"n{i}")]
    s = df.agg(*aggs)
    per = [F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("n"),
                    F.col(f"r{i}").alias("r")) for i, c in enumerate(columns)]
    return s.select(F.explode(F.array(*per)).alias("_r")).select("_r.*")


def f_regression(df: DataFrame, columns: Sequence[str], y: str) -> DataFrame:
    """Univariate regression F = r^2/(1-r^2)*(n-2), its p-value and a rank."""
    r = pearson_against(df, columns, y)
    f = F.try_divide(F.col("r") ** 2, 1 - F.col("r") ** 2) * (F.col("n") - 2)
    out = r.withColumn("f", f).withColumn("p_value", f_p_value(F.col("f"), F.lit(1.0),
                                                               F.col("n") - 2))
    w = Window.orderBy(F.col("f").desc_nulls_last(), F.col("column"))
    return out.withColumn("rank", F.row_number().over(w)).select("column", "n", "f", "p_value",
                                                                  "rank")
