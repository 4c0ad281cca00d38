"""How a number goes with a class: shares per quantile bin, and a line per class."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loom.operators.profile import quantile_bins


def class_shares(rows: DataFrame, number: str, label: str, bins: int = 10) -> DataFrame:
    """(bin, label, lo, hi, n, share): each class's share of every quantile bin of a number.

    Bins are right-closed, the first also holds the least value, and equal edges
    merge.  Every bin has a row for each class that occurs; the share is null in
    an empty bin.  Rows without the number or the label are ignored.
    """
    known = rows.where(F.col(number).isNotNull() & F.col(label).isNotNull()).select(number, label)
    if known.isEmpty():
        return known.select(F.lit(1).alias("bin"), label, F.lit(0.0).alias("lo"), F.lit(0.0).alias("hi"),
                            F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("share"))
    edges, place = quantile_bins(known, number, bins)
    counts = known.groupBy(place.cast("int").alias("bin"), label).agg(F.count("*").alias("n"))
    spans = list(zip(edges, edges[1:])) or [(edges[0], edges[0])]
    all_bins = rows.sparkSession.createDataFrame(
        [(i, float(lo), float(hi)) for i, (lo, hi) in enumerate(spans, 1)], "bin int, lo double, hi double")
    total = counts.groupBy("bin").agg(F.sum("n").alias("all"))
    # a row for each bin and class, of which there are a handful
    full = (all_bins.join(counts.select(label).distinct()).join(counts, ["bin", label], "left")
            .join(total, "bin", "left").fillna(0, ["n"]))
    return full.select("bin", label, "lo", "hi", "n", F.try_divide("n", "all").alias("share"))


def class_lines(rows: DataFrame, x: str, y: str, label: str) -> DataFrame:
    """(label, n, slope, intercept): the least-squares line of y on x for each class.

    Both are null when fewer than two different x occur.  Rows with a null among
    the three columns are ignored.
    """
    known = rows.select(label, F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).dropna()
    differs = F.min("x") < F.max("x")
    return known.groupBy(label).agg(
        F.count("*").alias("n"), F.when(differs, F.regr_slope("y", "x")).alias("slope"),
        F.when(differs, F.regr_intercept("y", "x")).alias("intercept"))
