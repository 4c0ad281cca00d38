"""Checks over all dated series of the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.functions.columns import parse_date
from loom.operators.frequency import date_frequency
from loom.sources.tables import read_table


def series_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Step and missing days of every symbol's bars and every store's till rows."""
    bars = read_table(spark, root, "price_bars").select(
        F.lit("bars").alias("source"), F.col("symbol").alias("series"),
        parse_date("date", "yyyy-MM-dd").alias("day"))
    sales = read_table(spark, root, "shop_sales").select(
        F.lit("sales").alias("source"), F.col("store_id").cast("string").alias("series"),
        parse_date("date", "dd.MM.yyyy").alias("day"))
    return date_frequency(bars.unionAll(sales), ["source", "series"], "day")
