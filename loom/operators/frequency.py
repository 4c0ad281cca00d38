"""The step of dated series: daily, business days, weekly or month ends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEEKDAYS = ("MON", "TUE", "WED", "THU", "FRI", "SAT", "SUN")


def _workdays_before(day: Column) -> Column:
    """Mondays to Fridays from a fixed Monday up to the day before, negative for earlier days."""
    since = F.datediff(day, F.lit("1970-01-05").cast("date"))
    return F.floor(since / 7) * 5 + F.least(F.pmod(since, F.lit(7)), F.lit(5))


def date_frequency(dates: DataFrame, keys: list[str], day: str) -> DataFrame:
    """One row per series: n different dates, first, last, ``freq`` and missing days.

    ``freq`` is the first that fits a series of three or more dates: D (every
    day), B (every Monday to Friday), W-SUN to W-SAT (every seven days), M (the
    last days of months in a row), else null.  ``missing`` counts the days
    between first and last without a date if no code fits; weekends only count
    in series that have a weekend date.  Null dates are ignored.

    Every rule follows from a few sums over the different dates, so a series is
    never sorted and long ones are added up before they are shuffled.
    """
    d = F.col("_day")
    x = (dates.where(F.col(day).isNotNull()).select(*keys, F.col(day).alias("_day")).distinct()
         .groupBy(*keys).agg(F.count("*").alias("n"), F.min(d).alias("first"), F.max(d).alias("last"),
                             F.min(F.weekday(d)).alias("low"), F.max(F.weekday(d)).alias("high"),
                             F.bool_and(d == F.last_day(d)).alias("ends")))
    n, first, last = F.col("n"), F.col("first"), F.col("last")
    days = F.datediff(last, first) + 1
    workdays = _workdays_before(F.date_add(last, 1)) - _workdays_before(first)
    months = 12 * (F.year(last) - F.year(first)) + F.month(last) - F.month(first) + 1
    weekend = F.col("high") >= 5
    names = F.array(*[F.lit(f"W-{w}") for w in WEEKDAYS])
    freq = (F.when(n < 3, F.lit(None)).when(days == n, "D").when(~weekend & (workdays == n), "B")
            .when((F.col("low") == F.col("high")) & (days == 7 * n - 6), F.get(names, F.col("low")))
            .when(F.col("ends") & (months == n), "M"))
    missing = F.when(freq.isNotNull(), 0).when(weekend, days - n).otherwise(workdays - n)
    return x.select(*keys, "n", "first", "last", freq.alias("freq"), missing.cast("long").alias("missing"))
