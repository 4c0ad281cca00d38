"""Frequency codes of one series of each kind and of irregular ones."""

import datetime as dt

import pandas as pd
import pytest

from loom.operators.frequency import date_frequency

SERIES = {
    "daily": (pd.date_range("2023-12-25", periods=20), "D", 0),
    "short week": (pd.date_range("2024-01-01", periods=3), "D", 0),
    "business": (pd.bdate_range("1969-12-18", periods=20), "B", 0),
    "sundays": (pd.date_range("2024-02-04", periods=5, freq="7D"), "W-SUN", 0),
    "wednesdays": (pd.date_range("2024-02-07", periods=3, freq="7D"), "W-WED", 0),
    "month ends": (pd.to_datetime(["2023-11-30", "2023-12-31", "2024-01-31", "2024-02-29"]), "M", 0),
    "month end left out": (pd.to_datetime(["2023-11-30", "2024-01-31", "2024-02-29"]), None, None),
    "two dates": (pd.to_datetime(["2024-01-05", "2024-01-08"]), None, 0),
    "business with a gap": (pd.bdate_range("2024-01-01", periods=20).delete([3, 7]), None, 2),
    "days with a gap": (pd.date_range("2024-01-01", periods=20).delete([3, 7, 8]), None, 3),
    "a week left out": (pd.date_range("2024-02-04", periods=6, freq="7D").delete(2), None, 31),
}


@pytest.fixture(scope="module")
def found(spark):
    rows = [(name, d.date()) for name, (days, _, _) in SERIES.items() for d in [*days, days[0]]]
    rows += [("daily", None), ("no dates", None)]
    table = spark.createDataFrame(rows, "series string, day date")
    return {r["series"]: r for r in date_frequency(table, ["series"], "day").collect()}


@pytest.mark.parametrize("name", SERIES)
def test_code_and_missing_days(found, name):
    days, freq, missing = SERIES[name]
    row = found[name]
    assert (row["n"], row["first"], row["last"]) == (len(days), days[0].date(), days[-1].date())
    assert row["freq"] == freq
    if missing is None:
        missing = sum(d.weekday() < 5 for d in pd.date_range(days[0], days[-1])) - len(days) \
            if all(d.weekday() < 5 for d in days) else (days[-1] - days[0]).days + 1 - len(days)
    assert row["missing"] == missing


def test_series_without_dates(found):
    assert "no dates" not in found and isinstance(found["daily"]["first"], dt.date)
