"""Jobs over the till rows of a chain of stores.

The shared input is the daily unit series of each store: exact repeated till
rows count once, ``item_cnt_day`` (returns included) is summed per store and
parsed day, and days without rows count 0 from the store's first day to the
last day of the whole table.  Everything downstream is keyed by store, so a
store's series (one row per day) is the unit of parallelism; the hot flagship
store holds about a tenth of the till rows, but after the daily aggregate (with
map-side partial sums) its series is no longer than any other's.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loom.functions.columns import parse_date
from loom.operators import timeseries as ts
from loom.operators import windows as win
from loom.session import output_dir, spread_by
from loom.sources.tables import read_table

DATE_FMT = "dd.MM.yyyy"
KEYS = ["store_id"]


def clean_till_rows(raw: DataFrame) -> DataFrame:
    """Distinct till rows with the date parsed; unparseable dates are dropped."""
    return (raw.dropDuplicates()
               .withColumn("ds", parse_date("date", DATE_FMT))
               .filter(F.col("ds").isNotNull()))


def daily_units_from_rows(rows: DataFrame) -> DataFrame:
    """(store_id, ds, t, units) with zero-filled days and a 0-based position t."""
    daily = rows.groupBy("store_id", "ds").agg(F.sum("item_cnt_day").alias("units"))
    full = ts.complete_days(daily, KEYS, "ds", "units")
    return win.row_position(full, KEYS, "ds", "t").select("store_id", "ds", "t", "units")


def daily_store_units(spark: SparkSession, root: str) -> DataFrame:
    return daily_units_from_rows(clean_till_rows(read_table(spark, root, "shop_sales")))


def store_rolling_bands(spark: SparkSession, root: str, window: int = 7,
                        z: float = 1.96) -> DataFrame:
    """Trailing ``window``-day mean of daily units with a band of z trailing deviations."""
    d = daily_store_units(spark, root)
    out = win.rolling_bands(d, KEYS, "ds", "units", window, z)
    return out.select("store_id", "ds", "units", "mean", "lower", "upper")


def store_baseline_band(spark: SparkSession, root: str, sample: float = 0.2) -> DataFrame:
    """Mean plus and minus one sample deviation of the first int(n*sample) days."""
    d = daily_store_units(spark, root)
    n = d.groupBy(*KEYS).agg(F.count("*").alias("n"))
    head = (d.join(n, KEYS)
              .withColumn("days", F.greatest(F.floor(F.col("n") * sample), F.lit(1)).cast("int"))
              .filter(F.col("t") < F.col("days")))
    s = head.groupBy("store_id", "days").agg(F.avg("units").alias("mean"),
                                             F.stddev_samp("units").alias("sd"))
    return s.select("store_id", "days", "mean", (F.col("mean") - F.col("sd")).alias("lower"),
                    (F.col("mean") + F.col("sd")).alias("upper"))


def store_ewm_stats(spark: SparkSession, root: str, span: float = 7) -> DataFrame:
    """Latest exponentially weighted mean and deviation of daily units, span 7."""
    return win.ewm_stats(daily_store_units(spark, root), KEYS, "ds", "units", span)


def store_trend_fit(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares linear and quadratic trends of daily units in day position."""
    return ts.trend_fit(daily_store_units(spark, root), KEYS, "t", "units")


def store_autocorrelation(spark: SparkSession, root: str, max_lag: int = 28) -> DataFrame:
    """acf and pacf (Durbin-Levinson) of daily units for lags 1..max_lag."""
    acf = ts.autocorrelation(daily_store_units(spark, root), KEYS, "ds", "units", max_lag)
    return ts.partial_autocorrelation(acf, KEYS).select("store_id", F.col("lag").cast("int"),
                                                        "acf", "pacf")


def store_difference(spark: SparkSession, root: str) -> DataFrame:
    """First and weekly differences and the exact inverse of the first difference."""
    d = daily_store_units(spark, root)
    w = Window.partitionBy(*KEYS).orderBy("ds")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    x = (d.withColumn("d1", F.col("units") - F.lag("units", 1).over(w))
          .withColumn("d7", F.col("units") - F.lag("units", 7).over(w))
          .withColumn("_x0", F.first("units").over(run))
          .withColumn("restored", F.col("_x0") + F.sum(F.coalesce("d1", F.lit(0.0))).over(run)))
    return x.select("store_id", "ds", "units", "d1", "d7", "restored")


def store_decompose(spark: SparkSession, root: str, period: int = 7) -> DataFrame:
    """Additive weekly decomposition into trend, season and remainder."""
    d = daily_store_units(spark, root)
    out = ts.decompose_additive(d, KEYS, "ds", "t", "units", period)
    return out.select("store_id", "ds", "trend", "season", "remainder")


def store_seasonal_indices(spark: SparkSession, root: str) -> DataFrame:
    """Weekday (Monday 0) and month indices: slot mean over the store's mean."""
    d = daily_store_units(spark, root)
    overall = d.groupBy(*KEYS).agg(F.avg("units").alias("_m"))
    slots = d.select("store_id", "units",
                     F.explode(F.array(
                         F.struct(F.lit("weekday").alias("kind"), ts.weekday0("ds").alias("slot")),
                         F.struct(F.lit("month").alias("kind"), F.month("ds").alias("slot")),
                     )).alias("_k")).select("store_id", "units", "_k.kind", "_k.slot")
    g = slots.groupBy("store_id", "kind", "slot").agg(F.avg("units").alias("_sm"))
    return (g.join(overall, KEYS)
             .select("store_id", "kind", F.col("slot").cast("int"),
                     F.when(F.col("_m") != 0, F.col("_sm") / F.col("_m")).alias("index")))


def _holdout(d: DataFrame, test_days: int) -> DataFrame:
    n = d.groupBy(*KEYS).agg(F.max("t").alias("_tmax"))
    return (d.join(n, KEYS)
             .withColumn("is_test", F.col("t") > F.col("_tmax") - test_days)
             .withColumn("_last_train_t", F.col("_tmax") - test_days))


def seasonal_naive(d: DataFrame, test_days: int = 28, season: int = 7,
                   z: float = 1.96) -> DataFrame:
    """Seasonal naive forecast over the last ``test_days`` rows of each series."""
    x = _holdout(d, test_days)
    w = Window.partitionBy(*KEYS).orderBy("t")
    train = (x.filter(~F.col("is_test"))
              .withColumn("fitted", F.lag("units", season).over(w))
              .withColumn("residual", F.col("units") - F.col("fitted")))
    sd = train.groupBy(*KEYS).agg(F.stddev_samp("residual").alias("sd"))
    last_week = (train.filter(F.col("t") > F.col("_last_train_t") - season)
                      .select("store_id", F.pmod("t", F.lit(season)).alias("_ph"),
                              F.col("units").alias("forecast")))
    test = (x.filter("is_test")
             .withColumn("h", F.col("t") - F.col("_last_train_t"))
             .withColumn("_ph", F.pmod("t", F.lit(season))))
    out = test.join(last_week, ["store_id", "_ph"], "left").join(sd, KEYS, "left")
    half = z * F.col("sd") * F.sqrt(F.col("h"))
    return out.select("store_id", "ds", "units", "forecast",
                      (F.col("forecast") - half).alias("lower"),
                      (F.col("forecast") + half).alias("upper"),
                      (F.col("units") - F.col("forecast")).alias("error"))


def store_seasonal_naive_forecast(spark: SparkSession, root: str, test_days: int = 28,
                                  out: str | None = None) -> DataFrame:
    """Seasonal naive forecast of a 28-day holdout with widening bounds.

    Writes per-store MAE, MAPE over non-zero actuals, MSE and RMSE.
    """
    fc = seasonal_naive(daily_store_units(spark, root), test_days)
    out = out or output_dir(spark, "store_seasonal_naive_forecast")
    ts.forecast_errors(fc, KEYS, "units", "forecast").write.parquet(f"{out}/metrics")
    return fc


def weekly_store_units(spark: SparkSession, root: str) -> DataFrame:
    """Weekly units per store, weeks ending Sunday, empty weeks 0."""
    d = daily_store_units(spark, root)
    g = (d.withColumn("week_end", ts.week_ending_sunday("ds"))
          .groupBy("store_id", "week_end").agg(F.sum("units").alias("units")))
    return g.select("store_id", "week_end", "units", (F.col("units") / 7.0).alias("mean_daily"))


def future_calendar(last_day: DataFrame, days: int = 28, weeks: int = 8,
                    months: int = 6) -> DataFrame:
    """Daily, weekly (Sundays) and month-end dates after ``last_day`` (column ``last``)."""
    first_sunday = F.when(F.weekday("last") == 6, F.date_add("last", 7)) \
                    .otherwise(F.date_add(F.col("last"), 6 - F.weekday(F.col("last"))))
    first_me = F.when(F.last_day("last") == F.col("last"), F.last_day(F.add_months("last", 1))) \
                .otherwise(F.last_day("last"))
    d = last_day.select(F.lit("D").alias("freq"),
                        F.posexplode(F.sequence(F.date_add("last", 1),
                                                F.date_add("last", days))))
    w = last_day.select(F.lit("W").alias("freq"),
                        F.posexplode(F.sequence(first_sunday,
                                                F.date_add(first_sunday, 7 * (weeks - 1)),
                                                F.expr("INTERVAL 7 DAYS"))))
    m = last_day.select(F.lit("M").alias("freq"),
                        F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)),
                                                 lambda i: F.last_day(F.add_months(first_me, i)))))
    return d.unionByName(w).unionByName(m).select(
        "freq", (F.col("pos") + 1).cast("int").alias("step"), F.col("col").alias("ds"))


def future_dates(spark: SparkSession, root: str) -> DataFrame:
    """The 28 days, 8 Sundays and 6 month-ends after the last till day."""
    rows = read_table(spark, root, "shop_sales").select(parse_date("date", DATE_FMT).alias("ds"))
    return future_calendar(rows.agg(F.max("ds").alias("last")))


_CURVE_SCHEMA = T.StructType([T.StructField("store_id", T.LongType()),
                              T.StructField("l", T.DoubleType()),
                              T.StructField("k", T.DoubleType()),
                              T.StructField("t0", T.DoubleType()),
                              T.StructField("sse", T.DoubleType()),
                              T.StructField("forecast_28", T.DoubleType())])


def _fit_curve(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("t")
    t = pdf["t"].to_numpy(float)
    y = pdf["cum"].to_numpy(float)
    L, k, t0, sse = ts.fit_logistic(t, y)
    h = len(t) - 1 + 28
    f = L / (1.0 + np.exp(-np.clip(k * (h - t0), -700, 700)))
    return pd.DataFrame({"store_id": [int(pdf["store_id"].iloc[0])], "l": [L], "k": [k],
                         "t0": [t0], "sse": [sse], "forecast_28": [f]})


def store_logistic_curve_fit(spark: SparkSession, root: str) -> DataFrame:
    """Logistic growth curve fitted to each store's cumulative units."""
    d = daily_store_units(spark, root)
    run = Window.partitionBy(*KEYS).orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    cum = d.withColumn("cum", F.sum("units").over(run)).select("store_id", "t", "cum")
    return spread_by(cum, *KEYS).groupBy(*KEYS).applyInPandas(_fit_curve, _CURVE_SCHEMA)


def weekday_yearly_forecast(d: DataFrame, cutoff: DataFrame, horizon: int,
                            profile_weeks: int = 8, z: float = 1.96) -> DataFrame:
    """Forecast ``horizon`` days after each store's cutoff day.

    forecast = weekday profile x yearly factor.  The profile is the mean of
    each weekday over the last ``profile_weeks`` weeks up to the cutoff; the
    yearly factor is the centred 7-day mean 364 days before the target day
    (same weekday last year) over the mean of the profile window a year
    earlier, or 1 without a year of history.  Bounds: z times the deviation of
    the profile residuals in the profile window, scaled by the factor.
    ``cutoff`` has (store_id, cutoff) with the last day the model may see.
    """
    span = 7 * profile_weeks
    w7 = Window.partitionBy(*KEYS).orderBy("ds").rowsBetween(-3, 3)
    x = (d.join(cutoff, KEYS)
          .filter(F.col("ds") <= F.col("cutoff"))
          .withColumn("_sm7", F.when(F.count("units").over(w7) == 7, F.avg("units").over(w7)))
          .withColumn("_wd", F.weekday("ds")))
    recent = x.filter(F.col("ds") > F.date_sub("cutoff", span))
    profile = recent.groupBy("store_id", "_wd").agg(F.avg("units").alias("_prof"))
    resid = (recent.join(profile, ["store_id", "_wd"])
                   .groupBy(*KEYS).agg(F.stddev_samp(F.col("units") - F.col("_prof")).alias("_sd")))
    ly = (x.filter((F.col("ds") > F.date_sub("cutoff", span + 364))
                   & (F.col("ds") <= F.date_sub("cutoff", 364)))
           .groupBy(*KEYS).agg(F.avg("units").alias("_lvl"), F.count("*").alias("_nly")))
    fut = cutoff.select("store_id", "cutoff",
                        F.posexplode(F.sequence(F.date_add("cutoff", 1),
                                                F.date_add("cutoff", horizon))).alias("h0", "ds"))
    fut = fut.withColumn("_wd", F.weekday("ds")).withColumn("_ly_ds", F.date_sub("ds", 364))
    past = x.select("store_id", F.col("ds").alias("_ly_ds"), "_sm7")
    f = (fut.join(profile, ["store_id", "_wd"], "left")
            .join(resid, KEYS, "left")
            .join(ly, KEYS, "left")
            .join(past, ["store_id", "_ly_ds"], "left"))
    factor = F.when((F.col("_nly") == span) & (F.col("_lvl") > 0) & F.col("_sm7").isNotNull(),
                    F.greatest(F.col("_sm7") / F.col("_lvl"), F.lit(0.0))).otherwise(F.lit(1.0))
    f = f.withColumn("_factor", factor) \
         .withColumn("forecast", F.coalesce(F.col("_prof"), F.lit(0.0)) * F.col("_factor"))
    half = z * F.coalesce(F.col("_sd"), F.lit(0.0)) * F.col("_factor")
    return f.select("store_id", "ds", (F.col("h0") + 1).alias("h"), "forecast",
                    (F.col("forecast") - half).alias("lower"),
                    (F.col("forecast") + half).alias("upper"))


def store_forecast_job(spark: SparkSession, root: str, horizon: int = 28,
                       out: str | None = None) -> DataFrame:
    """Forecast the 28 days after the data ends per store, with 95% bounds.

    Steps: parse and validate dates, drop repeated rows, score a model fitted
    without each store's last 28 days on those days (MAE, MAPE, RMSE per
    store, written beside the seasonal naive baseline), then refit on all
    days and write the future forecast table.
    """
    out = out or output_dir(spark, "store_forecast_job")
    raw = read_table(spark, root, "shop_sales")
    rows = clean_till_rows(raw)
    d = daily_units_from_rows(rows).persist()
    last = d.groupBy(*KEYS).agg(F.max("ds").alias("_last"))
    hold_cut = last.select("store_id", F.date_sub("_last", horizon).alias("cutoff"))
    hold = weekday_yearly_forecast(d, hold_cut, horizon).join(
        d.select("store_id", "ds", "units"), ["store_id", "ds"])
    model_err = ts.forecast_errors(hold, KEYS, "units", "forecast")
    naive_err = ts.forecast_errors(seasonal_naive(d, horizon), KEYS, "units", "forecast")
    (model_err.join(naive_err.select("store_id", F.col("mae").alias("naive_mae")), KEYS, "left")
              .write.parquet(f"{out}/holdout_metrics"))
    full_cut = last.select("store_id", F.col("_last").alias("cutoff"))
    fc = weekday_yearly_forecast(d, full_cut, horizon)
    fc.select("store_id", "ds", "forecast", "lower", "upper").write.parquet(f"{out}/forecast")
    d.unpersist()
    return spark.read.parquet(f"{out}/forecast")


def shop_sales_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load till rows with the declared schema and split them into clean and quarantine.

    A row goes to quarantine, with the first failing reason, when its date does
    not parse as dd.MM.yyyy, its price is null or not above 0, or it sells 0
    units.  Exact repeats are kept once on both sides.  The clean table is
    written partitioned by month of the date; each run writes a fresh folder
    through Spark's job commit, so a run that stops leaves no partial table and
    a rerun gives the same rows, without repeats.
    """
    out = out or output_dir(spark, "shop_sales_ingest")
    raw = read_table(spark, root, "shop_sales").dropDuplicates()
    ds = parse_date("date", DATE_FMT)
    reason = (F.when(ds.isNull(), F.lit("date_unparsed"))
               .when(F.col("item_price").isNull(), F.lit("price_missing"))
               .when(F.col("item_price") <= 0, F.lit("price_not_positive"))
               .when(F.col("item_cnt_day") == 0, F.lit("count_zero")))
    tagged = raw.withColumn("reason", reason)
    (tagged.filter(F.col("reason").isNotNull()).write.parquet(f"{out}/quarantine"))
    clean = (tagged.filter(F.col("reason").isNull())
                   .select(ds.alias("date"), "store_id", "item_id", "item_price", "item_cnt_day",
                           "recorded_at")
                   .withColumn("month", F.date_format("date", "yyyy-MM")))
    clean.write.partitionBy("month").parquet(f"{out}/clean")
    return spark.read.parquet(f"{out}/clean").select(
        "date", "store_id", "item_id", "item_price", "item_cnt_day", "recorded_at")


# DuckDB statement of store_rolling_bands over a view named shop_sales.
ROLLING_BANDS_SQL = """
WITH rows AS (SELECT DISTINCT * FROM shop_sales),
daily AS (
  SELECT store_id, CAST(try_strptime(date, '%d.%m.%Y') AS DATE) AS ds, SUM(item_cnt_day) AS units
  FROM rows WHERE try_strptime(date, '%d.%m.%Y') IS NOT NULL GROUP BY 1, 2),
spans AS (SELECT store_id, MIN(ds) AS first_ds FROM daily GROUP BY 1),
last AS (SELECT MAX(ds) AS last_ds FROM daily),
grid AS (
  SELECT s.store_id, CAST(g.ds AS DATE) AS ds
  FROM spans s, last l, generate_series(s.first_ds, l.last_ds, INTERVAL 1 DAY) AS g(ds)),
full_days AS (
  SELECT g.store_id, g.ds, COALESCE(d.units, 0)::DOUBLE AS units
  FROM grid g LEFT JOIN daily d USING (store_id, ds)),
w AS (
  SELECT store_id, ds, units,
         COUNT(units) OVER win AS n, AVG(units) OVER win AS m, STDDEV_SAMP(units) OVER win AS sd
  FROM full_days WINDOW win AS (PARTITION BY store_id ORDER BY ds ROWS 6 PRECEDING))
SELECT store_id, ds, units,
       CASE WHEN n = 7 THEN m END AS mean,
       CASE WHEN n = 7 THEN m - 1.96 * sd END AS lower,
       CASE WHEN n = 7 THEN m + 1.96 * sd END AS upper
FROM w
"""


def store_item_daily_units(spark: SparkSession, root: str) -> DataFrame:
    """Units, revenue, till rows and mean price per store, item and day.

    The grain most item-level forecasts start from.  Exact repeated till rows
    count once; rows whose date does not parse are left out; returns count
    as negative units.  A hot item or store is summed map-side before the
    shuffle.
    """
    rows = clean_till_rows(read_table(spark, root, "shop_sales"))
    return rows.groupBy("store_id", "item_id", "ds").agg(
        F.sum("item_cnt_day").alias("units"),
        F.sum(F.col("item_cnt_day") * F.col("item_price")).alias("revenue"),
        F.count("*").alias("till_rows"),
        F.avg("item_price").alias("mean_price"))


# DuckDB statement of store_item_daily_units over a view named shop_sales.
STORE_ITEM_DAILY_SQL = """
WITH rows AS (SELECT DISTINCT * FROM shop_sales),
p AS (SELECT *, CAST(try_strptime(date, '%d.%m.%Y') AS DATE) AS ds FROM rows)
SELECT store_id, item_id, ds, SUM(item_cnt_day) AS units,
       SUM(item_cnt_day * item_price) AS revenue, COUNT(*) AS till_rows,
       AVG(item_price) AS mean_price
FROM p WHERE ds IS NOT NULL GROUP BY ALL
"""


# DuckDB prefix shared by the statements below: the zero-filled daily units
# of each store (full_days) over a view named shop_sales.
DAILY_UNITS_CTE = """
WITH rows AS (SELECT DISTINCT * FROM shop_sales),
daily AS (
  SELECT store_id, CAST(try_strptime(date, '%d.%m.%Y') AS DATE) AS ds, SUM(item_cnt_day) AS units
  FROM rows WHERE try_strptime(date, '%d.%m.%Y') IS NOT NULL GROUP BY 1, 2),
spans AS (SELECT store_id, MIN(ds) AS first_ds FROM daily GROUP BY 1),
last AS (SELECT MAX(ds) AS last_ds FROM daily),
grid AS (
  SELECT s.store_id, CAST(g.ds AS DATE) AS ds
  FROM spans s, last l, generate_series(s.first_ds, l.last_ds, INTERVAL 1 DAY) AS g(ds)),
full_days AS (
  SELECT g.store_id, g.ds, COALESCE(d.units, 0)::DOUBLE AS units
  FROM grid g LEFT JOIN daily d USING (store_id, ds))"""

BASELINE_BAND_SQL = DAILY_UNITS_CTE + """,
r AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY ds) - 1 AS t,
             count(*) OVER (PARTITION BY store_id) AS n FROM full_days),
h AS (SELECT store_id, CAST(greatest(floor(n * 0.2), 1) AS INTEGER) AS days, units
      FROM r WHERE t < greatest(floor(n * 0.2), 1))
SELECT store_id, days, avg(units) AS mean, avg(units) - stddev_samp(units) AS lower,
       avg(units) + stddev_samp(units) AS upper
FROM h GROUP BY store_id, days
"""

DIFFERENCE_SQL = DAILY_UNITS_CTE + """,
d AS (SELECT store_id, ds, units, units - lag(units) OVER w AS d1, units - lag(units, 7) OVER w AS d7,
             first_value(units) OVER w AS first_units
      FROM full_days WINDOW w AS (PARTITION BY store_id ORDER BY ds))
SELECT store_id, ds, units, d1, d7,
       first_units + coalesce(sum(d1) OVER (PARTITION BY store_id ORDER BY ds
                                            ROWS UNBOUNDED PRECEDING), 0) AS restored
FROM d
"""

WEEKLY_UNITS_SQL = """
WITH rows AS (SELECT DISTINCT * FROM shop_sales),
v AS (SELECT store_id, CAST(try_strptime(date, '%d.%m.%Y') AS DATE) AS ds, item_cnt_day FROM rows),
w AS (SELECT store_id, CAST(ds + to_days(CAST(7 - isodow(ds) AS INTEGER)) AS DATE) AS week_end,
             item_cnt_day FROM v WHERE ds IS NOT NULL),
agg AS (SELECT store_id, week_end, sum(item_cnt_day) AS units FROM w GROUP BY ALL),
spans AS (SELECT store_id, min(week_end) AS first_w FROM agg GROUP BY 1),
last AS (SELECT max(week_end) AS last_w FROM agg),
grid AS (SELECT s.store_id, CAST(g.w AS DATE) AS week_end
         FROM spans s, last l, generate_series(s.first_w, l.last_w, INTERVAL 7 DAY) AS g(w))
SELECT g.store_id, g.week_end, coalesce(a.units, 0)::DOUBLE AS units,
       coalesce(a.units, 0) / 7.0 AS mean_daily
FROM grid g LEFT JOIN agg a USING (store_id, week_end)
"""

SEASONAL_INDICES_SQL = DAILY_UNITS_CTE + """,
m AS (SELECT store_id, avg(units) AS mu FROM full_days GROUP BY 1),
u AS (
  SELECT store_id, 'weekday' AS kind, CAST(isodow(ds) - 1 AS INTEGER) AS slot, avg(units) AS mean
  FROM full_days GROUP BY ALL
  UNION ALL
  SELECT store_id, 'month' AS kind, CAST(month(ds) AS INTEGER) AS slot, avg(units) AS mean
  FROM full_days GROUP BY ALL)
SELECT u.store_id, u.kind, u.slot, CASE WHEN m.mu <> 0 THEN u.mean / m.mu END AS index
FROM u JOIN m USING (store_id)
"""

SEASONAL_NAIVE_SQL = DAILY_UNITS_CTE + """,
x AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY ds) AS t,
             count(*) OVER (PARTITION BY store_id) AS n FROM full_days),
y AS (SELECT *, t > n - 28 AS is_test FROM x),
tr AS (SELECT store_id, units - lag(units, 7) OVER (PARTITION BY store_id ORDER BY t) AS resid
       FROM y WHERE NOT is_test),
sd AS (SELECT store_id, stddev_samp(resid) AS sd FROM tr GROUP BY 1),
lw AS (SELECT store_id, t % 7 AS ph, units AS forecast FROM y WHERE NOT is_test AND t > n - 35),
te AS (SELECT store_id, ds, units, t % 7 AS ph, t - (n - 28) AS h FROM y WHERE is_test)
SELECT te.store_id, te.ds, te.units, lw.forecast,
       lw.forecast - 1.96 * sd.sd * sqrt(te.h) AS lower,
       lw.forecast + 1.96 * sd.sd * sqrt(te.h) AS upper, te.units - lw.forecast AS error
FROM te LEFT JOIN lw USING (store_id, ph) LEFT JOIN sd USING (store_id)
"""

EWM_STATS_SQL = DAILY_UNITS_CTE + """,
g AS (SELECT store_id, units,
             power(1 - 2.0 / 8, row_number() OVER (PARTITION BY store_id ORDER BY ds DESC) - 1) AS w
      FROM full_days),
s AS (SELECT store_id, sum(w) AS s1, sum(w * w) AS s2, sum(w * units) AS sx,
             sum(w * units * units) AS sxx FROM g GROUP BY 1)
SELECT store_id, sx / s1 AS mean,
       sqrt(greatest(sxx / s1 - (sx / s1) ^ 2, 0) * s1 ^ 2 / (s1 ^ 2 - s2)) AS sd
FROM s
"""
