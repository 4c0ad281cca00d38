"""Jobs over daily price bars and a trading agent's logged actions.

Bars are keyed by (symbol, date) and actions by (account, episode, step).
Ledgers are windows partitioned by (account, episode): an episode holds at
most a few hundred steps.  The first-in first-out ledger needs no row-by-row
recursion: holding a unit is a running sum floored at zero (a reflected
walk, S_t - min(0, min S_j)), and the n-th effective sell always consumes the
n-th buy, so realized profit is an equi-join of sells to buys.  Only the
cash-constrained portfolio replays an episode in a pandas group.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loom.functions.columns import parse_date
from loom.operators import windows as win
from loom.session import output_dir
from loom.sources.tables import read_table

EPISODE = ["account_id", "episode"]
DATE_FMT = "yyyy-MM-dd"


def _bar_checks(df: DataFrame) -> Column:
    prices = ["open", "high", "low", "close"]
    bad_price = F.lit(False)
    for p in prices:
        bad_price = bad_price | F.col(p).isNull() | (F.col(p) <= 0)
    return (F.when(F.col("ds").isNull(), "date_unparsed")
             .when(bad_price, "price_not_positive")
             .when((F.col("low") > F.col("open")) | (F.col("low") > F.col("close")), "low_above_body")
             .when((F.col("high") < F.col("open")) | (F.col("high") < F.col("close")),
                   "high_below_body"))


def checked_bars(spark: SparkSession, root: str) -> DataFrame:
    b = read_table(spark, root, "price_bars").dropDuplicates()
    b = b.withColumn("ds", parse_date("date", DATE_FMT))
    return b.withColumn("reason", _bar_checks(b))


def valid_bars(spark: SparkSession, root: str) -> DataFrame:
    """(symbol, date, open, high, low, close, volume) of distinct valid bars."""
    b = checked_bars(spark, root).filter(F.col("reason").isNull())
    return b.select("symbol", F.col("ds").alias("date"), "open", "high", "low", "close", "volume")


def price_bars_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse dates, drop repeats, quarantine inconsistent bars, write clean bars by symbol."""
    out = out or output_dir(spark, "price_bars_ingest")
    b = checked_bars(spark, root)
    b.filter(F.col("reason").isNotNull()).drop("ds").write.parquet(f"{out}/quarantine")
    (b.filter(F.col("reason").isNull())
      .select("symbol", F.col("ds").alias("date"), "open", "high", "low", "close", "volume")
      .write.partitionBy("symbol").parquet(f"{out}/bars"))
    return spark.read.parquet(f"{out}/bars").select(
        "symbol", "date", "open", "high", "low", "close", "volume")


def market_features(spark: SparkSession, root: str) -> DataFrame:
    """Price change, lagged close, five latest returns and the next return per bar."""
    b = valid_bars(spark, root)
    w = Window.partitionBy("symbol").orderBy("date")
    x = (b.withColumn("close_lag1", F.lag("close", 1).over(w))
          .withColumn("ret", F.col("close") / F.col("close_lag1") - 1)
          .withColumn("change", F.col("close") - F.col("open")))
    for i in range(1, 6):
        x = x.withColumn(f"ret_{i}", F.lag("ret", i - 1).over(w))
    x = x.withColumn("target", F.lead("ret", 1).over(w))
    cols = ["change", "close_lag1", "ret_1", "ret_2", "ret_3", "ret_4", "ret_5", "target"]
    return x.dropna(subset=cols).select("symbol", "date", *cols)


def observations(spark: SparkSession, root: str, window: int = 10) -> DataFrame:
    """Sigmoid of the last ``window`` close steps per bar, padded with the first close."""
    b = valid_bars(spark, root)
    w = Window.partitionBy("symbol").orderBy("date")
    first = F.first("close").over(w.rowsBetween(Window.unboundedPreceding, 0))
    closes = [F.coalesce(F.lag("close", window - i).over(w), first) for i in range(window)]
    arr = F.array(*closes, F.col("close"))
    obs = F.transform(F.sequence(F.lit(0), F.lit(window - 1)),
                      lambda i: 1.0 / (1.0 + F.exp(-(F.element_at(arr, i + 2) -
                                                     F.element_at(arr, i + 1)))))
    return b.select("symbol", "date", obs.alias("obs"))


def observation_windows(spark: SparkSession, root: str) -> DataFrame:
    """Trailing observation of each bar from its last ten close steps."""
    return observations(spark, root)


def discretize(obs: DataFrame, col: str, dims: int, bins: int = 20) -> DataFrame:
    """Equal-width bins per dimension over the column's range (0 for a constant dimension)."""
    s = obs.agg(*[F.min(F.col(col)[i]).alias(f"lo{i}") for i in range(dims)],
                *[F.max(F.col(col)[i]).alias(f"hi{i}") for i in range(dims)]).first()
    parts = []
    for i in range(dims):
        lo, hi = s[f"lo{i}"], s[f"hi{i}"]
        if lo is None or hi == lo:
            parts.append(F.lit(0))
        else:
            parts.append(F.least(F.lit(bins - 1),
                                 F.floor(bins * (F.col(col)[i] - lo) / (hi - lo))).cast("int"))
    return obs.withColumn("bins", F.array(*parts))


def discretized_states(spark: SparkSession, root: str) -> DataFrame:
    """20 equal-width bins per dimension of the observation windows."""
    return discretize(observations(spark, root), "obs", 10).select("symbol", "date", "bins")


def priced_steps(spark: SparkSession, root: str) -> DataFrame:
    """Distinct logged steps with the close of their bar; steps without a bar are dropped."""
    a = read_table(spark, root, "agent_actions").dropDuplicates()
    a = a.withColumn("ds", parse_date("date", DATE_FMT))
    bars = (read_table(spark, root, "price_bars").dropDuplicates()
            .select("symbol", parse_date("date", DATE_FMT).alias("ds"), "close"))
    return a.join(bars, ["symbol", "ds"]).select(*EPISODE, "step", "symbol", "ds", "action",
                                                 F.col("close").alias("price"))


def fifo_ledger(steps: DataFrame) -> DataFrame:
    """First-in first-out one-unit ledger per episode (see the module notes)."""
    w = Window.partitionBy(*EPISODE).orderBy("step")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    x = (steps.withColumn("_s", F.sum("action").over(run))
              .withColumn("stock", (F.col("_s") - F.least(F.lit(0), F.min("_s").over(run)))
                          .cast("int"))
              .withColumn("_prev", F.coalesce(F.lag("stock").over(w), F.lit(0)))
              .withColumn("_sell", (F.col("action") == -1) & (F.col("_prev") > 0))
              .withColumn("_sell_no", F.sum(F.col("_sell").cast("int")).over(run))
              .withColumn("_buy_no", F.sum((F.col("action") == 1).cast("int")).over(run)))
    buys = x.filter(F.col("action") == 1).select(*EPISODE, F.col("_buy_no").alias("_sell_no"),
                                                 F.col("price").alias("_cost"))
    y = x.join(buys, [*EPISODE, "_sell_no"], "left")
    realized = F.when(F.col("_sell"), F.col("price") - F.col("_cost"))
    y = y.withColumn("realized", realized) \
         .withColumn("reward", F.when(F.col("_sell"), F.greatest(F.col("realized"), F.lit(0.0)))
                     .otherwise(F.lit(0.0)))
    y = y.withColumn("cum_reward", F.sum("reward").over(run))
    return y.select(*EPISODE, "step", "price", "stock", "realized", "reward", "cum_reward")


def trading_ledger_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replay logged actions with a FIFO ledger; write the ledger and per-episode totals."""
    out = out or output_dir(spark, "trading_ledger_job")
    fifo_ledger(priced_steps(spark, root)).write.parquet(f"{out}/ledger")
    ledger = spark.read.parquet(f"{out}/ledger")
    (ledger.groupBy(*EPISODE).agg(F.count("*").alias("steps"), F.sum("reward").alias("total_reward"),
                                  F.count("realized").alias("sells"))
           .write.parquet(f"{out}/episodes"))
    return ledger


def cash_ledger_of(steps: DataFrame, start: float = 100.0, last_step: int = 250) -> DataFrame:
    w = Window.partitionBy(*EPISODE).orderBy("step")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    x = (steps.withColumn("cash", (F.lit(start) - F.sum("action").over(run)).cast("double"))
              .withColumn("reward", F.signum("cash").cast("int"))
              .withColumn("done", (F.col("cash") < 0) | (F.col("step") == last_step))
              .withColumn("_before", F.coalesce(
                  F.sum(F.col("done").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, -1)),
                  F.lit(0))))
    return x.filter(F.col("_before") == 0).select(*EPISODE, "step", "cash", "reward", "done")


def cash_ledger(spark: SparkSession, root: str) -> DataFrame:
    """One-unit trades against a cash balance of 100 until cash is negative or step 250."""
    return cash_ledger_of(priced_steps(spark, root))


def average_cost_ledger(spark: SparkSession, root: str, fee: float = 0.001) -> DataFrame:
    """Buys average into the position and pay a fee; a sell closes it for a relative return."""
    s = priced_steps(spark, root)
    w = Window.partitionBy(*EPISODE).orderBy("step")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    x = s.withColumn("_seg", F.coalesce(
        F.sum((F.col("action") == -1).cast("int")).over(w.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)))
    seg = Window.partitionBy(*EPISODE, "_seg").orderBy("step").rowsBetween(
        Window.unboundedPreceding, 0)
    is_buy = F.col("action") == 1
    x = (x.withColumn("_n", F.sum(is_buy.cast("int")).over(seg))
          .withColumn("_c", F.sum(F.when(is_buy, F.col("price")).otherwise(0.0)).over(seg))
          .withColumn("_cost", F.try_divide(F.col("_c"), F.col("_n"))))
    sell = (F.col("action") == -1) & (F.col("_n") > 0)
    units = F.when(F.col("action") == -1, F.lit(0)).otherwise(F.col("_n")).cast("int")
    reward = (F.when(is_buy, F.lit(-fee))
               .when(sell, F.try_divide(F.col("price") - F.col("_cost"), F.col("_cost")))
               .otherwise(F.lit(0.0)))
    cost = F.when(units > 0, F.col("_cost"))
    return x.select(*EPISODE, "step", units.alias("units"), cost.alias("cost"),
                    reward.alias("reward"))


START_CASH = 10000.0
_PORTFOLIO = T.StructType([T.StructField("account_id", T.LongType()),
                           T.StructField("episode", T.IntegerType()),
                           T.StructField("step", T.IntegerType()),
                           T.StructField("cash", T.DoubleType()),
                           T.StructField("shares", T.IntegerType()),
                           T.StructField("sold", T.IntegerType()),
                           T.StructField("net_worth", T.DoubleType()),
                           T.StructField("peak", T.DoubleType()),
                           T.StructField("profit", T.DoubleType())])


def replay_portfolio(pdf: pd.DataFrame) -> pd.DataFrame:
    """Replay one episode: buy one share if cash covers it, sell one if any is held."""
    start = START_CASH
    pdf = pdf.sort_values("step")
    cash, shares, sold, peak = start, 0, 0, -math.inf
    out = []
    for step, action, price in zip(pdf["step"], pdf["action"], pdf["price"]):
        if action == 1 and cash >= price:
            cash -= price
            shares += 1
        elif action == -1 and shares > 0:
            cash += price
            shares -= 1
            sold += 1
        worth = cash + shares * price
        peak = max(peak, worth)
        out.append((step, cash, shares, sold, worth, peak, worth - start))
    res = pd.DataFrame(out, columns=["step", "cash", "shares", "sold", "net_worth", "peak",
                                     "profit"])
    res.insert(0, "episode", int(pdf["episode"].iloc[0]) if len(pdf) else 0)
    res.insert(0, "account_id", int(pdf["account_id"].iloc[0]) if len(pdf) else 0)
    return res.astype({"step": np.int32, "shares": np.int32, "sold": np.int32,
                       "episode": np.int32})


def portfolio_value(spark: SparkSession, root: str) -> DataFrame:
    """Cash, shares, sales, net worth, its peak and profit per step (start cash 10000)."""
    s = priced_steps(spark, root).select(*EPISODE, "step", "action", "price")
    return s.groupBy(*EPISODE).applyInPandas(replay_portfolio, _PORTFOLIO)


def strategy_returns(spark: SparkSession, root: str, cost: float = 0.0005) -> DataFrame:
    """Compounded returns of the logged position against buy and hold, less trading costs."""
    s = priced_steps(spark, root)
    w = Window.partitionBy(*EPISODE).orderBy("step")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    r = F.coalesce(F.lead("price").over(w) / F.col("price") - 1, F.lit(0.0))
    x = s.withColumn("r", r).withColumn(
        "strat", F.col("action") * F.col("r") -
        cost * F.abs(F.col("action") - F.coalesce(F.lag("action").over(w), F.lit(0))))
    return x.select(*EPISODE, "step", "strat",
                    (F.product(1 + F.col("strat")).over(run) - 1).alias("cum_strategy"),
                    (F.product(1 + F.col("r")).over(run) - 1).alias("cum_hold"))


def episode_stats(spark: SparkSession, root: str, last_step: int = 250) -> DataFrame:
    """Per-episode reward totals and running statistics over the account's episodes."""
    c = cash_ledger(spark, root)
    e = c.groupBy(*EPISODE).agg(
        F.sum("reward").cast("long").alias("total"),
        F.max(((F.col("step") == last_step) & (F.col("cash") >= 0)).cast("int")).alias("_done"),
        F.min("cash").alias("_min_cash"))
    e = e.withColumn("completed", (F.col("_done") == 1) & (F.col("_min_cash") >= 0))
    w = Window.partitionBy("account_id").orderBy("episode").rowsBetween(
        Window.unboundedPreceding, 0)
    return e.select(*EPISODE, "total", "completed",
                    F.avg("total").over(w).alias("mean_total"),
                    F.min("total").over(w).alias("min_total"),
                    F.max("total").over(w).alias("max_total"),
                    F.sum(F.col("completed").cast("long")).over(w).alias("completions"))


def bar_support_resistance(spark: SparkSession, root: str, window: int = 30) -> DataFrame:
    """Support and resistance of each symbol from extrema of its 30-day rolling close.

    One bar per symbol and day (a repeated day keeps its highest-volume bar);
    windows run per symbol in date order.
    """
    b = valid_bars(spark, root)
    one = b.groupBy("symbol", "date").agg(F.max(F.struct("volume", "close")).alias("_b"))
    one = one.select("symbol", "date", F.col("_b.close").alias("close"))
    lv = win.support_resistance(one, ["symbol"], "date", "close", window)
    return lv.select("symbol", "date", "close", "rolling_mean", "is_max", "is_min",
                     "resistance", "support")


# DuckDB prefix: the valid bars of price_bars_ingest (v) over a view named price_bars.
VALID_BARS_CTE = """
WITH b AS (SELECT DISTINCT * FROM price_bars),
p AS (SELECT *, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS ds FROM b),
v AS (SELECT symbol, ds AS date, open, high, low, close, volume FROM p
      WHERE ds IS NOT NULL AND open > 0 AND high > 0 AND low > 0 AND close > 0
        AND low <= open AND low <= close AND high >= open AND high >= close)"""

PRICE_BARS_INGEST_SQL = VALID_BARS_CTE + """
SELECT * FROM v
"""

MARKET_FEATURES_SQL = VALID_BARS_CTE + """,
r AS (SELECT *, close / lag(close) OVER w - 1 AS ret, lag(close) OVER w AS close_lag1
      FROM v WINDOW w AS (PARTITION BY symbol ORDER BY date)),
f AS (SELECT symbol, date, close - open AS change, close_lag1, ret AS ret_1,
             lag(ret, 1) OVER w AS ret_2, lag(ret, 2) OVER w AS ret_3,
             lag(ret, 3) OVER w AS ret_4, lag(ret, 4) OVER w AS ret_5, lead(ret) OVER w AS target
      FROM r WINDOW w AS (PARTITION BY symbol ORDER BY date))
SELECT * FROM f
WHERE change IS NOT NULL AND close_lag1 IS NOT NULL AND ret_1 IS NOT NULL AND ret_2 IS NOT NULL
  AND ret_3 IS NOT NULL AND ret_4 IS NOT NULL AND ret_5 IS NOT NULL AND target IS NOT NULL
"""

# DuckDB prefix: the cash ledger (cl) over views named agent_actions and price_bars.
CASH_LEDGER_CTE = """
WITH a AS (SELECT DISTINCT * FROM agent_actions),
a2 AS (SELECT *, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS ds FROM a),
b AS (SELECT DISTINCT symbol, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS ds, close
      FROM price_bars),
s AS (SELECT a2.account_id, a2.episode, a2.step, a2.action FROM a2 JOIN b USING (symbol, ds)),
c AS (SELECT *, 100.0 - sum(action) OVER (PARTITION BY account_id, episode ORDER BY step
                                         ROWS UNBOUNDED PRECEDING) AS cash FROM s),
d AS (SELECT *, cash < 0 OR step = 250 AS done FROM c),
e AS (SELECT *, coalesce(sum(CAST(done AS INTEGER)) OVER (
          PARTITION BY account_id, episode ORDER BY step
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM d),
cl AS (SELECT account_id, episode, step, cash, CAST(sign(cash) AS INTEGER) AS reward, done
       FROM e WHERE before = 0)"""

CASH_LEDGER_SQL = CASH_LEDGER_CTE + """
SELECT * FROM cl
"""

EPISODE_STATS_SQL = CASH_LEDGER_CTE + """,
ep AS (SELECT account_id, episode, CAST(sum(reward) AS BIGINT) AS total,
              bool_or(step = 250 AND cash >= 0) AND min(cash) >= 0 AS completed
       FROM cl GROUP BY ALL)
SELECT account_id, episode, total, completed,
       avg(total) OVER w AS mean_total, min(total) OVER w AS min_total,
       max(total) OVER w AS max_total, sum(CAST(completed AS BIGINT)) OVER w AS completions
FROM ep WINDOW w AS (PARTITION BY account_id ORDER BY episode ROWS UNBOUNDED PRECEDING)
"""

STRATEGY_RETURNS_SQL = """
WITH a AS (SELECT DISTINCT * FROM agent_actions),
a2 AS (SELECT *, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS ds FROM a),
b AS (SELECT DISTINCT symbol, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS ds, close
      FROM price_bars),
s AS (SELECT a2.account_id, a2.episode, a2.step, a2.action AS pos, b.close
      FROM a2 JOIN b USING (symbol, ds)),
r AS (SELECT *, coalesce(lead(close) OVER w / close - 1, 0) AS r,
             coalesce(lag(pos) OVER w, 0) AS prev
      FROM s WINDOW w AS (PARTITION BY account_id, episode ORDER BY step)),
x AS (SELECT *, pos * r - 0.0005 * abs(pos - prev) AS strat FROM r)
SELECT account_id, episode, step, strat,
       product(1 + strat) OVER run - 1 AS cum_strategy, product(1 + r) OVER run - 1 AS cum_hold
FROM x WINDOW run AS (PARTITION BY account_id, episode ORDER BY step ROWS UNBOUNDED PRECEDING)
"""
