"""Streaming jobs: daily store units from till rows, and agent-action deduplication.

Both read their table as a Structured Streaming file source, whole files per
micro-batch, and keep exactly-once results across restarts:

* Exact repeats are dropped by ``dropDuplicates`` whose state lives in the
  query's checkpoint, so a repeat is caught however late it arrives.
* Daily units: each micro-batch's new rows are summed per (store, day) into
  a delta folder named by the batch id and the attempt.  A batch replayed after
  a failure finds its delta already committed and skips it; half-written
  attempts are never read.  The daily table is the sum of all committed deltas.  Rows logged eight or more days after their event day
  are counted as late and left out of the units.
* Agent actions go to a file sink, whose commit log makes the append
  exactly-once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.functions.columns import parse_date
from loom.session import output_dir
from loom.sources.tables import read_table_stream

TILL_FMT = "dd.MM.yyyy"


def _committed(spark: SparkSession, pattern: str) -> list[str]:
    """The completely written folders that match ``pattern``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(pattern + "/_SUCCESS")
    return [s.getPath().getParent().toString() for s in p.getFileSystem(conf).globStatus(p) or []]


def daily_deltas(rows: DataFrame, late_days: int = 8) -> DataFrame:
    """Units, lines, revenue and late rows per (store, day) for a set of distinct rows."""
    day = parse_date("date", TILL_FMT)
    x = rows.withColumn("day", day).filter(F.col("day").isNotNull())
    on_time = F.col("recorded_at") < F.to_timestamp_ntz(F.date_add("day", late_days))
    revenue = F.when(on_time & (F.col("item_price") > 0), F.col("item_price") * F.col("item_cnt_day"))
    return x.groupBy("store_id", "day").agg(
        F.sum(F.when(on_time, F.col("item_cnt_day"))).alias("units"),
        F.count(F.when(on_time, 1)).alias("lines"),
        F.coalesce(F.sum(revenue), F.lit(0.0)).alias("revenue"),
        F.count(F.when(~on_time, 1)).alias("late"))


def store_daily_units_stream(spark: SparkSession, root: str, out: str | None = None,
                             late_days: int = 8) -> DataFrame:
    """Daily units, lines and revenue per store from till rows read as a stream.

    A run with the ``out`` of an earlier one goes on where that one stopped.
    Each run adds a row with the number of late rows so far to ``late_rows``.
    """
    out = out or output_dir(spark, "store_daily_units_stream")
    src = read_table_stream(spark, root, "shop_sales")
    distinct = src.dropDuplicates()

    def commit(batch: DataFrame, batch_id: int) -> None:
        target = f"{out}/deltas/batch={batch_id}"
        if not _committed(spark, f"{target}/attempt=*"):
            daily_deltas(batch, late_days).write.parquet(f"{target}/attempt={uuid.uuid4().hex}")

    q = (distinct.writeStream.outputMode("append").foreachBatch(commit)
         .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    table = daily_table(spark, out)
    (table.agg(F.sum("late").alias("late_rows"), F.current_timestamp().alias("counted_at"))
          .write.mode("append").parquet(f"{out}/late_rows"))
    return table.filter(F.col("lines") > 0).select("store_id", "day", "units", "lines", "revenue")


def daily_table(spark: SparkSession, out: str) -> DataFrame:
    """All committed deltas summed per (store, day), with the late-row count."""
    d = spark.read.parquet(*_committed(spark, f"{out}/deltas/batch=*/attempt=*"))
    return d.groupBy("store_id", "day").agg(F.sum("units").alias("units"),
                                            F.sum("lines").alias("lines"),
                                            F.sum("revenue").alias("revenue"),
                                            F.sum("late").alias("late"))


def agent_actions_stream_dedupe(spark: SparkSession, root: str,
                                out: str | None = None) -> DataFrame:
    """Each (account, episode, step) of the logged actions once, appended exactly once."""
    out = out or output_dir(spark, "agent_actions_stream_dedupe")
    src = read_table_stream(spark, root, "agent_actions")
    steps = (src.dropDuplicates(["account_id", "episode", "step"])
                .select("account_id", "episode", "step", "symbol",
                        parse_date("date", "yyyy-MM-dd").alias("date"), "action", "logged_at"))
    q = (steps.writeStream.outputMode("append").format("parquet")
         .option("path", f"{out}/steps").option("checkpointLocation", f"{out}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(f"{out}/steps")
