"""Session-level helpers: output folders for side tables and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "loom.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    It is read from ``spark.checkpoint.dir`` (or the SparkContext).  Only a
    local-mode session without one gets a private folder, as tests do; on a
    cluster an unset folder is an error, because machine-local folders are not
    visible to other executors.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(found)
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    made = tempfile.mkdtemp(prefix="loom-ckpt-")
    sc.setCheckpointDir(made)
    return made


def output_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``'s side tables.

    The base is ``loom.output.dir`` when set, else the checkpoint folder.
    Each run writes below a fresh run id, so nothing written before is touched.
    """
    base = spark.conf.get(OUTPUT_CONF, None) or f"{checkpoint_dir(spark)}/loom-output"
    return f"{base.rstrip('/')}/{job}/run-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def spread_by(df: DataFrame, *keys: str, least: int = 1) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` over at least every core of the cluster and ``least`` tasks.

    Used before CPU-heavy group functions (one model fit per series): their
    input is small in bytes, so adaptive execution would merge its shuffle
    blocks into a few tasks and fit thousands of series in one Python worker.
    A repartition to an explicit count is never merged; the count is one
    more than the shuffle partitions so that it cannot equal (and be folded
    into) an upstream exchange on the same keys.  The following
    ``groupBy(keys)`` reuses this partitioning without another shuffle.
    """
    spark = df.sparkSession
    n = max(least, spark.sparkContext.defaultParallelism,
            int(spark.conf.get("spark.sql.shuffle.partitions"))) + 1
    return df.repartition(n, *keys)
