"""Spark session helpers shared by the command line and the jobs."""

from __future__ import annotations

import hashlib
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Row bound under which a derived metadata table (one row per load, per member,
# per version table) is broadcast to every task; beyond it the join shuffles.
BROADCAST_ROW_LIMIT = 2_000_000

# Rows of a derived metadata table that share a partition.
ROWS_PER_PARTITION = 50_000


def tune(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs are designed around.

    Plan-time broadcasts are switched off: Parquet listings are compressed and the
    planner's size estimates for derived tables are unreliable, so a line table
    could look small. Adaptive execution still turns a join into a broadcast once
    a shuffle has measured one side as small, and splits skewed partitions.
    """
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", str(32 * 1024 * 1024))
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def build_session(master: str | None = None, app_name: str = "driftload") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return tune(builder.config("spark.ui.enabled", "false").getOrCreate())


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast `df` only when it is proven small; otherwise return it unchanged.

    `df` should be materialised (checkpointed) metadata, so counting it is cheap.
    Beyond the bound the join is left to a shuffle, with adaptive skew handling.
    """
    rows = getattr(df, "known_rows", None)
    if rows is None:
        rows = df.count()
    return F.broadcast(df) if rows <= max_rows else df


def materialise(df: DataFrame) -> DataFrame:
    """Compute a small derived table once and cut its lineage.

    Metadata tables (one row per load, member or column) feed many later plans.
    They are checkpointed into the cluster's shared checkpoint folder, so later
    plans start from a small relation instead of re-deriving (and re-planning)
    the whole chain, and losing an executor never forces a recomputation. The
    table is persisted while the checkpoint is written so it is computed once. It
    gets as many partitions as its rows need, not one per shuffle partition, since
    every later plan starts a task for each of them.
    """
    checkpoint_root(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    rows = kept.count()
    cut = kept.coalesce(1 + rows // ROWS_PER_PARTITION).checkpoint(eager=True)
    kept.unpersist()
    cut.known_rows = rows
    return cut


def release(spark: SparkSession) -> None:
    """Let Spark's driver drop what finished steps have left.

    Spark removes shuffle files, broadcasts and unused checkpoints only once the driver
    collects its garbage, and the heap grows with the plans of many small queries until then.
    """
    spark.sparkContext._jvm.System.gc()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that need durable intermediate state (warehouses built on demand, stream
    progress) put it under this folder, so every executor can reach it and it
    survives the loss of any single machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def derived_folder(spark: SparkSession, kind: str, source: str) -> str:
    """A stable folder under the checkpoint root for state derived from `source`."""
    digest = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/driftload/{kind}/{digest}"
