"""Reading loaded tables: parents, version tables and per-archive snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftload.functions.types import convert_text, storage_type
from driftload.operators import archives as arc
from driftload.plans import warehouse as W
from driftload.sources.landing import Landing


def version_tables(spark: SparkSession, wh: W.Warehouse, parent: str | None = None) -> list:
    """Registered version tables of the current generation (name, parent, version, columns as stored)."""
    tables = W.read_catalogue(spark, wh, W.current_generation(spark, wh)).filter(F.col("parent_name").isNotNull())
    if parent is not None:
        tables = tables.filter(F.col("parent_name") == parent)
    return [
        (t.table_name, t.parent_name, t.src_version, [(W.stored_name(n), kind) for n, kind in t.columns])
        for t in tables.orderBy("table_name").collect()
        if W.table_exists(spark, wh, t.table_name)
    ]


def read_version_table(spark: SparkSession, wh: W.Warehouse, table: str) -> DataFrame:
    return spark.table(wh.qualified(table))


def parent_rows(spark: SparkSession, wh: W.Warehouse, parent: str, columns: dict[str, str]) -> DataFrame:
    """Rows of every version table of `parent` with the requested columns.

    A column a version table lacks is null; a column stored with another type is
    converted (text through the same rules as loading). Lineage and
    ``src_version`` come along.
    """
    parts = []
    for name, _, src_version, cols in version_tables(spark, wh, parent):
        stored = {n: storage_type(t) for n, t in cols}
        df = read_version_table(spark, wh, name)
        select = []
        for col, want in columns.items():
            have = stored.get(col)
            if have is None:
                select.append(F.lit(None).cast(want).alias(col))
            elif have == want:
                select.append(F.col(col))
            elif have == "string":
                select.append(convert_text(F.col(col), want).alias(col))
            else:
                select.append(F.col(col).try_cast(want).alias(col))
        parts.append(
            df.select(*select, "src_archive_id", "src_member", "src_record_no", F.lit(src_version).alias("src_version"))
        )
    if not parts:
        schema = ", ".join(f"`{c}` {t}" for c, t in columns.items())
        return spark.createDataFrame(
            [], f"{schema}, src_archive_id bigint, src_member string, src_record_no bigint, src_version string"
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def snapshot_order(landing: Landing) -> DataFrame:
    """Archives with their instance and dump date, ranked in dump order per instance."""
    return arc.archive_facts(landing).select("archive_id", "instance", "dump_date", "landed_at", "version")


def snapshots(audit: DataFrame, landing: Landing, table: str) -> DataFrame:
    """Archives holding a snapshot of `table`: at least one successful load of it.

    Each snapshot gets ``seq``, its 1-based position in its instance's dump order
    (dump date, landing time, archive id). A window per instance is bounded by
    the number of dumps an instance has, not by its rows.
    """
    loaded = (
        audit.filter((F.col("status") == "loaded") & (F.col("table_name") == table))
        .select("archive_id")
        .distinct()
        .join(snapshot_order(landing), "archive_id")
    )
    order = Window.partitionBy("instance").orderBy("dump_date", "landed_at", "archive_id")
    return loaded.withColumn("seq", F.row_number().over(order))


def latest_snapshot(rows: DataFrame, snaps: DataFrame) -> DataFrame:
    """Rows of each instance's latest snapshot (rows carry ``src_archive_id``)."""
    last = snaps.groupBy("instance").agg(F.max("seq").alias("seq")).join(snaps, ["instance", "seq"])
    return rows.join(
        last.select("instance", F.col("archive_id").alias("src_archive_id")), "src_archive_id"
    )


def keep_last_record(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: the record with the highest record number wins."""
    winner = F.max_by(F.struct(*[c for c in rows.columns if c not in keys]), F.struct("src_record_no", "src_member"))
    return rows.groupBy(*keys).agg(winner.alias("w")).select(*keys, "w.*")
