"""Where loaded dumps live: parent and version tables plus a persistent registry.

Layout under a warehouse folder::

    data/<generation>/<parent>/src_version=<v>/load_batch=<run>/part-*.parquet
    _registry/runs       run events (started, staged, completed)
    _registry/catalogue  every parent and version table with its lineage and columns
    _registry/audit      one row per load and run; a version table's batch counts from here on
    _registry/rewrites   batches whose rows now lie in another folder
    _registry/metrics    rows, bytes and seconds per data file of measured runs

A parent is a Parquet table partitioned by ``src_version`` and ``load_batch``
holding the parent's columns; a version table is a table over one
``src_version`` folder with its own full schema. The audit rows of a batch are
written after its files and commit them: only then is its partition registered,
so readers never see part of a load, and a load is never audited without its rows.
The catalogue is only appended to, one file at a time; the latest copy counts. Each ``recreate`` run writes a new
generation folder; older generations are left in place for their owners.

The session catalog only mirrors the registry: :func:`attach` registers every
committed table and batch again in a new session.
"""

from __future__ import annotations

import datetime
import hashlib
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from driftload.functions.types import storage_type

SAFE_IDENTIFIER = r"^[a-z_][a-z0-9_]{0,62}$"

# Version of the folder layout below; folders written by another layout are not reused.
LAYOUT_VERSION = 3

# Lineage columns stored with every loaded row.
LINEAGE_COLUMNS = (("src_archive_id", "bigint"), ("src_member", "string"), ("src_record_no", "bigint"))

RUNS_SCHEMA = "run_key string, mode string, signature string, generation string, event string, at timestamp"
CATALOGUE_SCHEMA = (
    "written string, generation string, table_name string, parent_name string, src_version string, "
    "columns array<struct<name: string, type: string>>"
)
AUDIT_SCHEMA = (
    "run_key string, generation string, version_table string, archive_id bigint, member string, "
    "data_member string, table_name string, src_version string, records bigint, bad_records bigint, "
    "rows_loaded bigint, status string, error string, reason string, committed_at timestamp"
)
REWRITES_SCHEMA = "generation string, version_table string, load_batch string, folder string, at string"
METRICS_SCHEMA = (
    "run_key string, version_table string, archive_id bigint, member string, data_member string, rows bigint, "
    "bytes bigint, seconds double"
)

# Registry tables that are only appended to, each time by a file in a folder of its own.
APPENDED = ("runs", "catalogue", "published", "rewrites", "complete")


def quote(name: str) -> str:
    """A column or table name quoted for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str) -> str:
    """A string literal for Spark SQL (values come from file names, so escape them)."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def plain_name(name: str) -> str:
    """A name the catalog and file systems accept: itself, or letters and digits with a digest in front."""
    if re.fullmatch(r"[A-Za-z0-9_]+", name):
        return name
    return f"x{hashlib.sha1(name.encode()).hexdigest()[:8]}_{re.sub('[^A-Za-z0-9_]', '_', name)}"


def stored_name(column: str) -> str:
    """The name a dump's column is stored under; those of the lineage columns are taken."""
    taken = {n for n, _ in LINEAGE_COLUMNS} | {"src_version", "load_batch"}
    return f"{column}_in_dump" if column in taken else column


@dataclass(frozen=True)
class Warehouse:
    """A warehouse folder and the catalog database its tables are registered in."""

    root: str
    database: str = "driftload"

    def __post_init__(self):
        if not re.match(SAFE_IDENTIFIER, self.database):
            raise ValueError(f"unsafe database name: {self.database!r}")

    def registry(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/_registry/{name}"

    def staging(self, run_key: str) -> str:
        return f"{self.root.rstrip('/')}/_staging/{run_key}"

    def parent_location(self, generation: str, parent: str) -> str:
        return f"{self.root.rstrip('/')}/data/{generation}/{parent}"

    def version_location(self, generation: str, parent: str, src_version: str) -> str:
        return f"{self.parent_location(generation, parent)}/src_version={plain_name(src_version)}"

    def qualified(self, table: str) -> str:
        return f"{quote(self.database)}.{quote(plain_name(table))}"


def read_registry(spark: SparkSession, wh: Warehouse, name: str, schema: str) -> DataFrame:
    """A registry table, empty (with its schema) when nothing was written yet."""
    reader = spark.read.schema(schema)
    if name in APPENDED:
        reader = reader.option("recursiveFileLookup", "true")
    try:
        return reader.parquet(wh.registry(name))
    except AnalysisException:
        return spark.createDataFrame([], schema)


def add_to_registry(spark: SparkSession, wh: Warehouse, name: str, schema: str, rows: list[tuple]):
    """Append rows to a registry table. They are one file, so they are there whole or not at all.

    The file gets a folder of its own: writers that append to one folder at the same time
    delete each other's unfinished files.
    """
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{wh.registry(name)}/{new_run_key()}")


def read_catalogue(spark: SparkSession, wh: Warehouse, generation: str | None) -> DataFrame:
    """Parents and version tables of a generation, as last written."""
    copies = read_registry(spark, wh, "catalogue", CATALOGUE_SCHEMA).filter(F.col("generation") == generation)
    return copies.filter(F.col("written") == copies.agg(F.max("written")).first()[0])


def write_catalogue(spark: SparkSession, wh: Warehouse, generation: str, parents: dict, versions: dict):
    """Add a full copy of a generation's catalogue."""
    stamp = new_run_key()
    rows = [(stamp, generation, p, None, None, cols) for p, cols in parents.items()]
    rows += [(stamp, generation, name, parent, v, cols) for name, (parent, v, cols) in versions.items()]
    add_to_registry(spark, wh, "catalogue", CATALOGUE_SCHEMA, rows)


def record_run_event(spark: SparkSession, wh: Warehouse, run_key: str, mode: str, signature: str, generation: str, event: str):
    row = [(run_key, mode, signature, generation, event, datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None))]
    add_to_registry(spark, wh, "runs", RUNS_SCHEMA, row)


def run_states(spark: SparkSession, wh: Warehouse) -> list:
    """Every run with its latest event, oldest first (a handful of rows per run)."""
    runs = read_registry(spark, wh, "runs", RUNS_SCHEMA)
    latest = runs.groupBy("run_key", "mode", "signature", "generation").agg(
        F.max("at").alias("at"),
        F.max_by("event", "at").alias("event"),
        F.max(F.when(F.col("event") == "staged", True)).alias("staged"),
        F.max(F.when(F.col("event") == "completed", True)).alias("completed"),
    )
    return latest.orderBy("at").collect()


def new_run_key() -> str:
    return datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def ensure_database(spark: SparkSession, wh: Warehouse):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(wh.database)} LOCATION '{wh.root.rstrip('/')}/catalog'")


def table_exists(spark: SparkSession, wh: Warehouse, table: str) -> bool:
    return spark.catalog.tableExists(wh.qualified(table))


def drop_table(spark: SparkSession, wh: Warehouse, table: str):
    """Forget a table in the catalog; its files stay with their generation."""
    spark.sql(f"DROP TABLE IF EXISTS {wh.qualified(table)}")


def create_parent(spark: SparkSession, wh: Warehouse, generation: str, parent: str, columns: list[tuple[str, str]]):
    """Create a parent table (if missing) partitioned by src_version and load_batch.

    An existing one gains the columns it lacks. Its files hold those of the version
    tables, so earlier rows have their values at once.
    """
    cols = ", ".join(f"{quote(stored_name(n))} {storage_type(t)}" for n, t in columns)
    lineage = ", ".join(f"{n} {t}" for n, t in LINEAGE_COLUMNS)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {wh.qualified(parent)} ({cols}, {lineage}, src_version STRING, load_batch STRING) "
        f"USING parquet PARTITIONED BY (src_version, load_batch) "
        f"LOCATION {literal(wh.parent_location(generation, parent))}"
    )
    present = {x.lower() for x in spark.table(wh.qualified(parent)).columns}
    added = ", ".join(f"{quote(stored_name(n))} {storage_type(t)}" for n, t in columns if stored_name(n).lower() not in present)
    if added:
        spark.sql(f"ALTER TABLE {wh.qualified(parent)} ADD COLUMNS ({added})")


def create_version_table(
    spark: SparkSession, wh: Warehouse, generation: str, parent: str, src_version: str, table: str, columns: list[tuple[str, str]]
):
    """Create a version table (if missing) over its parent's src_version folder."""
    cols = ", ".join(f"{quote(stored_name(n))} {storage_type(t)}" for n, t in columns)
    lineage = ", ".join(f"{n} {t}" for n, t in LINEAGE_COLUMNS)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {wh.qualified(table)} ({cols}, {lineage}, load_batch STRING) "
        f"USING parquet PARTITIONED BY (load_batch) "
        f"LOCATION {literal(wh.version_location(generation, parent, src_version))}"
    )


def register_batch(
    spark: SparkSession,
    wh: Warehouse,
    generation: str,
    parent: str,
    src_version: str,
    table: str,
    load_batch: str,
    folder: str | None = None,
):
    """Make a written batch visible through its parent and its version table.

    `folder` is where its rows lie if it has been rewritten; readers switch to it at once.
    """
    location = literal(f"{wh.version_location(generation, parent, src_version)}/{folder or f'load_batch={load_batch}'}")
    batch = f"load_batch={literal(load_batch)}"
    for name, partition in ((parent, f"src_version={literal(src_version)}, {batch}"), (table, batch)):
        spark.sql(f"ALTER TABLE {wh.qualified(name)} ADD IF NOT EXISTS PARTITION ({partition}) LOCATION {location}")
        if folder:
            spark.sql(f"ALTER TABLE {wh.qualified(name)} PARTITION ({partition}) SET LOCATION {location}")


def rewritten_folders(spark: SparkSession, wh: Warehouse, generation: str) -> dict[tuple[str, str], str]:
    """Where the rows of rewritten batches lie: (version table, batch) -> folder."""
    rows = read_registry(spark, wh, "rewrites", REWRITES_SCHEMA).filter(F.col("generation") == generation)
    latest = rows.groupBy("version_table", "load_batch").agg(F.max_by("folder", "at").alias("folder"))
    return {(r.version_table, r.load_batch): r.folder for r in latest.collect()}


def committed_batches(spark: SparkSession, wh: Warehouse, generation: str) -> list:
    """Batches with loaded rows: table_name, src_version, version_table and run_key."""
    audit = read_registry(spark, wh, "audit", AUDIT_SCHEMA).filter(F.col("generation") == generation)
    return audit.filter("status = 'loaded'").select("table_name", "src_version", "version_table", "run_key").distinct().collect()


def current_generation(spark: SparkSession, wh: Warehouse) -> str | None:
    states = run_states(spark, wh)
    return states[-1].generation if states else None


def attach(spark: SparkSession, wh: Warehouse) -> bool:
    """Register the current generation's tables and committed batches in this session.

    Returns False when the warehouse holds no run yet.
    """
    generation = current_generation(spark, wh)
    if generation is None:
        return False
    ensure_database(spark, wh)
    tables = read_catalogue(spark, wh, generation).orderBy(F.col("parent_name").isNotNull()).collect()
    for t in tables:
        if t.parent_name is None:
            create_parent(spark, wh, generation, t.table_name, t.columns)
        else:
            create_version_table(spark, wh, generation, t.parent_name, t.src_version, t.table_name, t.columns)
    folders = rewritten_folders(spark, wh, generation)
    for b in committed_batches(spark, wh, generation):
        folder = folders.get((b.version_table, b.run_key))
        register_batch(spark, wh, generation, b.table_name, b.src_version, b.version_table, b.run_key, folder)
    return True
