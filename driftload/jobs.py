"""Ready-to-run jobs: each takes a Spark session and a landing folder.

Every function here reads the landing tables of ``landing_dir`` (see
``driftload.sources.landing``) and returns a DataFrame. Jobs that read loaded
tables first make sure the folder has been ingested into a warehouse kept under
the session's checkpoint folder (``spark.checkpoint.dir``), reusing a complete
earlier run over the same input.
"""

from __future__ import annotations

import hashlib
import os
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftload.operators import archives as arc
from driftload.operators import catalog as cat
from driftload.operators import parse
from driftload.operators import schemas as sch
from driftload.operators.loads import CHECKED_SCHEMA, LoadPlan
from driftload.plans import analytics as A
from driftload.plans import history as H
from driftload.plans import ingest as I
from driftload.plans import maintenance as M
from driftload.plans import warehouse as W
from driftload.plans.published import publish
from driftload.session import derived_folder, tune
from driftload.sources.landing import LANDING_TABLES, Landing, read_landing

SAFE_NAME = r"^[a-z_][a-z0-9_]{0,62}$"


def _landing(spark: SparkSession, landing_dir: str) -> Landing:
    tune(spark)
    return read_landing(spark, landing_dir)


def warehouse_for(spark: SparkSession, landing_dir: str, kind: str) -> W.Warehouse:
    """A warehouse that these jobs ingest a landing folder into."""
    kind = f"{kind}-layout{W.LAYOUT_VERSION}"
    digest = hashlib.sha1(f"{kind}:{os.path.abspath(landing_dir)}".encode()).hexdigest()[:12]
    return W.Warehouse(derived_folder(spark, kind, landing_dir), f"dl_{digest}")


# Ingestions that later jobs can use: the digest of their input files and their warehouse.
COMPLETE_SCHEMA = "files string, kind string, at string"

# Complete warehouses whose tables are registered in a session of this process.
_READY: dict = {}
_INGESTING = threading.Lock()


def _files(spark: SparkSession, folder: str) -> str:
    """A digest of names, lengths and times of the landing tables' files: other files mean other input."""
    files = []
    for table in LANDING_TABLES:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{table}.parquet")
        found = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True)
        while found.hasNext():
            status = found.next()
            files.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return hashlib.sha1(repr(sorted(files)).encode()).hexdigest()


def ingested(spark: SparkSession, landing_dir: str, always: bool = False) -> tuple[Landing, W.Warehouse]:
    """Ingest a landing folder (mode recreate) unless a complete run of the same contents exists.

    With `always`, earlier runs don't count. Every ingestion fills a warehouse of its own, which
    others use only once it is complete, so jobs can run at the same time, also in several sessions.
    """
    landing = _landing(spark, landing_dir)
    files = _files(spark, landing_dir)
    shared = W.Warehouse(derived_folder(spark, f"complete-layout{W.LAYOUT_VERSION}", landing_dir))
    key = (id(spark), shared.root, files)
    with _INGESTING:
        wh = None if always else _READY.get(key)
        if wh is not None and spark.catalog.databaseExists(wh.database):
            return landing, wh
        kind = None
        if not always:
            complete = W.read_registry(spark, shared, "complete", COMPLETE_SCHEMA).filter(F.col("files") == files)
            kind = complete.agg(F.max_by("kind", "at")).first()[0]
        if kind:
            wh = warehouse_for(spark, landing_dir, kind)
            W.attach(spark, wh)
        else:
            stamp = W.new_run_key()
            wh = warehouse_for(spark, landing_dir, f"warehouse-{stamp}")
            I.ingest_dumps(spark, landing, wh)
            W.add_to_registry(spark, shared, "complete", COMPLETE_SCHEMA, [(files, f"warehouse-{stamp}", stamp)])
        _READY[key] = wh
    return landing, wh


# ---- archives ---------------------------------------------------------------

def archive_scan(spark, landing_dir):
    """Dump archives available for ingestion with size, version and dialect."""
    return arc.archive_scan(_landing(spark, landing_dir))


def archive_members(spark, landing_dir):
    """Every archive member with folder, base name and extension."""
    return arc.expanded_members(_landing(spark, landing_dir))


def version_tag(spark, landing_dir):
    """File name, application and version token of every archive."""
    return arc.version_tag(_landing(spark, landing_dir))


def dialect_select(spark, landing_dir):
    """Source SQL dialect of every archive."""
    return arc.dialect_select(_landing(spark, landing_dir))


def archive_name_rejects(spark, landing_dir):
    """Archives whose file name yields no version."""
    return arc.archive_name_rejects(_landing(spark, landing_dir))


def duplicate_archives(spark, landing_dir):
    """Archive paths listed more than once."""
    return arc.duplicate_archives(_landing(spark, landing_dir))


def late_archives(spark, landing_dir):
    """Archives that landed after a newer dump of their instance."""
    return arc.late_archives(_landing(spark, landing_dir))


def archive_inventory_summary(spark, landing_dir):
    """Archives, members, data members and listed bytes per application and version."""
    return arc.archive_inventory_summary(_landing(spark, landing_dir))


def instance_version_timeline(spark, landing_dir):
    """Each instance's dumps in order with version upgrades."""
    return arc.instance_version_timeline(_landing(spark, landing_dir))


def stale_instances(spark, landing_dir):
    """Instances without an accepted dump for more than 30 days."""
    return arc.stale_instances(_landing(spark, landing_dir))


def sidecar_filter(spark, landing_dir):
    """Sidecar members and the tables they declare."""
    return arc.sidecar_filter(_landing(spark, landing_dir))


def member_pairing_check(spark, landing_dir):
    """Sidecars without data files and data files without sidecars."""
    return arc.member_pairing_check(_landing(spark, landing_dir))


# ---- schemas ----------------------------------------------------------------

def sidecar_scan(spark, landing_dir):
    """Declared columns of every sidecar."""
    return sch.sidecar_scan(_landing(spark, landing_dir))


def type_map_scan(spark, landing_dir):
    """Per-dialect type maps."""
    return sch.type_map_scan(_landing(spark, landing_dir))


def column_last_wins(spark, landing_dir):
    """Sidecar columns with repeated names collapsed."""
    return sch.column_last_wins(_landing(spark, landing_dir))


def type_map_join(spark, landing_dir):
    """Sidecar column types translated through their dialect's map."""
    return sch.type_map_join(_landing(spark, landing_dir)).drop("pos")


def binary_column_filter(spark, landing_dir):
    """Sidecar columns dropped because they map to binary."""
    return sch.binary_column_filter(_landing(spark, landing_dir))


def active_table_filter(spark, landing_dir):
    """Sidecars of accepted archives whose table has a parent."""
    return sch.active_table_filter(_landing(spark, landing_dir))


def unregistered_tables(spark, landing_dir):
    """Sidecars skipped because their table has no parent."""
    return sch.unregistered_tables(_landing(spark, landing_dir))


def root_tables(spark, landing_dir):
    """Catalog tables that can act as parents."""
    return cat.root_tables(_landing(spark, landing_dir))


def ingest_manifest(spark, landing_dir):
    """The list of loads."""
    return sch.ingest_manifest(_landing(spark, landing_dir))


def parent_columns(spark, landing_dir):
    """Every load with its parent's columns."""
    return sch.parent_columns(_landing(spark, landing_dir))


def version_only_columns(spark, landing_dir):
    """Schema drift: each load's columns that its parent lacks."""
    return sch.version_only_columns(_landing(spark, landing_dir))


def resolved_version_schema(spark, landing_dir):
    """Each load's own resolved column list."""
    return sch.resolved_version_schema(_landing(spark, landing_dir))


def version_table_create(spark, landing_dir):
    """The fixed schema of every version table."""
    return sch.version_table_create(_landing(spark, landing_dir))


def schema_drift_matrix(spark, landing_dir):
    """Which versions declare each table column, in how many archives."""
    return sch.schema_drift_matrix(_landing(spark, landing_dir))


def type_conflicts(spark, landing_dir):
    """Version-only columns whose type differs between loads."""
    return sch.type_conflicts(_landing(spark, landing_dir))


def identifier_validation(spark, landing_dir):
    """Table and column names from dumps that are not safe identifiers."""
    landing = _landing(spark, landing_dir)
    tables = arc.sidecar_filter(landing).select(
        "archive_id", "member", F.lit("table").alias("kind"), F.col("table_name").alias("name")
    )
    columns = sch.sidecar_scan(landing).select(
        "archive_id", "member", F.lit("sidecar_column").alias("kind"), F.col("column_name").alias("name")
    )
    headers = parse.header_scan(landing).select(
        "archive_id", "member", F.lit("header_column").alias("kind"), F.explode("columns").alias("name")
    )
    names = tables.unionByName(columns).unionByName(headers)
    return names.filter(~F.coalesce(F.col("name").rlike(SAFE_NAME), F.lit(False))).distinct()


# ---- data members -----------------------------------------------------------

def header_scan(spark, landing_dir):
    """Normalised header names of every data member."""
    return parse.header_scan(_landing(spark, landing_dir))


def dump_scan(spark, landing_dir):
    """Lines and bytes of every data member."""
    return parse.dump_scan(_landing(spark, landing_dir))


def text_decode(spark, landing_dir):
    """Every raw line decoded with normalised line ends."""
    return parse.text_decode(_landing(spark, landing_dir))


def encoding_anomalies(spark, landing_dir):
    """Line-ending, BOM, non-ASCII and blank-line counts per data member."""
    return parse.encoding_anomalies(_landing(spark, landing_dir))


def delimited_parse(spark, landing_dir):
    """Records and fields of every data member that parses."""
    return parse.delimited_parse(_landing(spark, landing_dir))


def null_token(spark, landing_dir):
    """Null, empty and literal-NULL field counts per data member."""
    return parse.null_token(_landing(spark, landing_dir))


# ---- loads --------------------------------------------------------------

def header_bind(spark, landing_dir):
    """Header names bound to version-table columns for every load."""
    return LoadPlan(_landing(spark, landing_dir)).header_bind


def header_mismatch_report(spark, landing_dir):
    """Per load: unknown, repeated and missing header names."""
    m = LoadPlan(_landing(spark, landing_dir)).header_mismatch
    return m.filter((F.size("unknown") > 0) | (F.size("repeated") > 0) | (F.size("missing") > 0))


def _staged(spark: SparkSession, wh: W.Warehouse) -> DataFrame:
    """Staged records of the current generation's latest recreate or create run."""
    states = [s for s in W.run_states(spark, wh) if s.mode in ("recreate", "create") and s.staged]
    return spark.read.schema(CHECKED_SCHEMA).parquet(wh.staging(states[-1].run_key))


def typed_cast(spark, landing_dir):
    """Field values that do not convert to their column's type."""
    landing, wh = ingested(spark, landing_dir)
    return LoadPlan(landing).typed_cast(_staged(spark, wh))


def bulk_load(spark, landing_dir):
    """Every load's outcome after appending to its version table."""
    _, wh = ingested(spark, landing_dir)
    return I.current_audit(spark, wh).select(
        "archive_id",
        "member",
        "version_table",
        (F.col("status") == "loaded").alias("succeeded"),
        F.col("rows_loaded").alias("rows_appended"),
    )


def load_audit(spark, landing_dir):
    """The written load audit of the ingestion run."""
    _, wh = ingested(spark, landing_dir)
    return I.current_audit(spark, wh).select(
        "archive_id",
        "member",
        "data_member",
        "table_name",
        "src_version",
        "records",
        "bad_records",
        "rows_loaded",
        "status",
        "error",
    )


def load_failure_reasons(spark, landing_dir):
    """Every failed load with the first rule it breaks."""
    _, wh = ingested(spark, landing_dir)
    return (
        I.current_audit(spark, wh)
        .filter(F.col("status") == "failed")
        .select("archive_id", "member", "version_table", "reason", "bad_records")
    )


def bad_rows_quarantine(spark, landing_dir):
    """Records that keep their load from succeeding, written to a quarantine table."""
    landing, wh = ingested(spark, landing_dir)
    rows = LoadPlan(landing).quarantine(_staged(spark, wh)).dropDuplicates(["archive_id", "member", "record_no"])
    return publish(spark, wh, "quarantine", rows)


def duplicate_row_report(spark, landing_dir):
    """Successfully loaded data files with exactly repeated records."""
    _, wh = ingested(spark, landing_dir)
    ok = I.current_audit(spark, wh).filter(F.col("status") == "loaded").select("archive_id", "member")
    staged = _staged(spark, wh).join(ok, ["archive_id", "member"], "left_semi")
    per_file = staged.select("archive_id", F.col("data_member").alias("member"), "record_no", "fields").dropDuplicates(
        ["archive_id", "member", "record_no"]
    )
    return (
        per_file.groupBy("archive_id", "member")
        .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("fields").alias("distinct_records"))
        .filter(F.col("records") > F.col("distinct_records"))
    )


# ---- the job ------------------------------------------------------------

def ingest_dumps(spark, landing_dir):
    """Run the whole ingestion anew; one row per version table."""
    _, wh = ingested(spark, landing_dir, always=True)
    return I.ingest_summary(spark, wh)


def parent_refresh(spark, landing_dir):
    """Recreate the parent tables (empty) in a warehouse of their own."""
    wh = warehouse_for(spark, landing_dir, "refresh")
    return I.parent_refresh(spark, _landing(spark, landing_dir), wh, "recreate")


def ingest_rerun(spark, landing_dir):
    """Ingest twice in recreate mode and twice in create mode; compare row counts."""
    landing = _landing(spark, landing_dir)
    counts = {}
    for mode in ("recreate", "create"):
        wh = warehouse_for(spark, landing_dir, f"rerun-{mode}-{W.new_run_key()}")
        for _ in range(2):
            I.ingest_dumps(spark, landing, wh, mode)
        counts[mode] = _table_counts(spark, wh)
    targets = [r.version_table for r in sch.ingest_manifest(landing).select("version_table").distinct().collect()]
    rows = [(t, counts["recreate"].get(t, 0), counts["create"].get(t, 0)) for t in targets]
    return spark.createDataFrame(rows, "version_table string, rows_recreate bigint, rows_create bigint")


def _table_counts(spark: SparkSession, wh: W.Warehouse) -> dict:
    from driftload.plans.tables import version_tables

    return {name: spark.table(wh.qualified(name)).count() for name, _, _, _ in version_tables(spark, wh)}


def ingest_resume_after_stop(spark, landing_dir):
    """Ingest in steps of a few version tables, as if stopped and restarted after each."""
    landing = _landing(spark, landing_dir)
    wh = warehouse_for(spark, landing_dir, f"resume-{W.new_run_key()}")
    options = I.IngestOptions(max_batches=3)
    summary = None
    while summary is None:
        summary = I.ingest_dumps(spark, landing, wh, "recreate", options)
    return summary


def retry_failed_loads(spark, landing_dir):
    """Ingest, then rerun only the failed loads; returns the final per-table state."""
    landing = _landing(spark, landing_dir)
    wh = warehouse_for(spark, landing_dir, f"retry-{W.new_run_key()}")
    I.ingest_dumps(spark, landing, wh)
    return I.retry_failed_loads(spark, landing, wh)


def _fresh(spark, landing_dir, kind: str, options=I.IngestOptions()):
    """A new ingestion in a warehouse of its own, for jobs that change what is stored."""
    landing = _landing(spark, landing_dir)
    wh = warehouse_for(spark, landing_dir, f"{kind}-{W.new_run_key()}")
    I.ingest_dumps(spark, landing, wh, options=options)
    return landing, wh


def load_throughput_by_table(spark, landing_dir):
    """Ingest anew and measure it: rows, decoded bytes and seconds per version table."""
    _, wh = _fresh(spark, landing_dir, "throughput", I.IngestOptions(measure=True))
    return M.load_throughput(spark, wh)


def promote_common_columns(spark, landing_dir):
    """Ingest, then widen each parent by the columns that all its version tables share."""
    _, wh = _fresh(spark, landing_dir, "promote")
    return M.promote_common_columns(spark, wh)


def snapshot_retention(spark, landing_dir):
    """Ingest, then remove all but each instance's newest snapshot from the version tables."""
    landing, wh = _fresh(spark, landing_dir, "retention")
    return M.snapshot_retention(spark, wh, landing)


def schema_registry(spark, landing_dir):
    """The persisted catalogue of parent and version tables."""
    _, wh = ingested(spark, landing_dir)
    return A.schema_registry(spark, wh)


def row_count_reconciliation(spark, landing_dir):
    """Rows per version table, through its parent and in the audit."""
    _, wh = ingested(spark, landing_dir)
    from driftload.plans.tables import version_tables

    audit = I.current_audit(spark, wh).filter(F.col("status") == "loaded")
    audited = {r.version_table: r.n for r in audit.groupBy("version_table").agg(F.sum("rows_loaded").alias("n")).collect()}
    rows = []
    for name, parent, src_version, _ in version_tables(spark, wh):
        in_table = spark.table(wh.qualified(name)).count()
        via_parent = spark.table(wh.qualified(parent)).filter(F.col("src_version") == src_version).count()
        rows.append((name, in_table, via_parent, int(audited.get(name) or 0)))
    return spark.createDataFrame(
        rows, "version_table string, rows_in_table bigint, rows_via_parent bigint, rows_audited bigint"
    )


def null_profile(spark, landing_dir):
    """Null counts for every column of every version table."""
    _, wh = ingested(spark, landing_dir)
    return A.null_profile(spark, wh)


def approx_column_profile(spark, landing_dir):
    """Approximate distinct counts for every column of every version table."""
    _, wh = ingested(spark, landing_dir)
    return A.approx_column_profile(spark, wh)


# ---- reading the parents ------------------------------------------------

def parent_scan(spark, landing_dir):
    """Every loaded users row through the parent."""
    _, wh = ingested(spark, landing_dir)
    return A.parent_scan(spark, wh, "users").select("user_id", "instancecode", "email", "src_version")


def version_table_scan(spark, landing_dir):
    """The v2_users version table at full width."""
    _, wh = ingested(spark, landing_dir)
    return A.version_table_scan(spark, wh, "v2_users")


def users_by_instance_version(spark, landing_dir):
    """Users and users with an email per version and region."""
    _, wh = ingested(spark, landing_dir)
    return A.users_by_instance_version(spark, wh)


def cross_version_rollup(spark, landing_dir):
    """Assignments, completions and reachable users per region and course category."""
    _, wh = ingested(spark, landing_dir)
    return A.cross_version_rollup(spark, wh)


def latest_snapshot_users(spark, landing_dir):
    """Each instance's users from its latest successfully loaded dump."""
    landing, wh = ingested(spark, landing_dir)
    return A.latest_snapshot_users(spark, wh, landing)


def completion_by_course(spark, landing_dir):
    """Completion per course in each instance's latest assignment dump."""
    landing, wh = ingested(spark, landing_dir)
    return A.completion_by_course(spark, wh, landing)


def completion_latency_by_category(spark, landing_dir):
    """Median completion hours per course category."""
    landing, wh = ingested(spark, landing_dir)
    return A.completion_latency_by_category(spark, wh, landing)


def email_collisions_across_instances(spark, landing_dir):
    """Emails used in more than one regional instance."""
    _, wh = ingested(spark, landing_dir)
    return A.email_collisions_across_instances(spark, wh)


def course_catalog_conformed(spark, landing_dir):
    """One course catalogue per instance from its latest courses dump."""
    landing, wh = ingested(spark, landing_dir)
    return A.course_catalog_conformed(spark, wh, landing)


def wide_users(spark, landing_dir):
    """All users of all versions with the union of their columns."""
    _, wh = ingested(spark, landing_dir)
    return A.wide_users(spark, wh)


def top_courses_by_assignments(spark, landing_dir):
    """The three most assigned courses of each instance."""
    landing, wh = ingested(spark, landing_dir)
    return A.top_courses_by_assignments(spark, wh, landing)


def approx_distinct_users(spark, landing_dir):
    """Approximate distinct users per instance code."""
    _, wh = ingested(spark, landing_dir)
    return A.approx_distinct_users(spark, wh)


def approx_score_quantiles(spark, landing_dir):
    """Approximate median and 90th percentile of scores per instance code."""
    _, wh = ingested(spark, landing_dir)
    return A.approx_score_quantiles(spark, wh)


# ---- history ------------------------------------------------------------

def snapshot_diff_users(spark, landing_dir):
    """Users added, removed or changed between consecutive dumps."""
    landing, wh = ingested(spark, landing_dir)
    return H.snapshot_diff_users(spark, wh, landing)


def users_current_upsert(spark, landing_dir):
    """The persisted current-users table."""
    landing, wh = ingested(spark, landing_dir)
    return H.users_current_upsert(spark, wh, landing)


def users_history_scd2(spark, landing_dir):
    """Validity intervals of each user's attributes."""
    landing, wh = ingested(spark, landing_dir)
    return H.users_history_scd2(spark, wh, landing)


def assignments_upsert(spark, landing_dir):
    """The persisted current-assignments table."""
    landing, wh = ingested(spark, landing_dir)
    return H.assignments_upsert(spark, wh, landing)


def training_star_schema(spark, landing_dir):
    """Current assignments joined to users and courses as last seen, from a persisted star schema."""
    landing, wh = ingested(spark, landing_dir)
    return H.training_star_schema(spark, wh, landing)


def incomplete_snapshots(spark, landing_dir):
    """Full exports that arrived cut short, by the records of the last complete one."""
    landing, wh = ingested(spark, landing_dir)
    return H.incomplete_snapshots(spark, wh, landing)


def monthly_assignment_backlog(spark, landing_dir):
    """Assigned, completed and open training per instance and month."""
    return A.monthly_assignment_backlog(assignments_upsert(spark, landing_dir))


def orphan_assignments(spark, landing_dir):
    """Loaded assignments whose user or course is missing from the same dump."""
    _, wh = ingested(spark, landing_dir)
    return A.orphan_assignments(spark, wh)


def user_identity_clusters(spark, landing_dir):
    """Accounts of different instances grouped into people by shared email or name and hire date."""
    from driftload.plans import identity
    from driftload.plans.tables import parent_rows

    _, wh = ingested(spark, landing_dir)
    users = parent_rows(
        spark,
        wh,
        "users",
        {"instancecode": "string", "user_id": "string", "email": "string", "full_name": "string", "hire_date": "date"},
    )
    return identity.user_identity_clusters(users)
