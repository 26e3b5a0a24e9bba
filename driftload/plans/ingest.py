"""The ingestion job: refresh the parents, load every registered table of every
archive all-or-nothing, audit every load.

Work is split so that the raw lines are parsed exactly once per run:

1. metadata (manifest, schemas, per-load bindings) is derived and checkpointed;
2. every record of every load is parsed, bound and checked, and written once to
   a staging folder partitioned by version table;
3. load outcomes are aggregated from the staged flags (no raw data involved);
4. each version table's successful records are projected to its typed schema
   and written as one batch, then committed by the audit and batch registry.

A run that stops part-way is resumed by the next call with the same input and
mode: staged data is reused and committed version tables are skipped, and
uncommitted batches are rewritten in place, so the end state equals one
uninterrupted run.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from driftload.functions.text import DumpFormat, DumpFormats
from driftload.functions.types import convert_text
from driftload.operators import catalog, parse, timing
from driftload.operators.archives import accepted_archives
from driftload.operators.loads import CHECKED_SCHEMA, LoadPlan, load_audit_columns
from driftload.plans import warehouse as W
from driftload.session import bounded_broadcast, materialise, release
from driftload.sources.landing import Landing
from driftload.sources.zipdump import import_zip_folder

ACTIONS = ("recreate", "create", "purge")
# Failed loads that an error message names; the audit lists all.
NAMED_FAILURES = 1000


class LoadsFailed(Exception):
    """Some loads of a run failed, after all others had ended; `loads` names them."""

    def __init__(self, loads: list[str], count: int):
        self.loads = loads
        more = f" and {count - len(loads)} more" if count > len(loads) else ""
        super().__init__(f"{count} loads failed: {', '.join(loads)}{more}")


@dataclass(frozen=True)
class IngestOptions:
    """How a run reads dumps and what it reports.

    `raise_failures`: raise LoadsFailed at the end of a run with failed loads; what succeeded
    stays loaded. `measure`: record rows, bytes and seconds of every data file.
    """

    fmt: DumpFormat = DumpFormat()
    layout: parse.ScanLayout = parse.ScanLayout()
    max_batches: int | None = None  # commit at most this many version tables per call
    raise_failures: bool = False
    measure: bool = False


def parent_specs_by_table(landing: Landing) -> dict[str, list[tuple[str, str]]]:
    """Parent columns in position order (a dozen rows, read on the driver)."""
    spec: dict[str, list[tuple[str, str]]] = {}
    for r in catalog.parent_columns_spec(landing).orderBy("table_name", "pos").collect():
        spec.setdefault(r.table_name, []).append((r.column_name, r.column_type))
    return spec


def input_signature(landing: Landing) -> str:
    """A fingerprint of all input tables, to recognise a rerun of the same input.

    It covers the names, lengths and times of their files, which takes no read of their
    columns; tables that don't come from files count by their contents.
    """
    parts, files = [], []
    for i, table in enumerate(landing.tables()):
        if table.inputFiles():
            found = (F.col(f"_metadata.{x}") for x in ("file_path", "file_size", "file_modification_time"))
            files.append(table.select(F.lit(i).alias("table"), *found))
        else:
            parts.append(_fingerprint(table))
    if files:
        parts.append(_fingerprint(reduce(DataFrame.unionByName, files).distinct()))
    return hashlib.sha1(repr([tuple(map(str, p)) for p in parts]).encode()).hexdigest()


def _fingerprint(rows: DataFrame) -> Row:
    hashed = F.xxhash64(*(F.col(c) for c in sorted(rows.columns)))
    return rows.agg(F.count(F.lit(1)), F.sum(hashed.cast("decimal(38,0)"))).first()


def parent_refresh(spark: SparkSession, landing: Landing, wh: W.Warehouse, action: str = "recreate") -> DataFrame:
    """Create, recreate or purge the parent tables and their version tables.

    ``recreate`` drops each parent with all its version tables and creates it
    empty in a new generation; ``purge`` only drops; any other action creates a
    missing parent and keeps an existing one with its rows.
    """
    specs = parent_specs_by_table(landing)
    W.ensure_database(spark, wh)
    generation = W.current_generation(spark, wh)
    if action in ("recreate", "purge"):
        _drop_parents(spark, wh, list(specs))
        generation = W.new_run_key()
        W.record_run_event(spark, wh, generation, action, "", generation, "completed")
    elif generation is None:
        generation = W.new_run_key()
        W.record_run_event(spark, wh, generation, action, "", generation, "completed")
    if action != "purge":
        for parent, cols in specs.items():
            W.create_parent(spark, wh, generation, parent, cols)
        W.write_catalogue(spark, wh, generation, specs, registered_versions(spark, wh, generation))
    versions = registered_versions(spark, wh, generation)
    rows = []
    for parent, cols in specs.items():
        exists = W.table_exists(spark, wh, parent)
        n_rows = spark.table(wh.qualified(parent)).count() if exists else 0
        n_versions = sum(owner == parent for owner, _, _ in versions.values())
        rows.append((parent, [f"{n} {t}" for n, t in cols], n_rows, n_versions))
    return spark.createDataFrame(rows, "table_name string, columns array<string>, rows bigint, version_tables bigint")


def _parent_of(spark: SparkSession, wh: W.Warehouse, table: str) -> str | None:
    """The parent whose data folder holds a catalog table's files; none for tables of others."""
    details = spark.sql(f"DESCRIBE EXTENDED {wh.qualified(table)}").filter("col_name = 'Location'").collect()
    plain = lambda path: path.removeprefix("file:").lstrip("/")
    data = plain(wh.root).rstrip("/") + "/data/"
    if not details or not plain(details[-1].data_type).startswith(data):
        return None
    return plain(details[-1].data_type).removeprefix(data).split("/")[1]


def _drop_parents(spark: SparkSession, wh: W.Warehouse, parents: list[str]):
    """Drop parents and their version tables, those of an interrupted run included."""
    for t in spark.catalog.listTables(wh.database):
        if not t.isTemporary and _parent_of(spark, wh, t.name) in parents:
            W.drop_table(spark, wh, t.name)


def registered_versions(spark: SparkSession, wh: W.Warehouse, generation: str) -> dict:
    """Version tables already fixed in this generation: name -> (parent, version, columns)."""
    tables = W.read_catalogue(spark, wh, generation).filter(F.col("parent_name").isNotNull()).collect()
    return {t.table_name: (t.parent_name, t.src_version, [tuple(c) for c in t.columns]) for t in tables}


def version_rows(staged: DataFrame, loads: DataFrame, version_table: str, columns: list[tuple[str, str]]) -> DataFrame:
    """Typed rows of one version table from the staged records of its successful loads.

    `loads` has one row per successful load of the table with its `column_slots`. It must be
    marked for broadcast when bounded, so that records are converted where they are read.
    """
    records = staged.filter(F.col("version_table") == version_table).join(loads, ["archive_id", "member"])
    projected = [
        convert_text(
            F.when(F.col("column_slots")[j].isNotNull(), F.element_at("fields", F.col("column_slots")[j])),
            type_name,
        ).alias(W.stored_name(name))
        for j, (name, type_name) in enumerate(columns)
    ]
    return records.select(
        *projected,
        F.col("archive_id").alias("src_archive_id"),
        F.col("data_member").alias("src_member"),
        F.col("record_no").alias("src_record_no"),
    )


def with_registered_parents(spark: SparkSession, landing: Landing, wh: W.Warehouse) -> Landing:
    """The landing store with the parents' columns as registered, those promoted since included."""
    known = {(t, n) for t, cols in parent_specs_by_table(landing).items() for n, _ in cols}
    parents = W.read_catalogue(spark, wh, W.current_generation(spark, wh)).filter("parent_name is null").collect()
    promoted = [
        (p.table_name, i, name, kind)
        for p in parents
        for i, (name, kind) in enumerate(p.columns, start=1)
        if (p.table_name, name) not in known and any(t == p.table_name for t, _ in known)
    ]
    if not promoted:
        return landing
    columns = ["table_name", "pos", "column_name", "column_type"]
    added = spark.createDataFrame(promoted, "table_name string, pos int, column_name string, column_type string")
    return landing.replace(parent_specs=landing.parent_specs.select(*columns).unionByName(added))


def _pick_run(spark, wh, mode, signature):
    """Resume the latest unfinished run of this mode and input, or start a new one.

    A run of an earlier generation is never resumed: its tables have been replaced.
    """
    states = W.run_states(spark, wh)
    for s in reversed([s for s in states if s.generation == states[-1].generation]):
        if s.mode == mode and s.signature == signature and not s.completed:
            return s.run_key, s.generation, True, bool(s.staged)
        if s.mode == mode and s.signature == signature:
            break
    return W.new_run_key(), None, False, False


def _write_batch(plan, staged, outcomes, wh, generation, run_key, target, schema):
    parent, src_version, cols = schema
    loaded = outcomes.filter(F.col("succeeded") & (F.col("version_table") == target.version_table))
    loads = plan.small(loaded.select("archive_id", "member", "column_slots"))
    rows = version_rows(staged, loads, target.version_table, cols)
    path = f"{wh.version_location(generation, parent, src_version)}/load_batch={run_key}"
    rows.write.mode("overwrite").parquet(path)


def load_pass(
    spark: SparkSession,
    landing: Landing,
    wh: W.Warehouse,
    plan: LoadPlan,
    run_key: str,
    generation: str,
    staged_before: bool,
    mode: str,
    signature: str,
    options: IngestOptions,
) -> bool:
    """Stage, decide and commit every load of `plan`. Returns True when finished.

    Version tables are committed in groups (all of them at once unless
    ``options.max_batches`` bounds a call): the group's batches are written
    concurrently, then its audit rows, which commit them, and only then are the
    batches registered as visible partitions. Every write of a group overwrites
    exactly its own folders, so repeating an interrupted group is harmless.
    """
    staging = wh.staging(run_key)
    if not staged_before:
        checked = plan.checked_records
        if options.measure:
            checked = checked.select(*StructType.fromDDL(CHECKED_SCHEMA).names).mapInArrow(timing.with_seconds, timing.TIMED_SCHEMA)
        checked.write.mode("overwrite").partitionBy("version_table").parquet(staging)
        W.record_run_event(spark, wh, run_key, mode, signature, generation, "staged")
    staged = spark.read.schema(CHECKED_SCHEMA).parquet(staging)
    outcomes = materialise(plan.outcomes(staged))
    release(spark)
    committed = {
        r.version_table
        for r in W.read_registry(spark, wh, "audit", W.AUDIT_SCHEMA)
        .filter(F.col("run_key") == run_key)
        .select("version_table")
        .distinct()
        .collect()
    }
    schemas = {}
    for r in plan.version_schema_rows:
        schemas.setdefault(r.version_table, (r.table_name, r.src_version, []))[2].append((r.column_name, r.spark_type))
    targets = [
        t
        for t in plan.manifest.select("version_table", "table_name", "src_version").distinct().orderBy("version_table").collect()
        if t.version_table not in committed
    ]
    group = targets if options.max_batches is None else targets[: options.max_batches]
    with_data = [t for t in group if t.version_table in schemas]
    with ThreadPoolExecutor(max_workers=max(1, min(8, len(with_data)))) as pool:
        for f in [
            pool.submit(_write_batch, plan, staged, outcomes, wh, generation, run_key, t, schemas[t.version_table])
            for t in with_data
        ]:
            f.result()
    names = [t.version_table for t in group]
    audit = (
        load_audit_columns(outcomes)
        .filter(F.col("version_table").isin(names))
        .select(
            F.lit(run_key).alias("run_key"),
            F.lit(generation).alias("generation"),
            "version_table",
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
            "reason",
            F.current_timestamp().alias("committed_at"),
        )
    )
    if options.measure:
        timed = spark.read.schema(timing.TIMED_SCHEMA).parquet(staging)
        metrics = timing.file_metrics(timed, outcomes.filter(F.col("version_table").isin(names)), parse.dump_scan(landing))
        _overwrite_parts(metrics.select(F.lit(run_key).alias("run_key"), "*").coalesce(1), wh.registry("metrics"))
    _overwrite_parts(audit.repartition(1), wh.registry("audit"))
    release(spark)
    for t in with_data:
        W.register_batch(spark, wh, generation, t.table_name, t.src_version, t.version_table, run_key)
    return len(group) == len(targets)


def _overwrite_parts(df: DataFrame, path: str):
    """Write registry rows, replacing only the (run, version table) folders they cover."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_key", "version_table")
        .parquet(path)
    )


def read_audit(spark: SparkSession, wh: W.Warehouse, generation: str | None = None) -> DataFrame:
    """The load audit of a generation: every run's rows, with their run key."""
    audit = W.read_registry(spark, wh, "audit", W.AUDIT_SCHEMA)
    generation = generation or W.current_generation(spark, wh)
    return audit.filter(F.col("generation") == generation)


def current_audit(spark: SparkSession, wh: W.Warehouse) -> DataFrame:
    """The latest audit row of every load in the current generation, and of every unreadable archive (member is null)."""
    audit = read_audit(spark, wh)
    load = ["archive_id", "member", "version_table"]
    rest = F.struct(*(x for x in audit.columns if x not in load))
    return audit.groupBy(*load).agg(F.max_by(rest, "committed_at").alias("last")).select(*load, "last.*")


def ingest_summary(
    spark: SparkSession, wh: W.Warehouse, run_key: str | None = None, generation: str | None = None
) -> DataFrame:
    """Per version table: loads, failed loads and rows loaded (one run or the latest state)."""
    if run_key:
        audit = read_audit(spark, wh, generation).filter(F.col("run_key") == run_key)
    else:
        audit = current_audit(spark, wh)
    return audit.filter("version_table is not null").groupBy("version_table", "table_name", "src_version").agg(
        F.count(F.lit(1)).alias("loads"),
        F.count_if(F.col("status") == "failed").alias("failed_loads"),
        F.coalesce(F.sum("rows_loaded"), F.lit(0)).cast("bigint").alias("rows"),
    )


def ingest_dumps(
    spark: SparkSession,
    landing: Landing,
    wh: W.Warehouse,
    action: str = "recreate",
    options: IngestOptions = IngestOptions(),
) -> DataFrame:
    """The whole job. Returns one row per version table of the run's loads.

    ``recreate`` (default) refreshes the parents and loads into a new
    generation; ``create`` keeps existing parents and version tables (their
    columns stay as first fixed) and appends. A call that finds an unfinished
    run of the same input and mode resumes it. With ``options.max_batches`` a
    call commits at most that many version tables and returns None until done.
    """
    if action not in ACTIONS:
        raise ValueError(f"unknown action {action!r}")
    if action == "purge":
        parent_refresh(spark, landing, wh, "purge")
        return None
    signature = input_signature(landing)
    if action == "create":
        landing = with_registered_parents(spark, landing, wh)
    plan = LoadPlan(landing, options.fmt, options.layout).prepare()
    release(spark)
    W.ensure_database(spark, wh)
    run_key, generation, resumed, staged = _pick_run(spark, wh, action, signature)
    specs = parent_specs_by_table(landing)
    if resumed:
        W.attach(spark, wh)
    else:
        if action == "recreate":
            _drop_parents(spark, wh, list(specs))
            generation = run_key
        else:
            generation = W.current_generation(spark, wh) or run_key
            W.attach(spark, wh)
        W.record_run_event(spark, wh, run_key, action, signature, generation, "started")
    fixed = registered_versions(spark, wh, generation) if action == "create" or resumed else {}
    if fixed:
        plan = LoadPlan(
            landing, options.fmt, options.layout, manifest=plan.manifest, version_schema=_merged_schema(spark, plan, fixed)
        ).prepare()
    for parent, cols in specs.items():
        W.create_parent(spark, wh, generation, parent, cols)
    versions = dict(fixed)
    for r in plan.version_schema_rows:
        if r.version_table not in fixed:
            versions.setdefault(r.version_table, (r.table_name, r.src_version, []))[2].append((r.column_name, r.spark_type))
    for vt, (parent, src_version, cols) in versions.items():
        W.create_version_table(spark, wh, generation, parent, src_version, vt, cols)
    W.write_catalogue(spark, wh, generation, specs, versions)
    finished = load_pass(spark, landing, wh, plan, run_key, generation, staged, action, signature, options)
    if not finished:
        return None
    if landing.unreadable is not None:
        _audit_unreadable(landing, wh, run_key, generation)
    W.record_run_event(spark, wh, run_key, action, signature, generation, "completed")
    for t in spark.catalog.listTables(wh.database):
        spark.catalog.refreshTable(wh.qualified(t.name))
    if options.raise_failures:
        _raise_failures(read_audit(spark, wh, generation).filter(F.col("run_key") == run_key), landing)
    return ingest_summary(spark, wh, run_key, generation)


def _audit_unreadable(landing: Landing, wh: W.Warehouse, run_key: str, generation: str):
    """Audit rows, without member and version table, of accepted archives that could not be opened."""
    archives = landing.unreadable.filter("member is null").select("archive_id", "error")
    given = {
        "run_key": F.lit(run_key),
        "generation": F.lit(generation),
        "archive_id": F.col("archive_id"),
        "src_version": F.col("version"),
        "rows_loaded": F.lit(0),
        "status": F.lit("failed"),
        "error": F.concat(F.lit("archive unreadable: "), F.col("error")),
        "reason": F.lit("unreadable"),
        "committed_at": F.current_timestamp(),
    }
    columns = [given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(W.AUDIT_SCHEMA)]
    rows = accepted_archives(landing).join(archives, "archive_id").select(*columns)
    _overwrite_parts(rows.coalesce(1), wh.registry("audit"))


def _raise_failures(audit: DataFrame, landing: Landing):
    failed = audit.filter("status = 'failed'").join(landing.archives.select("archive_id", "path").distinct(), "archive_id")
    count = failed.count()
    if count:
        names = failed.select(F.concat_ws(": ", "path", "member").alias("name")).orderBy("name").limit(NAMED_FAILURES)
        raise LoadsFailed([r.name for r in names.collect()], count)


def ingest_zip_folder(
    spark: SparkSession,
    zip_folder: str,
    landing_dir: str,
    wh: W.Warehouse,
    type_maps: DataFrame,
    parent_specs: DataFrame,
    formats: DumpFormats | None = None,
    options: IngestOptions = IngestOptions(),
) -> DataFrame:
    """Load every ZIP dump of a folder, each in its application's format, and return the audit.

    The parents are recreated. The audit has a row per load, and one without member for
    each archive that could not be opened though its name gives a version. The landing
    tables that the folder is read into stay in `landing_dir`.
    """
    landing = import_zip_folder(spark, zip_folder, landing_dir, type_maps, parent_specs, formats=formats)
    ingest_dumps(spark, landing, wh, "recreate", options)
    paths = landing.archives.select("archive_id", F.substring_index("path", "/", -1).alias("path"))
    return current_audit(spark, wh).join(paths, "archive_id").select(
        "path", "member", "version_table", "status", "rows_loaded", "error"
    )


def _merged_schema(spark: SparkSession, plan: LoadPlan, fixed: dict) -> DataFrame:
    """Version schemas with already-registered tables keeping their first columns."""
    rows = [(vt, parent, v, i + 1, n, t) for vt, (parent, v, cols) in fixed.items() for i, (n, t) in enumerate(cols)]
    registered = spark.createDataFrame(
        rows, "version_table string, table_name string, src_version string, pos int, column_name string, spark_type string"
    )
    fresh = plan.version_schema.join(registered.select("version_table").distinct(), "version_table", "left_anti")
    return materialise(registered.unionByName(fresh))


def retry_failed_loads(
    spark: SparkSession, landing: Landing, wh: W.Warehouse, options: IngestOptions = IngestOptions()
) -> DataFrame:
    """Rerun exactly the loads whose latest audit status is 'failed'.

    Loads that succeeded are neither repeated nor removed; a retried load that
    now succeeds adds its rows once, in a new batch, and its audit row turns to
    'loaded'. Version tables keep their columns.
    """
    W.attach(spark, wh)
    landing = with_registered_parents(spark, landing, wh)
    generation = W.current_generation(spark, wh)
    failed = current_audit(spark, wh).filter(F.col("status") == "failed").select("archive_id", "member")
    base = LoadPlan(landing, options.fmt, options.layout)
    manifest = materialise(base.manifest.join(failed, ["archive_id", "member"], "left_semi"))
    fixed = registered_versions(spark, wh, generation)
    plan = LoadPlan(landing, options.fmt, options.layout, manifest=manifest)
    plan = LoadPlan(landing, options.fmt, options.layout, manifest=manifest, version_schema=_merged_schema(spark, plan, fixed))
    run_key = W.new_run_key()
    signature = "retry"
    W.record_run_event(spark, wh, run_key, "retry", signature, generation, "started")
    versions = dict(fixed)
    for r in plan.version_schema_rows:
        if r.version_table not in fixed:
            versions.setdefault(r.version_table, (r.table_name, r.src_version, []))[2].append((r.column_name, r.spark_type))
    specs = parent_specs_by_table(landing)
    for vt, (parent, src_version, cols) in versions.items():
        W.create_version_table(spark, wh, generation, parent, src_version, vt, cols)
    W.write_catalogue(spark, wh, generation, specs, versions)
    load_pass(spark, landing, wh, plan, run_key, generation, False, "retry", signature, options)
    W.record_run_event(spark, wh, run_key, "retry", signature, generation, "completed")
    for t in spark.catalog.listTables(wh.database):
        spark.catalog.refreshTable(wh.qualified(t.name))
    return ingest_summary(spark, wh)


def ingest_archives(
    spark: SparkSession,
    landing: Landing,
    wh: W.Warehouse,
    run_key: str,
    options: IngestOptions = IngestOptions(),
) -> None:
    """Append the loads of the archives in `landing` under a caller-chosen run key.

    Used for incremental ingestion: parents and version tables are created when
    missing, registered version tables keep their columns, and new ones are
    fixed by their first usable load in landing order. Calling again with the
    same run key and input repeats nothing that was already committed.
    """
    W.ensure_database(spark, wh)
    generation = W.current_generation(spark, wh) or run_key
    states = {s.run_key: s for s in W.run_states(spark, wh)}
    state = states.get(run_key)
    if state is not None and state.completed:
        return
    W.attach(spark, wh)
    landing = with_registered_parents(spark, landing, wh)
    base = LoadPlan(landing, options.fmt, options.layout, by_landing=True)
    fixed = registered_versions(spark, wh, generation)
    plan = base
    if fixed:
        plan = LoadPlan(
            landing,
            options.fmt,
            options.layout,
            manifest=base.manifest,
            version_schema=_merged_schema(spark, base, fixed),
            by_landing=True,
        )
    if state is None:
        W.record_run_event(spark, wh, run_key, "append", "", generation, "started")
    specs = parent_specs_by_table(landing)
    for parent, cols in specs.items():
        W.create_parent(spark, wh, generation, parent, cols)
    versions = dict(fixed)
    for r in plan.version_schema_rows:
        if r.version_table not in fixed:
            versions.setdefault(r.version_table, (r.table_name, r.src_version, []))[2].append((r.column_name, r.spark_type))
    for vt, (parent, src_version, cols) in versions.items():
        W.create_version_table(spark, wh, generation, parent, src_version, vt, cols)
    W.write_catalogue(spark, wh, generation, specs, versions)
    staged = bool(state is not None and state.staged)
    load_pass(spark, landing, wh, plan, run_key, generation, staged, "append", "", options)
    W.record_run_event(spark, wh, run_key, "append", "", generation, "completed")
    for t in spark.catalog.listTables(wh.database):
        spark.catalog.refreshTable(wh.qualified(t.name))
