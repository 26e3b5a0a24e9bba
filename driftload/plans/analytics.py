"""Analytics over the loaded parents: the queries the warehouse exists for.

They read the parents (or the version tables through them) after ingestion and
span every region and schema version. Aggregations pre-aggregate before any
shuffle, and the one join with a hot key (a mandatory course draws about half of
all assignments) meets the small, bounded course side as a broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftload.plans import ingest as I
from driftload.plans import tables as T
from driftload.plans import warehouse as W
from driftload.session import bounded_broadcast
from driftload.sources.landing import Landing

# Sketches of 2^14 registers estimate distinct values with a standard error of about 0.8 %.
SKETCH_LOG_K = 14

USERS = {"user_id": "string", "instancecode": "string", "email": "string", "full_name": "string", "is_active": "boolean"}
ASSIGNMENTS = {
    "instancecode": "string",
    "user_id": "string",
    "course_id": "string",
    "assigned_date": "timestamp_ntz",
    "completed_date": "timestamp_ntz",
    "assignment_id": "bigint",
    "score": "double",
    "status": "string",
}
COURSES = {
    "course_id": "string",
    "course_name": "string",
    "course_category": "string",
    "instancecode": "string",
    "price": "decimal(19,4)",
    "provider": "string",
}


def parent_scan(spark: SparkSession, wh: W.Warehouse, parent: str = "users") -> DataFrame:
    """Every loaded row of every version through the parent, parent columns only."""
    table = spark.table(wh.qualified(parent))
    hidden = {"load_batch", "src_archive_id", "src_member", "src_record_no"}
    return table.select(*[c for c in table.columns if c not in hidden])


def version_table_scan(spark: SparkSession, wh: W.Warehouse, table: str) -> DataFrame:
    """One version table at its full width, with its src_version."""
    for name, _, src_version, cols in T.version_tables(spark, wh):
        if name == table:
            return T.read_version_table(spark, wh, table).select(
                *[F.col(f"`{c}`") for c, _ in cols], F.lit(src_version).alias("src_version")
            )
    raise ValueError(f"no version table {table!r}")


def users_by_instance_version(spark: SparkSession, wh: W.Warehouse) -> DataFrame:
    return (
        parent_scan(spark, wh, "users")
        .groupBy("src_version", "instancecode")
        .agg(F.count(F.lit(1)).alias("n_users"), F.count("email").alias("n_with_email"))
    )


def cross_version_rollup(spark: SparkSession, wh: W.Warehouse) -> DataFrame:
    """Assignments, completions and reachable users per region and course category.

    Every matching (assignment, user, course) combination counts, so each side is
    first reduced to its key with a multiplicity; the course side (one row per
    course and category) is broadcast when bounded, which keeps the hot
    mandatory course from landing in one task.
    """
    a = parent_scan(spark, wh, "user_assigned_courses")
    u = parent_scan(spark, wh, "users")
    c = parent_scan(spark, wh, "courses")
    a_agg = a.groupBy("instancecode", "user_id", "course_id").agg(
        F.count(F.lit(1)).alias("n_a"), F.count("completed_date").alias("n_done")
    )
    u_agg = u.filter(F.col("instancecode").isNotNull() & F.col("user_id").isNotNull()).groupBy(
        "instancecode", "user_id"
    ).agg(F.count(F.lit(1)).alias("n_u"), F.collect_set("email").alias("emails"))
    c_agg = (
        c.filter(F.col("instancecode").isNotNull() & F.col("course_id").isNotNull())
        .groupBy("instancecode", "course_id", "course_category")
        .agg(F.count(F.lit(1)).alias("n_c"))
    )
    joined = a_agg.join(bounded_broadcast(c_agg), ["instancecode", "course_id"]).join(u_agg, ["instancecode", "user_id"])
    weight = F.col("n_u") * F.col("n_c")
    counts = joined.groupBy("instancecode", "course_category").agg(
        F.sum(F.col("n_a") * weight).alias("n_assigned"), F.sum(F.col("n_done") * weight).alias("n_completed")
    )
    reachable = (
        joined.select("instancecode", "course_category", F.explode("emails").alias("email"))
        .groupBy("instancecode", "course_category")
        .agg(F.count_distinct("email").alias("n_reachable_users"))
    )
    # The category may be null, so the join is null-safe.
    reachable = reachable.toDF("r_instance", "r_category", "n_reachable_users")
    same = F.col("instancecode").eqNullSafe(F.col("r_instance")) & F.col("course_category").eqNullSafe(F.col("r_category"))
    return counts.join(reachable, same, "left").select(
        "instancecode",
        "course_category",
        F.col("n_assigned").cast("bigint"),
        F.col("n_completed").cast("bigint"),
        F.coalesce("n_reachable_users", F.lit(0)).cast("bigint").alias("n_reachable_users"),
    )


def users_snapshot_rows(spark: SparkSession, wh: W.Warehouse) -> DataFrame:
    return T.parent_rows(spark, wh, "users", USERS)


def latest_snapshot_users(spark: SparkSession, wh: W.Warehouse, landing: Landing) -> DataFrame:
    """Each instance's current users, from its latest successfully loaded dump."""
    snaps = T.snapshots(I.current_audit(spark, wh), landing, "users")
    latest = T.latest_snapshot(users_snapshot_rows(spark, wh), snaps)
    kept = T.keep_last_record(latest, ["instance", "user_id"])
    return kept.select(
        "instance", "user_id", "email", "full_name", "is_active", "src_version", F.col("src_archive_id").alias("archive_id")
    )


def latest_assignments(spark: SparkSession, wh: W.Warehouse, landing: Landing) -> DataFrame:
    """Kept assignment records of each instance's latest assignment dump."""
    rows = T.parent_rows(spark, wh, "user_assigned_courses", ASSIGNMENTS).filter(F.col("assignment_id").isNotNull())
    snaps = T.snapshots(I.current_audit(spark, wh), landing, "user_assigned_courses")
    latest = T.latest_snapshot(rows, snaps)
    return T.keep_last_record(latest, ["instance", "assignment_id"])


def completion_by_course(spark: SparkSession, wh: W.Warehouse, landing: Landing) -> DataFrame:
    kept = latest_assignments(spark, wh, landing)
    return (
        kept.groupBy("instance", "course_id")
        .agg(F.count(F.lit(1)).alias("n_assigned"), F.count("completed_date").alias("n_completed"))
        .withColumn("completion_rate", F.col("n_completed") / F.col("n_assigned"))
    )


def top_courses_by_assignments(spark: SparkSession, wh: W.Warehouse, landing: Landing, top: int = 3) -> DataFrame:
    """The most assigned courses of each instance (ties by course id)."""
    counts = completion_by_course(spark, wh, landing)
    order = Window.partitionBy("instance").orderBy(F.col("n_assigned").desc(), F.col("course_id"))
    return (
        counts.withColumn("rank", F.row_number().over(order).cast("int"))
        .filter(F.col("rank") <= top)
        .select("instance", "course_id", "rank", "n_assigned")
    )


def latest_courses(spark: SparkSession, wh: W.Warehouse, landing: Landing) -> DataFrame:
    rows = T.parent_rows(spark, wh, "courses", COURSES)
    snaps = T.snapshots(I.current_audit(spark, wh), landing, "courses")
    latest = T.latest_snapshot(rows, snaps)
    return T.keep_last_record(latest, ["instance", "course_id"])


def completion_latency_by_category(spark: SparkSession, wh: W.Warehouse, landing: Landing) -> DataFrame:
    """Median hours from assignment to completion per course category.

    The median is the value at position ceil(n/2). Durations are first counted
    per (category, value), so the running count that finds that position walks
    distinct values rather than every assignment of a hot category.
    """
    kept = latest_assignments(spark, wh, landing).filter(F.col("completed_date") >= F.col("assigned_date"))
    courses = latest_courses(spark, wh, landing).select("instance", "course_id", "course_category")
    micros = F.unix_micros(F.col("completed_date").cast("timestamp")) - F.unix_micros(
        F.col("assigned_date").cast("timestamp")
    )
    hours = kept.join(courses, ["instance", "course_id"], "left").select(
        "course_category", (micros / F.lit(1e6) / F.lit(3600.0)).alias("hours")
    )
    values = hours.groupBy("course_category", "hours").agg(F.count(F.lit(1)).alias("k"))
    totals = values.groupBy(F.col("course_category").alias("category")).agg(F.sum("k").alias("n"))
    running = Window.partitionBy("course_category").orderBy("hours").rowsBetween(Window.unboundedPreceding, 0)
    ranked = values.withColumn("upto", F.sum("k").over(running)).join(
        totals, F.col("course_category").eqNullSafe(F.col("category"))
    )
    median = ranked.filter(F.col("upto") >= F.ceil(F.col("n") / 2)).groupBy("course_category", "n").agg(
        F.min("hours").alias("median_hours")
    )
    return median.select("course_category", F.col("n").cast("bigint"), "median_hours")


def email_collisions_across_instances(spark: SparkSession, wh: W.Warehouse) -> DataFrame:
    rows = parent_scan(spark, wh, "users").select(
        F.lower(F.trim("email")).alias("email"), F.lower(F.trim("instancecode")).alias("instance")
    )
    return (
        rows.filter(F.col("email").isNotNull() & (F.col("email") != "") & F.col("instance").isNotNull())
        .distinct()
        .groupBy("email")
        .agg(F.count(F.lit(1)).alias("n_instances"), F.array_sort(F.collect_list("instance")).alias("instances"))
        .filter(F.col("n_instances") >= 2)
    )


def course_catalog_conformed(spark: SparkSession, wh: W.Warehouse, landing: Landing) -> DataFrame:
    return latest_courses(spark, wh, landing).select(
        "instance", "course_id", "course_name", "course_category", "price", "provider", "src_version"
    )


def wide_users(spark: SparkSession, wh: W.Warehouse) -> DataFrame:
    """All users of all versions with the union of their columns.

    A column whose type differs between version tables is returned as text.
    """
    tables = T.version_tables(spark, wh, "users")
    order: dict = {}
    types: dict = {}
    for _, _, _, cols in tables:
        for i, (n, t) in enumerate(cols):
            order[n] = min(order.get(n, i), i)
            types.setdefault(n, set()).add(t)
    from driftload.functions.types import storage_type

    wanted = {
        n: (storage_type(next(iter(ts))) if len({storage_type(t) for t in ts}) == 1 else "string")
        for n, ts in types.items()
    }
    names = sorted(wanted, key=lambda n: (order[n], n))
    rows = T.parent_rows(spark, wh, "users", {n: wanted[n] for n in names})
    return rows.select(*[F.col(f"`{n}`") for n in names], "src_version")


def approx_distinct_users(spark: SparkSession, wh: W.Warehouse) -> DataFrame:
    return (
        parent_scan(spark, wh, "users")
        .groupBy("instancecode")
        .agg(F.approx_count_distinct("user_id", 0.01).cast("double").alias("approx_users"))
    )


def approx_score_quantiles(spark: SparkSession, wh: W.Warehouse) -> DataFrame:
    rows = T.parent_rows(spark, wh, "user_assigned_courses", {"instancecode": "string", "score": "double"})
    return (
        rows.filter(F.col("score").isNotNull())
        .groupBy("instancecode")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("score", [0.5, 0.9], 10000).alias("q"),
        )
        .select("instancecode", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def distinct_estimate(column: str) -> Column:
    """About how many different values a column has, with a standard error below 1 %.

    A sketch is one value in the plan. `approx_count_distinct` keeps over 1,600 columns for
    each estimate at this precision, too many for all columns of all tables in one query.
    """
    value = F.col(W.quote(column))
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), F.lit(SKETCH_LOG_K)))


def column_profile(spark: SparkSession, wh: W.Warehouse, approx: bool) -> DataFrame:
    """Per version table and column: rows, nulls and (approximate) distinct values."""
    parts = []
    for name, _, _, cols in T.version_tables(spark, wh):
        df = T.read_version_table(spark, wh, name)
        aggs = [F.count(F.lit(1)).alias("rows")]
        for i, (c, _) in enumerate(cols):
            aggs.append(F.count(F.col(f"`{c}`")).alias(f"n{i}"))
            if approx:
                aggs.append(distinct_estimate(c).alias(f"d{i}"))
        stats = df.agg(*aggs)
        entries = [
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").alias("non_null"),
                (F.col(f"d{i}") if approx else F.lit(None).cast("bigint")).alias("distinct"),
            )
            for i, (c, _) in enumerate(cols)
        ]
        parts.append(
            stats.select(F.lit(name).alias("version_table"), "rows", F.explode(F.array(*entries)).alias("e")).select(
                "version_table", "e.column_name", "rows", "e.non_null", "e.distinct"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_profile(spark: SparkSession, wh: W.Warehouse) -> DataFrame:
    return column_profile(spark, wh, approx=False).select(
        "version_table", "column_name", "rows", (F.col("rows") - F.col("non_null")).alias("nulls")
    )


def approx_column_profile(spark: SparkSession, wh: W.Warehouse) -> DataFrame:
    return column_profile(spark, wh, approx=True).select(
        "version_table", "column_name", F.col("distinct").cast("double").alias("approx_distinct")
    )


def schema_registry(spark: SparkSession, wh: W.Warehouse) -> DataFrame:
    """The persisted catalogue of parent and version tables of the current generation."""
    tables = W.read_catalogue(spark, wh, W.current_generation(spark, wh))
    return tables.select("table_name", "parent_name", "src_version", F.size("columns").alias("n_columns"))


def orphan_assignments(spark: SparkSession, wh: W.Warehouse) -> DataFrame:
    """Assignments whose user or course wasn't loaded from the same archive, counted per missing id.

    Assignments are counted per id before the lookup, so a course that everybody takes
    is one row in it.
    """
    assigned = T.parent_rows(spark, wh, "user_assigned_courses", {"user_id": "string", "course_id": "string"})
    reports = []
    for parent, missing, key in (("users", "user", "user_id"), ("courses", "course", "course_id")):
        wanted = assigned.groupBy("src_archive_id", key).agg(F.count("*").alias("n_assignments"))
        known = T.parent_rows(spark, wh, parent, {key: "string"}).select("src_archive_id", key).distinct()
        reports.append(
            wanted.join(known, ["src_archive_id", key], "left_anti").select(
                F.col("src_archive_id").alias("archive_id"), F.lit(missing).alias("missing"), F.col(key).alias("id"), "n_assignments"
            )
        )
    return reports[0].union(reports[1])


def monthly_assignment_backlog(assignments: DataFrame) -> DataFrame:
    """Assigned, completed and still open assignments per instance and month, without gaps.

    `assignments` has one row per assignment: instance, assigned_date, completed_date. One
    that is completed leaves the backlog in the later month of its two dates.
    """
    assigned, completed = (F.trunc(F.col(x).cast("date"), "month") for x in ("assigned_date", "completed_date"))
    closed = F.when(completed.isNotNull(), F.greatest(assigned, completed))
    changes = F.map_from_arrays(
        F.array(F.lit("assigned"), F.lit("completed"), F.lit("closed")), F.array(assigned, completed, closed)
    )
    counts = (
        assignments.where("assigned_date is not null")
        .select("instance", F.explode(changes).alias("change", "month"))
        .where("month is not null")
        .groupBy("instance", "month")
        .agg(*[F.count_if(F.col("change") == x).alias(x) for x in ("assigned", "completed", "closed")])
    )
    months = counts.groupBy("instance").agg(F.min("month").alias("first"), F.max("month").alias("last")).select(
        "instance", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month")
    )
    so_far = Window.partitionBy("instance").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return (
        months.join(counts, ["instance", "month"], "left")
        .select("instance", "month", *[F.coalesce(x, F.lit(0)).alias(x) for x in ("assigned", "completed", "closed")])
        .select(
            "instance",
            "month",
            F.col("assigned").alias("n_assigned"),
            F.col("completed").alias("n_completed"),
            F.sum(F.col("assigned") - F.col("closed")).over(so_far).alias("n_open"),
        )
    )
