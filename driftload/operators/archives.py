"""Archive-level operators: what lies in the landing store, before any parsing.

Everything here works on listings (one row per ZIP file or per ZIP member), so the
inputs are metadata-sized. Grouping per instance never needs more than one row per
archive, and the instance-wide comparisons pre-aggregate to one row per dump date.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftload.functions import names
from driftload.functions.text import DumpFormat
from driftload.sources.landing import Landing


def distinct_archives(landing: Landing) -> DataFrame:
    """One row per archive id; repeated listing rows are copies of each other."""
    return landing.archives.dropDuplicates(["archive_id"])


def version_tag(landing: Landing) -> DataFrame:
    """File name, application and version token of every archive.

    An archive is accepted exactly when its file name yields a version token.
    """
    path = F.col("path")
    return distinct_archives(landing).select(
        "archive_id",
        names.file_name(path).alias("file_name"),
        names.app_token(path).alias("app"),
        names.version_token(path).alias("version"),
        names.version_token(path).isNotNull().alias("accepted"),
    )


def _dialect(landing: Landing):
    """The dialect that the application's dump format names, else the one of the file name."""
    path = F.col("path")
    if landing.formats is None:
        return names.dialect_of(path)
    return F.coalesce(landing.formats.value(names.app_token(path), "dialect"), names.dialect_of(path))


def dialect_select(landing: Landing) -> DataFrame:
    """Source SQL dialect of every archive, chosen from its file name or its application's dump format."""
    return distinct_archives(landing).select(
        "archive_id", names.file_name(F.col("path")).alias("file_name"), _dialect(landing).alias("dialect")
    )


def archive_facts(landing: Landing) -> DataFrame:
    """Every distinct archive with all the facts derived from its path."""
    path = F.col("path")
    return distinct_archives(landing).select(
        "archive_id",
        "path",
        "size_bytes",
        "landed_at",
        names.file_name(path).alias("file_name"),
        names.app_token(path).alias("app"),
        names.version_token(path).alias("version"),
        names.version_token(path).isNotNull().alias("accepted"),
        _dialect(landing).alias("dialect"),
        names.landing_instance(path).alias("instance"),
        names.landing_dump_date(path).alias("dump_date"),
    )


def accepted_archives(landing: Landing) -> DataFrame:
    """Archives whose file name yields a version; only these are ever loaded."""
    return archive_facts(landing).filter(F.col("accepted"))


def archive_scan(landing: Landing) -> DataFrame:
    """The ZIP archives available for ingestion with size, version and dialect."""
    return (
        archive_facts(landing)
        .filter(F.col("path").endswith(".zip"))
        .select("archive_id", "path", "size_bytes", "version", "dialect", "accepted")
    )


def archive_name_rejects(landing: Landing) -> DataFrame:
    """Archives whose file name yields no version; they load nothing."""
    return archive_facts(landing).filter(~F.col("accepted")).select("archive_id", "path")


def duplicate_archives(landing: Landing) -> DataFrame:
    """Paths listed more than once in the landing store."""
    return (
        landing.archives.groupBy("path")
        .agg(F.count(F.lit(1)).alias("listings"), F.count_distinct("archive_id").alias("archive_ids"))
        .filter(F.col("listings") > 1)
    )


def late_archives(landing: Landing) -> DataFrame:
    """Archives that landed after a newer dump of the same instance had landed.

    Instead of comparing every pair of archives of an instance, the earliest
    landing time is first taken per (instance, dump date); a running minimum over
    the later dump dates of that small table then answers every archive at once.
    """
    facts = archive_facts(landing).filter(F.col("dump_date").isNotNull())
    per_date = facts.groupBy("instance", "dump_date").agg(F.min("landed_at").alias("first_landed"))
    later = Window.partitionBy("instance").orderBy(F.col("dump_date").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    per_date = per_date.select(
        "instance", "dump_date", F.min("first_landed").over(later).alias("later_first_landed")
    )
    return (
        facts.join(per_date, ["instance", "dump_date"])
        .filter(F.col("later_first_landed") < F.col("landed_at"))
        .select(
            "archive_id",
            "path",
            "instance",
            "dump_date",
            F.col("landed_at").cast("timestamp_ntz").alias("landed_at"),
        )
    )


def expanded_members(landing: Landing) -> DataFrame:
    """Every distinct ZIP member with its folder, base name and extension."""
    member = F.col("member")
    return (
        landing.members.groupBy("archive_id", "member")
        .agg(F.max("size_bytes").alias("size_bytes"))
        .select(
            "archive_id",
            "member",
            names.member_folder(member).alias("folder"),
            names.member_base_name(member).alias("base_name"),
            names.member_extension(member).alias("extension"),
            "size_bytes",
        )
    )


def archive_inventory_summary(landing: Landing) -> DataFrame:
    """Archives, members, data members and listed bytes per application and version."""
    per_archive = expanded_members(landing).groupBy("archive_id").agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if(F.col("extension") == "dat").alias("data_members"),
    )
    return (
        archive_facts(landing)
        .join(per_archive, "archive_id", "left")
        .groupBy("app", "version")
        .agg(
            F.count(F.lit(1)).alias("archives"),
            F.coalesce(F.sum("members"), F.lit(0)).cast("bigint").alias("members"),
            F.coalesce(F.sum("data_members"), F.lit(0)).cast("bigint").alias("data_members"),
            F.sum("size_bytes").cast("bigint").alias("listed_bytes"),
        )
    )


def instance_version_timeline(landing: Landing) -> DataFrame:
    """Each instance's accepted dumps in order, with the version it came from."""
    order = Window.partitionBy("instance").orderBy("dump_date", "landed_at", "archive_id")
    previous = F.lag("version").over(order)
    return accepted_archives(landing).select(
        "instance",
        "archive_id",
        "dump_date",
        "version",
        previous.alias("previous_version"),
        (previous.isNotNull() & (previous != F.col("version"))).alias("upgraded"),
    )


def stale_instances(landing: Landing, days: int = 30, as_of: datetime.date | None = None) -> DataFrame:
    """Instances whose newest accepted dump is more than `days` days old, with its version.

    Ages count up to `as_of`, by default the day on which the latest archive landed.
    """
    if as_of is None:
        as_of = landing.archives.agg(F.max("landed_at").cast("date")).first()[0]
    newest = accepted_archives(landing).groupBy("instance").agg(
        F.max(F.struct("dump_date", "landed_at", "archive_id", "version")).alias("last")
    )
    age = F.date_diff(F.lit(as_of).cast("date"), F.col("last.dump_date"))
    return newest.select("instance", "last.archive_id", "last.dump_date", "last.version", age.alias("age_days")).where(
        F.col("age_days") > days
    )


def with_app(table: DataFrame, landing: Landing) -> DataFrame:
    """Rows of a table with ``archive_id``, with the application of each archive as ``app``."""
    if "app" in table.columns:
        return table
    apps = distinct_archives(landing).select("archive_id", names.app_token(F.col("path")).alias("app"))
    return table.join(apps, "archive_id", "left")


def members_of_kind(landing: Landing, field: str) -> DataFrame:
    """Expanded members with the extension that their application's format gives to `field`."""
    members = expanded_members(landing)
    if landing.formats is None:
        return members.filter(F.col("extension") == getattr(DumpFormat(), field))
    wanted = F.lower(landing.formats.value(F.col("app"), field))
    return with_app(members, landing).filter(F.col("extension") == wanted).drop("app")


def sidecar_filter(landing: Landing) -> DataFrame:
    """Sidecar (schema) members of every archive and the table each one declares."""
    return (
        members_of_kind(landing, "sidecar_extension")
        .select("archive_id", "member", "folder", F.lower("base_name").alias("table_name"))
    )


def member_pairing_check(landing: Landing) -> DataFrame:
    """Sidecars without a data file and data files without a sidecar.

    A member is paired when its archive holds, in the same folder, a member with
    the other extension and the same base name ignoring case.
    """
    typed = (
        expanded_members(landing)
        .filter(F.col("extension").isin("json", "dat"))
        .select("archive_id", "member", "folder", F.lower("base_name").alias("stem"), "extension")
    )
    kinds = typed.groupBy("archive_id", "folder", "stem").agg(
        F.count_if(F.col("extension") == "json").alias("n_json"),
        F.count_if(F.col("extension") == "dat").alias("n_dat"),
    )
    return (
        typed.join(kinds, ["archive_id", "folder", "stem"])
        .filter(
            ((F.col("extension") == "json") & (F.col("n_dat") == 0))
            | ((F.col("extension") == "dat") & (F.col("n_json") == 0))
        )
        .select(
            "archive_id",
            "member",
            F.when(F.col("extension") == "json", F.lit("no_data")).otherwise(F.lit("no_sidecar")).alias("problem"),
        )
    )


# Reference SQL (DuckDB dialect) over the landing tables, used by the tests.

ARCHIVE_FACTS_SQL = """
WITH a AS (SELECT DISTINCT archive_id, path, size_bytes, landed_at FROM dump_archives),
f AS (SELECT *, regexp_extract(path, '[^/]*$') AS file_name FROM a)
SELECT archive_id, path, size_bytes, landed_at, file_name,
       string_split(split_part(file_name, '.', 1), '_')[1] AS app,
       lower(string_split(split_part(file_name, '.', 1), '_')[2]) AS version,
       CASE WHEN contains(file_name, 'lms') THEN 'mssql' ELSE 'mysql' END AS dialect,
       string_split(path, '/')[-2] AS instance,
       TRY_CAST(string_split(path, '/')[-3] AS DATE) AS dump_date
FROM f
"""

VERSION_TAG_SQL = f"""
SELECT archive_id, file_name, app, version, version IS NOT NULL AS accepted
FROM ({ARCHIVE_FACTS_SQL})
"""

DIALECT_SELECT_SQL = f"SELECT archive_id, file_name, dialect FROM ({ARCHIVE_FACTS_SQL})"

ARCHIVE_SCAN_SQL = f"""
SELECT archive_id, path, size_bytes, version, dialect, version IS NOT NULL AS accepted
FROM ({ARCHIVE_FACTS_SQL}) WHERE path LIKE '%.zip'
"""

ARCHIVE_NAME_REJECTS_SQL = f"SELECT archive_id, path FROM ({ARCHIVE_FACTS_SQL}) WHERE version IS NULL"

DUPLICATE_ARCHIVES_SQL = """
SELECT path, count(*) AS listings, count(DISTINCT archive_id) AS archive_ids
FROM dump_archives GROUP BY path HAVING count(*) > 1
"""

LATE_ARCHIVES_SQL = f"""
WITH f AS ({ARCHIVE_FACTS_SQL})
SELECT a.archive_id, a.path, a.instance, a.dump_date, CAST(a.landed_at AS TIMESTAMP) AS landed_at
FROM f a
WHERE EXISTS (SELECT 1 FROM f b WHERE b.instance = a.instance AND b.dump_date > a.dump_date
              AND b.landed_at < a.landed_at)
"""

MEMBERS_SQL = """
WITH m AS (SELECT archive_id, member, max(size_bytes) AS size_bytes FROM archive_members GROUP BY ALL),
n AS (SELECT *, regexp_extract(member, '[^/]*$') AS name FROM m)
SELECT archive_id, member,
       CASE WHEN contains(member, '/') THEN left(member, length(member) - length(name) - 1) ELSE '' END AS folder,
       CASE WHEN contains(name, '.') THEN regexp_extract(name, '^(.*)\\.[^.]*$', 1) ELSE name END AS base_name,
       CASE WHEN contains(name, '.') THEN lower(regexp_extract(name, '[^.]*$')) END AS extension,
       size_bytes
FROM n
"""

ARCHIVE_MEMBERS_SQL = MEMBERS_SQL

ARCHIVE_INVENTORY_SUMMARY_SQL = f"""
WITH f AS ({ARCHIVE_FACTS_SQL}), m AS ({MEMBERS_SQL}),
pa AS (SELECT archive_id, count(*) AS members, count(*) FILTER (WHERE extension = 'dat') AS data_members
       FROM m GROUP BY archive_id)
SELECT app, version, count(*) AS archives, CAST(coalesce(sum(members), 0) AS BIGINT) AS members,
       CAST(coalesce(sum(data_members), 0) AS BIGINT) AS data_members, CAST(sum(size_bytes) AS BIGINT) AS listed_bytes
FROM f LEFT JOIN pa USING (archive_id) GROUP BY app, version
"""

INSTANCE_VERSION_TIMELINE_SQL = f"""
WITH f AS ({ARCHIVE_FACTS_SQL}), g AS (
  SELECT instance, archive_id, dump_date, version,
         lag(version) OVER (PARTITION BY instance ORDER BY dump_date, landed_at, archive_id) AS previous_version
  FROM f WHERE version IS NOT NULL)
SELECT *, coalesce(previous_version IS NOT NULL AND previous_version <> version, false) AS upgraded FROM g
"""

STALE_INSTANCES_SQL = f"""
WITH f AS (SELECT * FROM ({ARCHIVE_FACTS_SQL}) WHERE version IS NOT NULL),
last AS (SELECT * FROM f QUALIFY row_number() OVER (
    PARTITION BY instance ORDER BY dump_date DESC, landed_at DESC, archive_id DESC) = 1)
SELECT instance, archive_id, dump_date, version, CAST(age AS INTEGER) AS age_days
FROM (SELECT *, (SELECT CAST(max(landed_at) AS DATE) FROM dump_archives) - dump_date AS age FROM last)
WHERE age > 30
"""

SIDECAR_FILTER_SQL = f"""
SELECT archive_id, member, folder, lower(base_name) AS table_name FROM ({MEMBERS_SQL}) WHERE extension = 'json'
"""

MEMBER_PAIRING_CHECK_SQL = f"""
WITH t AS (SELECT archive_id, member, folder, lower(base_name) AS stem, extension
           FROM ({MEMBERS_SQL}) WHERE extension IN ('json', 'dat'))
SELECT a.archive_id, a.member, CASE WHEN a.extension = 'json' THEN 'no_data' ELSE 'no_sidecar' END AS problem
FROM t a WHERE NOT EXISTS (SELECT 1 FROM t b WHERE b.archive_id = a.archive_id AND b.folder = a.folder
                           AND b.stem = a.stem AND b.extension <> a.extension)
"""
