import os

import pytest

from driftload.operators import archives, catalog, parse
from driftload.sources.landing import read_landing
from tests.helpers import assert_same, duck_rows, spark_rows

CASES = [
    ("version_tag", archives.version_tag, archives.VERSION_TAG_SQL),
    ("dialect_select", archives.dialect_select, archives.DIALECT_SELECT_SQL),
    ("archive_scan", archives.archive_scan, archives.ARCHIVE_SCAN_SQL),
    ("archive_name_rejects", archives.archive_name_rejects, archives.ARCHIVE_NAME_REJECTS_SQL),
    ("duplicate_archives", archives.duplicate_archives, archives.DUPLICATE_ARCHIVES_SQL),
    ("late_archives", archives.late_archives, archives.LATE_ARCHIVES_SQL),
    ("archive_members", archives.expanded_members, archives.ARCHIVE_MEMBERS_SQL),
    ("archive_inventory_summary", archives.archive_inventory_summary, archives.ARCHIVE_INVENTORY_SUMMARY_SQL),
    ("instance_version_timeline", archives.instance_version_timeline, archives.INSTANCE_VERSION_TIMELINE_SQL),
    ("stale_instances", archives.stale_instances, archives.STALE_INSTANCES_SQL),
    ("sidecar_filter", archives.sidecar_filter, archives.SIDECAR_FILTER_SQL),
    ("member_pairing_check", archives.member_pairing_check, archives.MEMBER_PAIRING_CHECK_SQL),
    ("root_tables", catalog.root_tables, catalog.ROOT_TABLES_SQL),
    ("dump_scan", parse.dump_scan, parse.DUMP_SCAN_SQL),
    ("encoding_anomalies", parse.encoding_anomalies, parse.ENCODING_ANOMALIES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,op,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, scale, name, op, sql):
    folder = os.path.join(data_dir, scale)
    df = op(read_landing(spark, folder))
    assert_same(spark_rows(df), duck_rows(folder, sql, df.columns))


def test_version_rules(spark):
    from pyspark.sql import functions as F

    from driftload.functions import names

    paths = [
        "/landing/2026-01-01/a/lms_v3.zip",
        "/landing/2026-01-01/a/my_lms_v2.zip",
        "/landing/2026-01-01/a/app_v1.2.zip",
        "/landing/2026-01-01/a/lms_V3.zip",
        "/landing/2026-01-01/a/lms_01.zip",
        "/landing/2026-01-01/a/lms.zip",
        "/landing/2026-01-01/a/films_v1.zip",
        "/landing/2026-01-01/a/LMS_v1.zip",
    ]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    got = df.select(
        names.app_token(F.col("path")).alias("app"),
        names.version_token(F.col("path")).alias("version"),
        names.dialect_of(F.col("path")).alias("dialect"),
    ).collect()
    assert [(r.app, r.version, r.dialect) for r in got] == [
        ("lms", "v3", "mssql"),
        ("my", "lms", "mssql"),
        ("app", "v1", "mysql"),
        ("lms", "v3", "mssql"),
        ("lms", "01", "mssql"),
        ("lms", None, "mssql"),
        ("films", "v1", "mssql"),
        ("LMS", "v1", "mysql"),
    ]


def test_member_parts(spark):
    from pyspark.sql import functions as F

    from driftload.functions import names

    members = ["users.json", "old/users.json", "users.v2.json", "users.JSON", "README", "a/b/c.DAT"]
    df = spark.createDataFrame([(m,) for m in members], "m string")
    got = df.select(
        names.member_folder(F.col("m")).alias("folder"),
        names.member_base_name(F.col("m")).alias("base"),
        names.member_extension(F.col("m")).alias("ext"),
    ).collect()
    assert [(r.folder, r.base, r.ext) for r in got] == [
        ("", "users", "json"),
        ("old", "users", "json"),
        ("", "users.v2", "json"),
        ("", "users", "json"),
        ("", "README", None),
        ("a/b", "c", "dat"),
    ]
