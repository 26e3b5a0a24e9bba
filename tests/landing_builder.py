"""A small landing store built in memory; every name and value is made up for the tests."""

from __future__ import annotations

import datetime
import json

from driftload.sources.landing import Landing

MSSQL_MAP = {"bit": "boolean", "int": "int", "nvarchar": "string", "datetime": "timestamp_ntz", "varbinary": "binary"}

PARENTS = [
    ("users", 1, "user_id", "string"),
    ("users", 2, "instancecode", "string"),
    ("users", 3, "email", "string"),
]


def sidecar(cols):
    return json.dumps([{"column_name": n, "column_type": t} for n, t in cols])


def build(spark, archives) -> Landing:
    """archives: list of (archive_id, path, landed_at, {member: text or list of byte lines})."""
    arch, members, sidecars, lines = [], [], [], []
    for aid, path, landed, content in archives:
        arch.append((aid, path, 1000, landed))
        for member, body in content.items():
            size = len(body) if isinstance(body, str) else sum(len(x) + 1 for x in body)
            members.append((aid, member, size, size, None))
            if isinstance(body, str):
                sidecars.append((aid, member, body))
            else:
                lines += [(aid, member, i + 1, raw) for i, raw in enumerate(body)]
    return Landing(
        archives=spark.createDataFrame(arch, "archive_id bigint, path string, size_bytes bigint, landed_at timestamp"),
        members=spark.createDataFrame(
            members, "archive_id bigint, member string, size_bytes bigint, packed_bytes bigint, modified_at timestamp"
        ),
        sidecars=spark.createDataFrame(sidecars, "archive_id bigint, member string, content string"),
        lines=spark.createDataFrame(lines, "archive_id bigint, member string, line_no bigint, raw binary"),
        type_maps=spark.createDataFrame(
            [("mssql", "m.json", json.dumps(MSSQL_MAP)), ("mysql", "y.json", json.dumps({"int": "int"}))],
            "dialect string, file_name string, content string",
        ),
        parent_specs=spark.createDataFrame(PARENTS, "table_name string, pos int, column_name string, column_type string"),
    )


def sample(spark) -> Landing:
    d = datetime.datetime
    v1_cols = [("user_id", "int"), ("instancecode", "nvarchar"), ("email", "nvarchar"), ("is_active", "bit")]
    v2_cols = v1_cols + [("tier", "int"), ("avatar", "varbinary")]
    return build(
        spark,
        [
            (1, "/landing/2026-01-01/amer/lms_v1.zip", d(2026, 1, 1), {
                "users.json": sidecar(v1_cols),
                "users.dat": [b"user_id|instancecode|email|is_active", b"1|amer|a@x|1", b"2|amer|NULL|0"],
                "audit_log.json": sidecar([("x", "int")]),
                "audit_log.dat": [b"x", b"1"],
            }),
            (2, "/landing/2026-02-01/amer/lms_v2.zip", d(2026, 2, 1), {
                "users.json": sidecar(v2_cols),
                "users.dat": [b"TIER|IS_ACTIVE|EMAIL|INSTANCECODE|USER_ID", b"3|1|a@x|amer|1", b" 2|1|`b|c`|amer|3"],
            }),
            (3, "/landing/2026-03-01/amer/lms_v2.zip", d(2026, 3, 1), {
                "users.json": sidecar(v2_cols),
                "users.dat": [b"user_id|instancecode|email|is_active|tier", b"4|amer|d@x|1|n/a"],
            }),
            (4, "/landing/2026-03-05/amer/lms.zip", d(2026, 3, 5), {
                "users.json": sidecar(v1_cols),
                "users.dat": [b"user_id|instancecode|email|is_active", b"9|amer|z@x|1"],
            }),
            (5, "/landing/2026-04-01/amer/lms_v2.zip", d(2026, 4, 1), {
                "users.json": sidecar(v2_cols),
                "users.dat": [b"user_id|instancecode|email|is_active|tier"],
            }),
        ],
    )
