"""Shared helpers: compare Spark results with DuckDB or Python results as multisets."""

from __future__ import annotations

import datetime
import decimal
import os
from collections import Counter

import duckdb

LANDING_TABLES = (
    "dump_archives",
    "archive_members",
    "sidecar_files",
    "dump_lines",
    "type_map_files",
    "parent_specs",
    "catalog_relations",
)


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    return v


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return Counter(tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def duck_rows(folder: str, sql: str, columns):
    con = duckdb.connect()
    for t in LANDING_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return Counter(tuple(norm(r[i]) for i in idx) for r in rows)


def assert_same(got: Counter, want: Counter):
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing)[:5]} extra {list(extra)[:5]}"
