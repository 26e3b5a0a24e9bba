"""Schema operators: declared sidecar schemas, dialect type maps, the list of
loads and the resolved schema of every version table.

All inputs are small metadata (one row per sidecar column), so the joins here
are shuffles that adaptive execution turns into broadcasts once it has seen the
sizes; only the type maps and parent specs, which never grow, are broadcast
explicitly.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftload.functions.text import DumpFormat
from driftload.functions.types import is_known_type
from driftload.operators import archives as arc
from driftload.operators.catalog import parent_columns_spec, parent_tables
from driftload.sources.landing import Landing

# Characters removed from sidecars and type maps before they are parsed.
STRIPPED_CHARS = "\r\t\n"


def _cleaned(text):
    return F.lower(F.translate(text, STRIPPED_CHARS, ""))


def _sidecar_elements(cleaned, fmt: DumpFormat):
    """The list elements of a strictly valid sidecar, else null.

    Valid means strict JSON (no single quotes, nothing truncated, nothing after
    the closing bracket): a list whose elements are objects with string values
    under the two keys of the format.
    """
    parsed = F.try_parse_json(cleaned)
    elements = F.try_variant_get(parsed, "$", "array<variant>")
    # The parser ignores what follows the first value. Within a list and within an object
    # such text is an error or a second element.
    in_list = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), cleaned, F.lit("]"))), "$", "array<variant>")
    in_object = F.try_parse_json(F.concat(F.lit('{"list":'), cleaned, F.lit("}")))
    alone = (F.size(in_list) == 1) & in_object.isNotNull()
    is_text = "schema_of_variant(variant_get(e, '{0}')) = 'STRING'"
    all_text = F.expr(
        f"forall(try_variant_get(try_parse_json(c), '$', 'array<variant>'),"
        f" e -> coalesce({is_text.format(_key(fmt.name_key))} AND {is_text.format(_key(fmt.type_key))}, false))"
    )
    trimmed = F.trim(cleaned)
    valid = trimmed.startswith("[") & trimmed.endswith("]") & elements.isNotNull() & alone
    return elements, valid, all_text


def _key(name: str) -> str:
    """The path of a key in lower-cased JSON."""
    if not re.fullmatch(r"[\w .-]+", name):
        raise ValueError(f"unsupported key of a sidecar: {name!r}")
    return f'$["{name.lower()}"]'


def _unique_sidecars(sidecars: DataFrame, fmt: DumpFormat) -> DataFrame:
    """One text per (archive, member): a readable copy wins over an unreadable one."""
    cleaned = _cleaned(F.col("content"))
    elements, valid, all_text = _sidecar_elements(F.col("c"), fmt)
    scored = (
        sidecars.select("archive_id", "member", "content", cleaned.alias("c"))
        .select("archive_id", "member", "content", "c", F.coalesce(valid & all_text, F.lit(False)).alias("ok"))
    )
    return scored.groupBy("archive_id", "member").agg(
        F.max_by("c", F.struct("ok", F.length("c"), "c")).alias("c"),
    )


def sidecar_scan(landing: Landing) -> DataFrame:
    """Declared columns of every sidecar, in order, names and types lower-cased.

    Anything that is not a strictly valid list of column objects yields no rows.
    """
    if landing.formats is None:
        return _declared_columns(landing.sidecars, DumpFormat())
    sidecars = arc.with_app(landing.sidecars, landing)
    parts = [_declared_columns(sidecars.filter(apps), fmt) for fmt, apps in landing.formats.distinct("name_key", "type_key")]
    return reduce(DataFrame.unionByName, parts)


def _declared_columns(sidecars: DataFrame, fmt: DumpFormat) -> DataFrame:
    elements, valid, all_text = _sidecar_elements(F.col("c"), fmt)
    parsed = _unique_sidecars(sidecars, fmt).select(
        "archive_id", "member", F.when(valid & all_text, elements).alias("elements")
    )
    return parsed.select("archive_id", "member", F.posexplode("elements").alias("p", "e")).select(
        "archive_id",
        "member",
        (F.col("p") + 1).cast("int").alias("pos"),
        F.trim(F.variant_get("e", _key(fmt.name_key), "string")).alias("column_name"),
        F.trim(F.variant_get("e", _key(fmt.type_key), "string")).alias("column_type"),
    )


def type_map_scan(landing: Landing) -> DataFrame:
    """Per-dialect map from source SQL type to Spark type.

    Keys are compared after lower-casing; when two keys become equal the later
    one in the text wins.
    """
    parsed = landing.type_maps.select(
        F.lower(F.trim("dialect")).alias("dialect"), F.from_json(_cleaned(F.col("content")), "map<string,string>").alias("m")
    )
    entries = parsed.select("dialect", F.posexplode("m").alias("p", "source_type", "target_type"))
    return entries.groupBy("dialect", "source_type").agg(F.max_by("target_type", "p").alias("target_type"))


def column_last_wins(landing: Landing) -> DataFrame:
    """One row per sidecar column name: the last listed type, the first position."""
    return (
        sidecar_scan(landing)
        .groupBy("archive_id", "member", "column_name")
        .agg(
            F.max_by("column_type", "pos").alias("column_type"),
            F.min("pos").alias("pos"),
            F.count(F.lit(1)).cast("int").alias("listed"),
        )
    )


def type_map_join(landing: Landing) -> DataFrame:
    """Every sidecar column's declared type translated through its dialect map.

    Lookup is an exact match on the whole lower-case type, so ``nvarchar(50)``
    does not match ``nvarchar``; unmapped types are kept as written.
    """
    dialects = arc.dialect_select(landing).select("archive_id", "dialect")
    tmap = F.broadcast(type_map_scan(landing))
    cols = column_last_wins(landing).withColumnRenamed("column_type", "source_type")
    joined = cols.join(dialects, "archive_id", "left").join(tmap, ["dialect", "source_type"], "left")
    return joined.select(
        "archive_id",
        "member",
        "column_name",
        "source_type",
        "dialect",
        F.coalesce("target_type", "source_type").alias("target_type"),
        F.col("target_type").isNotNull().alias("mapped"),
        "pos",
    )


def binary_column_filter(landing: Landing) -> DataFrame:
    """Sidecar columns dropped because their mapped type is binary."""
    return (
        type_map_join(landing)
        .filter(F.col("target_type") == "binary")
        .select("archive_id", "member", "column_name", "source_type")
    )


def _sidecars_of_accepted(landing: Landing) -> DataFrame:
    accepted = arc.accepted_archives(landing).select("archive_id", "path", "version", "dialect")
    return arc.sidecar_filter(landing).join(accepted, "archive_id")


def active_table_filter(landing: Landing) -> DataFrame:
    """Sidecars of accepted archives whose table has a parent."""
    parents = F.broadcast(parent_tables(landing))
    return _sidecars_of_accepted(landing).join(parents, "table_name", "left_semi").select(
        "archive_id", "member", "table_name"
    )


def unregistered_tables(landing: Landing) -> DataFrame:
    """Sidecars of accepted archives skipped because their table has no parent."""
    parents = F.broadcast(parent_tables(landing))
    return _sidecars_of_accepted(landing).join(parents, "table_name", "left_anti").select(
        "archive_id", "member", "table_name"
    )


def ingest_manifest(landing: Landing) -> DataFrame:
    """The list of loads: one per registered sidecar of an accepted archive.

    The data member is the data file (``.dat`` unless the format says otherwise) of the same archive and folder whose
    base name equals the sidecar's ignoring case (the smallest name if several).
    """
    parents = F.broadcast(parent_tables(landing))
    sidecars = _sidecars_of_accepted(landing).join(parents, "table_name", "left_semi")
    data = (
        arc.members_of_kind(landing, "data_extension")
        .groupBy("archive_id", "folder", F.lower("base_name").alias("table_name"))
        .agg(F.min("member").alias("data_member"))
    )
    return sidecars.join(data, ["archive_id", "folder", "table_name"], "left").select(
        "archive_id",
        "member",
        "data_member",
        "path",
        "table_name",
        F.col("version").alias("src_version"),
        "dialect",
        F.concat_ws("_", "version", "table_name").alias("version_table"),
    )


def parent_columns(landing: Landing) -> DataFrame:
    """Every load with the columns of its parent table."""
    spec = F.broadcast(parent_columns_spec(landing))
    return ingest_manifest(landing).join(spec, "table_name").select(
        "archive_id", "member", "table_name", "column_name", "column_type", "pos"
    )


def version_only_columns(
    landing: Landing, manifest: DataFrame | None = None, columns: DataFrame | None = None
) -> DataFrame:
    """Schema drift: for each load, the mapped sidecar columns its parent lacks."""
    manifest = ingest_manifest(landing) if manifest is None else manifest
    spec = F.broadcast(parent_columns_spec(landing).select("table_name", "column_name"))
    columns = type_map_join(landing) if columns is None else columns
    cols = columns.filter(F.col("target_type") != "binary")
    return (
        manifest.select("archive_id", "member", "table_name", "src_version")
        .join(cols, ["archive_id", "member"])
        .join(spec, ["table_name", "column_name"], "left_anti")
        .select("archive_id", "member", "table_name", "src_version", "column_name", "target_type", "pos")
    )


def resolved_version_schema(
    landing: Landing, manifest: DataFrame | None = None, columns: DataFrame | None = None
) -> DataFrame:
    """Each load's own column list: parent columns first, then its own extras.

    Parent columns keep the parent's order and types whatever the sidecar says;
    version-only columns follow in sidecar order with their mapped types. Loads
    whose sidecar declares nothing readable have no schema.
    """
    manifest = ingest_manifest(landing) if manifest is None else manifest
    columns = type_map_join(landing) if columns is None else columns
    spec = parent_columns_spec(landing)
    declared = columns.select("archive_id", "member").distinct()
    loads = manifest.join(declared, ["archive_id", "member"], "left_semi").select(
        "archive_id", "member", "table_name"
    )
    width = spec.groupBy("table_name").agg(F.count(F.lit(1)).cast("int").alias("k"))
    inherited = loads.join(F.broadcast(spec), "table_name").select(
        "archive_id", "member", "pos", "column_name", F.col("column_type").alias("spark_type")
    )
    order = Window.partitionBy("archive_id", "member").orderBy("pos", "column_name")
    extras = (
        version_only_columns(landing, manifest, columns)
        .join(F.broadcast(width), "table_name", "left")
        .select(
            "archive_id",
            "member",
            (F.coalesce("k", F.lit(0)) + F.row_number().over(order)).cast("int").alias("pos"),
            "column_name",
            F.col("target_type").alias("spark_type"),
        )
    )
    return inherited.unionByName(extras).withColumn("known", is_known_type(F.col("spark_type")))


def version_table_create(
    landing: Landing,
    manifest: DataFrame | None = None,
    resolved: DataFrame | None = None,
    by_landing: bool = False,
) -> DataFrame:
    """The full schema of every version table, fixed by its first usable load.

    A load is usable when its sidecar declares at least one column and every
    resolved type is known; the first one by (archive path, member) defines the
    table. Version tables without a usable load get no schema.
    """
    manifest = ingest_manifest(landing) if manifest is None else manifest
    resolved = resolved_version_schema(landing, manifest) if resolved is None else resolved
    usable = resolved.groupBy("archive_id", "member").agg(F.bool_and("known").alias("usable")).filter("usable")
    candidates = manifest.join(usable, ["archive_id", "member"], "left_semi")
    if by_landing:
        landed = arc.distinct_archives(landing).select("archive_id", "landed_at")
        candidates = candidates.join(landed, "archive_id", "left")
        order = F.struct("landed_at", "path", "member")
    else:
        order = F.struct("path", "member")
    defining = (
        candidates.groupBy("version_table", "table_name", "src_version")
        .agg(F.min_by(F.struct("archive_id", "member"), order).alias("d"))
        .select("version_table", "table_name", "src_version", "d.archive_id", "d.member")
    )
    return defining.join(resolved, ["archive_id", "member"]).select(
        "version_table",
        "table_name",
        "src_version",
        "pos",
        "column_name",
        F.regexp_replace("spark_type", r"^n((var)?char\()", "$1").alias("spark_type"),
    )


def schema_drift_matrix(landing: Landing) -> DataFrame:
    """For every table column, the versions that declare it and in how many archives."""
    manifest = ingest_manifest(landing)
    resolved = resolved_version_schema(landing, manifest)
    spec = parent_columns_spec(landing).select("table_name", "column_name", F.lit(True).alias("in_parent"))
    return (
        resolved.join(manifest.select("archive_id", "member", "table_name", "src_version"), ["archive_id", "member"])
        .groupBy("table_name", "column_name")
        .agg(
            F.array_sort(F.collect_set("src_version")).alias("versions"),
            F.count_distinct("archive_id").alias("archives"),
        )
        .join(F.broadcast(spec), ["table_name", "column_name"], "left")
        .select("table_name", "column_name", "versions", "archives", F.coalesce("in_parent", F.lit(False)).alias("in_parent"))
    )


def type_conflicts(landing: Landing) -> DataFrame:
    """Version-only columns whose resolved type differs between loads."""
    return (
        version_only_columns(landing)
        .groupBy("table_name", "column_name")
        .agg(
            F.array_sort(F.collect_set("target_type")).alias("types"),
            F.array_sort(F.collect_set("src_version")).alias("versions"),
        )
        .filter(F.size("types") > 1)
    )
