"""Per-load operators: bind headers to version tables, check values, decide loads.

A load is one sidecar of an accepted archive whose table has a parent, paired
with its data member. It succeeds only when its own schema is usable, its data
member exists, its header binds cleanly to the version table, the member parses,
every record has the header's width and every value converts. Everything here is
decided with column expressions over the parsed records; only the version-table
schemas (a few hundred rows at most) are collected, to build the per-type checks.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftload.functions.text import DumpFormat
from driftload.session import BROADCAST_ROW_LIMIT, materialise
from driftload.functions.types import is_valid_text
from driftload.operators import parse, schemas
from driftload.sources.landing import Landing

# Columns of checked (and staged) records; staging is partitioned by version_table.
CHECKED_SCHEMA = (
    "archive_id bigint, member string, data_member string, record_no bigint, fields array<string>, "
    "count_ok boolean, value_ok boolean, bad_slots array<int>, version_table string"
)

LOAD_KEYS = ["archive_id", "member"]


def _sorted_values(pairs: Column) -> Column:
    """Values of an array of (index, value) structs, ordered by index."""
    return F.transform(F.array_sort(pairs), lambda s: s["v"])


class LoadPlan:
    """All per-load facts of one landing store, built lazily as DataFrames."""

    def __init__(
        self,
        landing: Landing,
        fmt: DumpFormat = DumpFormat(),
        layout: parse.ScanLayout = parse.ScanLayout(),
        manifest: DataFrame | None = None,
        version_schema: DataFrame | None = None,
        materialised: bool = True,
        by_landing: bool = False,
    ):
        self.landing = landing
        self.fmt = fmt
        self.layout = layout
        self._manifest = manifest
        self._version_schema = version_schema
        self.materialised = materialised
        self.by_landing = by_landing

    def prepare(self) -> "LoadPlan":
        """Compute the shared metadata, running independent pieces concurrently.

        Each piece is a handful of small Spark jobs; submitting independent ones
        from separate threads lets the scheduler overlap them instead of leaving
        most cores idle between tiny stages.
        """

        def run(*names):
            with ThreadPoolExecutor(max_workers=len(names)) as pool:
                for f in [pool.submit(getattr, self, n) for n in names]:
                    f.result()

        run("manifest", "sidecar_columns", "member_headers")
        run("resolved", "manifest_rows")
        run("version_schema", "parsed")
        run("version_schema_rows", "load_meta")
        return self

    def _keep(self, df: DataFrame) -> DataFrame:
        """Checkpoint a small metadata table that several plans reuse."""
        return materialise(df) if self.materialised else df

    # ---- schemas -------------------------------------------------------
    @cached_property
    def manifest(self) -> DataFrame:
        if self._manifest is not None:
            return self._manifest
        return self._keep(schemas.ingest_manifest(self.landing))

    @cached_property
    def sidecar_columns(self) -> DataFrame:
        """Every sidecar column with its mapped type and first position."""
        return self._keep(schemas.type_map_join(self.landing))

    @cached_property
    def resolved(self) -> DataFrame:
        return self._keep(schemas.resolved_version_schema(self.landing, self.manifest, self.sidecar_columns))

    @cached_property
    def version_schema(self) -> DataFrame:
        if self._version_schema is not None:
            return self._version_schema
        return self._keep(
            schemas.version_table_create(self.landing, self.manifest, self.resolved, self.by_landing)
        )

    @cached_property
    def version_schema_rows(self) -> list:
        """The version-table schemas on the driver (tiny: tables x columns)."""
        return self.version_schema.orderBy("version_table", "pos").collect()

    @cached_property
    def column_types(self) -> list[str]:
        return sorted({r.spark_type for r in self.version_schema_rows})

    @cached_property
    def own_schema_usable(self) -> DataFrame:
        return self.resolved.groupBy(*LOAD_KEYS).agg(F.bool_and("known").alias("own_usable"))

    # ---- headers ------------------------------------------------------
    @cached_property
    def member_headers(self) -> DataFrame:
        return self._keep(parse.member_headers(self.landing, self.fmt))

    @cached_property
    def parsed(self) -> parse.ParsedMembers:
        return parse.parse_members(self.landing, self.fmt, self.layout, self.member_headers)

    @cached_property
    def ignored_names(self) -> DataFrame:
        """Per load, header names whose type in the load's own sidecar maps to binary."""
        return self.sidecar_columns.filter(F.col("target_type") == "binary").select(*LOAD_KEYS, "column_name").distinct()

    @cached_property
    def load_arrays(self) -> DataFrame:
        """One row per load with its header, version-table columns and ignored names as arrays."""
        headers = self.member_headers.select(
            "archive_id", F.col("member").alias("data_member"), F.col("columns").alias("header")
        )
        table_cols = self.version_schema.groupBy("version_table").agg(
            F.array_sort(
                F.collect_list(F.struct("pos", F.col("column_name").alias("name"), F.col("spark_type").alias("type")))
            ).alias("table_cols")
        )
        ignored = self.ignored_names.groupBy(*LOAD_KEYS).agg(F.collect_set("column_name").alias("ignored"))
        small = self.small
        manifest = self.manifest.withColumn("readable", F.lit(True))
        if self.landing.unreadable is not None:
            broken = self.landing.unreadable.select("archive_id", F.col("member").alias("data_member"), F.lit(True).alias("broken"))
            manifest = self.manifest.join(broken.distinct(), ["archive_id", "data_member"], "left").withColumn(
                "readable", F.col("broken").isNull()
            )
        return (
            manifest.join(small(headers), ["archive_id", "data_member"], "left")
            .join(small(table_cols), "version_table", "left")
            .join(small(ignored), LOAD_KEYS, "left")
            .join(small(self.own_schema_usable), LOAD_KEYS, "left")
            .withColumn("ignored", F.coalesce("ignored", F.array().cast("array<string>")))
        )

    def small(self, df: DataFrame) -> DataFrame:
        """Broadcast a per-load (or per-table, per-member) table when the load count is bounded.

        Such tables have at most one row per load, version table or member of a
        registered archive, so the manifest's size bounds them.
        """
        return F.broadcast(df) if self.manifest_rows <= BROADCAST_ROW_LIMIT else df

    @cached_property
    def manifest_rows(self) -> int:
        rows = getattr(self.manifest, "known_rows", None)
        return rows if rows is not None else self.manifest.count()

    @cached_property
    def header_bind(self) -> DataFrame:
        """Header names and version-table columns of every load, bound by name."""
        a = self.load_arrays.filter(
            F.col("data_member").isNotNull() & F.col("table_cols").isNotNull() & F.col("header").isNotNull()
        )
        names = F.array_distinct(F.concat("header", F.col("table_cols.name")))
        return a.select(*LOAD_KEYS, "header", "table_cols", "ignored", F.explode(names).alias("column_name")).select(
            *LOAD_KEYS,
            "column_name",
            F.when(F.array_position("header", F.col("column_name")) > 0, F.array_position("header", F.col("column_name")))
            .cast("int")
            .alias("header_pos"),
            F.array_contains(F.col("table_cols.name"), F.col("column_name")).alias("in_table"),
            (F.array_contains("header", F.col("column_name")) & F.array_contains("ignored", F.col("column_name"))).alias(
                "ignored"
            ),
        )

    @cached_property
    def header_mismatch(self) -> DataFrame:
        """Per load: unknown header names, repeated header names, missing columns."""
        a = self.load_arrays.filter(
            F.col("data_member").isNotNull() & F.col("table_cols").isNotNull() & F.col("header").isNotNull()
        )
        return a.select(*LOAD_KEYS, *_mismatch_columns())

    @cached_property
    def load_meta(self) -> DataFrame:
        """One row per load with everything needed to check and convert its records.

        ``slot_types``: per header position, the version-table type the field is
        checked against (null when the name is ignored or not a table column).
        ``column_slots``: per version-table column, its header position or null.
        """
        a = self.load_arrays
        header = F.coalesce("header", F.array().cast("array<string>"))
        cols = F.col("table_cols")
        slot_types = F.transform(
            header,
            lambda h: F.when(
                ~F.array_contains("ignored", h), F.element_at(F.filter(cols, lambda c: c["name"] == h), 1)["type"]
            ),
        )
        column_slots = F.transform(
            cols,
            lambda c: F.when(
                (F.array_position(header, c["name"]) > 0) & ~F.coalesce(F.array_contains("ignored", c["name"]), F.lit(False)),
                F.array_position(header, c["name"]).cast("int"),
            ),
        )
        mismatch = _mismatch_columns()
        header_ok = F.size(mismatch[0]) + F.size(mismatch[1]) == 0
        return self._keep(
            a.select(
                "archive_id",
                "member",
                "data_member",
                "path",
                "table_name",
                "src_version",
                "version_table",
                F.coalesce("own_usable", F.lit(False)).alias("own_usable"),
                "readable",
                cols.isNotNull().alias("has_table"),
                F.size(header).alias("width"),
                F.when(cols.isNotNull(), slot_types).alias("slot_types"),
                F.when(cols.isNotNull(), column_slots).alias("column_slots"),
                F.when(cols.isNotNull() & F.col("header").isNotNull(), header_ok).otherwise(F.lit(True)).alias("header_ok"),
            )
        )

    @cached_property
    def bindings(self) -> DataFrame:
        """Load metadata with the parse outcome of each load's data member."""
        status = self.parsed.status.withColumnRenamed("member", "data_member")
        return (
            self.load_meta.join(status, ["archive_id", "data_member"], "left")
            .select(
                "archive_id",
                "member",
                "data_member",
                "path",
                "table_name",
                "src_version",
                "version_table",
                "own_usable",
                "readable",
                "has_table",
                "width",
                "slot_types",
                "column_slots",
                "header_ok",
                F.when(F.col("data_member").isNotNull(), F.coalesce("parses", F.lit(True))).alias("parses"),
                F.when(
                    F.col("data_member").isNotNull() & F.coalesce("parses", F.lit(True)),
                    F.coalesce("records", F.lit(0)).cast("bigint"),
                ).alias("records"),
            )
        )

    # ---- records ------------------------------------------------------
    def _value_flags(self, fields: Column, slot_types: Column) -> Column:
        """Per field: true when the field is non-null, checked and invalid."""
        types = self.column_types

        def invalid(v: Column, t: Column) -> Column:
            check = F.lit(True)
            for name in reversed(types):
                check = F.when(t == name, is_valid_text(v, name)).otherwise(check)
            return v.isNotNull() & t.isNotNull() & ~check

        return F.zip_with(fields, slot_types, invalid)

    @cached_property
    def checked_records(self) -> DataFrame:
        """Every record of every load whose data member parses, with its checks.

        ``count_ok``: the record has as many fields as the header. ``value_ok``:
        every checked field converts (null when the load has no version table).
        ``bad_slots``: 1-based positions of the fields that do not convert.
        """
        loads = self.load_meta.filter(F.col("data_member").isNotNull()).select(
            *LOAD_KEYS, "data_member", "version_table", "has_table", "width", "slot_types"
        )
        records = self.parsed.records.withColumnRenamed("member", "data_member")
        joined = records.join(self.small(loads), ["archive_id", "data_member"])
        flags = self._value_flags(F.col("fields"), F.col("slot_types"))
        count_ok = F.size("fields") == F.col("width")
        bad_slots = F.filter(
            F.transform(flags, lambda f, i: F.when(f, i + 1)), lambda x: x.isNotNull()
        )
        return joined.select(
            *LOAD_KEYS,
            "data_member",
            "version_table",
            "record_no",
            "fields",
            count_ok.alias("count_ok"),
            F.when(F.col("has_table") & count_ok, F.size(bad_slots) == 0).when(F.col("has_table"), F.lit(True)).alias(
                "value_ok"
            ),
            F.when(F.col("has_table") & count_ok, bad_slots).alias("bad_slots"),
        )

    def outcomes(self, checked: DataFrame | None = None) -> DataFrame:
        """Per load: records, bad records, success, the first failed rule and where its table's columns are in the header."""
        checked = self.checked_records if checked is None else checked
        per_load = checked.groupBy(*LOAD_KEYS).agg(
            F.count_if(~F.col("count_ok")).alias("bad_count"),
            F.count_if(F.col("count_ok") & ~F.coalesce("value_ok", F.lit(True))).alias("bad_value"),
        )
        b = self.bindings.join(per_load, LOAD_KEYS, "left")
        bad_count = F.coalesce("bad_count", F.lit(0))
        bad_value = F.coalesce("bad_value", F.lit(0))
        reason = (
            F.when(~F.col("own_usable"), "schema")
            .when(F.col("data_member").isNull(), "no_data_file")
            .when(~F.col("readable"), "unreadable")
            .when(~F.col("header_ok"), "header")
            .when(~F.col("parses"), "parse")
            .when(bad_count > 0, "field_count")
            .when(bad_value > 0, "bad_value")
        )
        return b.select(
            "archive_id",
            "member",
            "data_member",
            "path",
            "table_name",
            "src_version",
            "version_table",
            "records",
            F.when(F.col("records").isNotNull(), (bad_count + bad_value).cast("bigint")).alias("bad_records"),
            reason.alias("reason"),
            reason.isNull().alias("succeeded"),
            F.when(reason.isNull(), F.col("records")).otherwise(F.lit(0)).cast("bigint").alias("rows_loaded"),
            "column_slots",
        )

    def typed_cast(self, checked: DataFrame | None = None) -> DataFrame:
        """Every field value that does not convert to its column's type."""
        checked = self.checked_records if checked is None else checked
        hp = self.load_arrays.select(*LOAD_KEYS, F.posexplode("header").alias("slot", "column_name")).withColumn(
            "slot", (F.col("slot") + 1).cast("int")
        )
        types = self.version_schema.select("version_table", "column_name", "spark_type")
        bad = checked.filter(F.size("bad_slots") > 0).select(
            *LOAD_KEYS, "data_member", "version_table", "record_no", "fields", F.explode("bad_slots").alias("slot")
        )
        return (
            bad.join(hp, LOAD_KEYS + ["slot"])
            .join(types, ["version_table", "column_name"])
            .select(
                "archive_id",
                F.col("data_member").alias("member"),
                "record_no",
                "column_name",
                "spark_type",
                F.element_at("fields", F.col("slot")).alias("value"),
            )
        )

    def quarantine(self, checked: DataFrame | None = None) -> DataFrame:
        """Records that keep their load from succeeding, with the reason."""
        checked = self.checked_records if checked is None else checked
        reason = F.when(~F.col("count_ok"), "field_count").when(~F.coalesce("value_ok", F.lit(True)), "bad_value")
        return (
            checked.select("archive_id", F.col("data_member").alias("member"), "record_no", reason.alias("reason"), "fields")
            .filter(F.col("reason").isNotNull())
        )


def _mismatch_columns() -> list[Column]:
    """unknown, repeated and missing name arrays from header, table_cols and ignored."""
    header = F.coalesce("header", F.array().cast("array<string>"))
    table_names = F.coalesce(F.col("table_cols.name"), F.array().cast("array<string>"))
    unknown = F.array_sort(
        F.array_distinct(
            F.filter(header, lambda h: ~F.array_contains("ignored", h) & ~F.array_contains(table_names, h))
        )
    )
    repeated = F.array_sort(
        F.array_distinct(F.filter(header, lambda h: F.size(F.filter(header, lambda x: x == h)) > 1))
    )
    missing = F.array_sort(F.filter(table_names, lambda n: ~F.array_contains(header, n)))
    return [unknown.alias("unknown"), repeated.alias("repeated"), missing.alias("missing")]


def load_audit_columns(outcomes: DataFrame) -> DataFrame:
    """The audit view of load outcomes."""
    return outcomes.select(
        "archive_id",
        "member",
        "version_table",
        "data_member",
        "table_name",
        "src_version",
        "records",
        "bad_records",
        "rows_loaded",
        F.when(F.col("succeeded"), "loaded").otherwise("failed").alias("status"),
        F.when(~F.col("succeeded"), F.concat(F.lit("load failed: "), F.col("reason"))).alias("error"),
        "reason",
    )
