"""Parent tables and the relational catalog they may already live in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftload.sources.landing import Landing

SYSTEM_SCHEMAS = ("pg_catalog", "information_schema")


def parent_columns_spec(landing: Landing) -> DataFrame:
    """Parent table columns, one row per (table, position), names lower-cased."""
    return landing.parent_specs.dropDuplicates(["table_name", "pos"]).select(
        F.lower("table_name").alias("table_name"),
        F.col("pos").cast("int").alias("pos"),
        F.lower(F.trim("column_name")).alias("column_name"),
        F.lower(F.trim("column_type")).alias("column_type"),
    )


def parent_tables(landing: Landing) -> DataFrame:
    """Names of the parent tables."""
    return parent_columns_spec(landing).select("table_name").distinct()


def root_tables(landing: Landing) -> DataFrame:
    """Catalog tables that can act as parents.

    Ordinary or partitioned tables outside the system schemas that are neither
    partitions nor children of another table. The same name in two schemas is
    one parent.
    """
    cat = landing.catalog
    return (
        cat.filter(
            F.col("relkind").isin("r", "p")
            & ~F.col("schema_name").isin(*SYSTEM_SCHEMAS)
            & ~F.col("schema_name").startswith("pg_toast")
            & ~F.col("is_partition")
            & F.col("inherits_from").isNull()
        )
        .select("relation_name")
        .distinct()
    )


ROOT_TABLES_SQL = """
SELECT DISTINCT relation_name FROM catalog_relations
WHERE relkind IN ('r', 'p') AND schema_name NOT IN ('pg_catalog', 'information_schema')
  AND NOT starts_with(schema_name, 'pg_toast') AND NOT is_partition AND inherits_from IS NULL
"""
