"""The landing store: dump archives as a landing system lists them.

A landing folder holds one Parquet table per listing:

* ``dump_archives``   one row per ZIP file (id, landing path, size, landing time)
* ``archive_members`` one row per entry of a ZIP's central directory
* ``sidecar_files``   the text of every ``*.json`` member (declared table schemas)
* ``dump_lines``      the data members, one row per physical line (bytes, no LF)
* ``type_map_files``  per-dialect JSON maps from source SQL types to Spark types
* ``parent_specs``    the parent tables and their columns
* ``catalog_relations`` an existing relational catalog (tables, views, partitions)

``driftload.sources.zipdump`` builds the same tables from a folder of real ZIP files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from driftload.functions.text import DumpFormats

LANDING_TABLES = (
    "dump_archives",
    "archive_members",
    "sidecar_files",
    "dump_lines",
    "type_map_files",
    "parent_specs",
    "catalog_relations",
)


@dataclass(frozen=True)
class Landing:
    """The landing tables as DataFrames. Every operator takes this bundle.

    ``formats`` is given where applications write their dumps differently, and
    ``unreadable`` (archive_id, member, error) lists files that could not be read: whole
    archives (member is null) and members. Loads of unreadable data members fail.
    """

    archives: DataFrame
    members: DataFrame
    sidecars: DataFrame
    lines: DataFrame
    type_maps: DataFrame
    parent_specs: DataFrame
    catalog: DataFrame | None = None
    unreadable: DataFrame | None = None
    formats: DumpFormats | None = None

    def tables(self) -> list[DataFrame]:
        return [x for x in self.__dict__.values() if isinstance(x, DataFrame)]

    def replace(self, **changes) -> "Landing":
        fields = dict(self.__dict__)
        fields.update(changes)
        return Landing(**fields)


def read_landing(spark: SparkSession, folder: str) -> Landing:
    """Read the landing tables stored as ``<folder>/<table>.parquet``."""

    def table(name: str) -> DataFrame:
        return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")

    return Landing(
        archives=table("dump_archives"),
        members=table("archive_members"),
        sidecars=table("sidecar_files"),
        lines=table("dump_lines"),
        type_maps=table("type_map_files"),
        parent_specs=table("parent_specs"),
        catalog=table("catalog_relations"),
    )
