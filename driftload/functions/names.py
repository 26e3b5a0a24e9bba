"""Column expressions that derive names from landing paths and member paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def file_name(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(path, "/", -1)


def app_token(path: Column) -> Column:
    """First '_' token of the file name up to its first '.', case kept."""
    stem = F.substring_index(file_name(path), ".", 1)
    return F.get(F.split(stem, "_"), 0)


def version_token(path: Column) -> Column:
    """Second '_' token of the file name up to its first '.', lower-cased.

    ``lms_v3.zip`` gives ``v3``, ``my_lms_v2.zip`` gives ``lms``, ``app_v1.2.zip``
    gives ``v1`` and ``lms.zip`` gives null: such an archive has no version and is
    rejected.
    """
    stem = F.substring_index(file_name(path), ".", 1)
    return F.lower(F.get(F.split(stem, "_"), 1))


def dialect_of(path: Column) -> Column:
    """Source SQL dialect of an archive: SQL Server when its file name contains
    the lower-case substring ``lms`` (case-sensitive), MySQL otherwise."""
    return F.when(file_name(path).contains("lms"), F.lit("mssql")).otherwise(F.lit("mysql"))


def landing_instance(path: Column) -> Column:
    """Instance folder of a landing path ``/landing/<dump date>/<instance>/<file>``."""
    return F.element_at(F.split(path, "/"), -2)


def landing_dump_date(path: Column) -> Column:
    """Dump date of a landing path ``/landing/<dump date>/<instance>/<file>``."""
    return F.try_to_date(F.element_at(F.split(path, "/"), -3), "yyyy-MM-dd")


def member_folder(member: Column) -> Column:
    """Folder of a ZIP member: everything before its last '/', '' at the root."""
    name = F.substring_index(member, "/", -1)
    return F.when(member.contains("/"), F.left(member, F.length(member) - F.length(name) - 1)).otherwise(
        F.lit("")
    )


def member_name(member: Column) -> Column:
    """File name of a ZIP member, without its folder."""
    return F.substring_index(member, "/", -1)


def member_base_name(member: Column) -> Column:
    """Member name up to its last '.', or the whole name when it has no '.'."""
    name = member_name(member)
    ext = F.substring_index(name, ".", -1)
    return F.when(name.contains("."), F.left(name, F.length(name) - F.length(ext) - 1)).otherwise(name)


def member_extension(member: Column) -> Column:
    """Lower-case part of the member name after its last '.', null without a '.'."""
    name = member_name(member)
    return F.when(name.contains("."), F.lower(F.substring_index(name, ".", -1)))
