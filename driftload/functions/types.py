"""Type names: which declared types a version table accepts, and how field text
is checked against and converted to them.

A version table column type is a Spark SQL type name as it appears after the
dialect type maps. Besides Spark's own names, ``char(n)``, ``nchar(n)``,
``varchar(n)`` and ``nvarchar(n)`` are accepted and stored as strings of at most
``n`` characters.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain type names a version table column may have (besides decimal and char types).
SIMPLE_TYPES = (
    "boolean",
    "smallint",
    "int",
    "bigint",
    "float",
    "double",
    "string",
    "date",
    "timestamp",
    "timestamp_ntz",
)

DECIMAL_RE = r"^decimal\(\s*([0-9]+)\s*,\s*([0-9]+)\s*\)$"
CHAR_RE = r"^n?(?:var)?char\(\s*([0-9]+)\s*\)$"

# Text accepted as a boolean, compared case-insensitively.
BOOLEAN_TRUE = ("true", "t", "yes", "y", "on", "1")
BOOLEAN_FALSE = ("false", "f", "no", "n", "off", "0")

INTEGER_RANGES = {
    "smallint": (-32768, 32767),
    "int": (-2147483648, 2147483647),
    "bigint": (-9223372036854775808, 9223372036854775807),
}

# Java patterns of whole values: unlike $, \z does not match before a final line feed.
INTEGER_TEXT = r"^ *[+-]?[0-9]+ *\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
FLOAT_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?\z"


def is_known_type(type_name: Column) -> Column:
    """True when a (lower-case) type name is one a version table accepts."""
    precision = F.regexp_extract(type_name, DECIMAL_RE, 1)
    scale = F.regexp_extract(type_name, DECIMAL_RE, 2)
    length = F.regexp_extract(type_name, CHAR_RE, 1)
    p = (precision).try_cast("int")
    decimal_ok = type_name.rlike(DECIMAL_RE) & p.between(1, 38) & ((scale).try_cast("int") <= p)
    char_ok = type_name.rlike(CHAR_RE) & ((length).try_cast("int") >= 1)
    return F.coalesce(type_name.isin(*SIMPLE_TYPES) | decimal_ok | char_ok, F.lit(False))


def known_type_py(type_name: str | None) -> bool:
    """Python twin of :func:`is_known_type` for schema metadata on the driver."""
    if type_name is None:
        return False
    if type_name in SIMPLE_TYPES:
        return True
    m = re.match(DECIMAL_RE, type_name)
    if m:
        p, s = int(m.group(1)), int(m.group(2))
        return 1 <= p <= 38 and s <= p
    m = re.match(CHAR_RE, type_name)
    return bool(m) and int(m.group(1)) >= 1


def storage_type(type_name: str) -> str:
    """The Spark SQL type a column of this declared type is stored as."""
    m = re.match(DECIMAL_RE, type_name)
    if m:
        return f"decimal({int(m.group(1))},{int(m.group(2))})"
    if re.match(CHAR_RE, type_name):
        return "string"
    return type_name


def char_limit(type_name: str) -> int | None:
    m = re.match(CHAR_RE, type_name)
    return int(m.group(1)) if m else None


def is_valid_text(value: Column, type_name: str) -> Column:
    """True when field text converts to `type_name` (a known type).

    Integers are an optional sign and digits within range, spaces around allowed;
    booleans one of the accepted words in any case; decimals plain (no grouping,
    no exponent) and within precision after rounding to the scale; floats plain
    or with an exponent; dates real ``YYYY-MM-DD``; time stamps a real date with
    an optional ``HH:MM:SS`` and up to six fraction digits; strings always, but
    length-limited char types at most their length. '' is only a valid string.
    Only integers may have spaces around.
    """
    stored = storage_type(type_name)
    if type_name in INTEGER_RANGES:
        lo, hi = INTEGER_RANGES[type_name]
        number = (F.trim(value)).try_cast("decimal(38,0)")
        return value.rlike(INTEGER_TEXT) & number.between(lo, hi)
    if type_name == "boolean":
        return F.lower(value).isin(*BOOLEAN_TRUE, *BOOLEAN_FALSE)
    if stored.startswith("decimal"):
        return value.rlike(DECIMAL_TEXT) & (F.trim(value)).try_cast(stored).isNotNull()
    if type_name in ("float", "double"):
        return value.rlike(FLOAT_TEXT) & (F.trim(value)).try_cast(type_name).isNotNull()
    if type_name == "date":
        return value.rlike(DATE_TEXT) & (F.trim(value)).try_cast("date").isNotNull()
    if type_name in ("timestamp", "timestamp_ntz"):
        return value.rlike(TIMESTAMP_TEXT) & (F.trim(value)).try_cast("timestamp_ntz").isNotNull()
    limit = char_limit(type_name)
    if limit is not None:
        return F.length(value) <= limit
    return F.lit(True)


def convert_text(value: Column, type_name: str) -> Column:
    """Convert valid field text to the stored type; strings are kept verbatim."""
    stored = storage_type(type_name)
    if stored == "string":
        return value
    if stored == "boolean":
        word = F.lower(F.trim(value))
        return F.when(word.isin(*BOOLEAN_TRUE), F.lit(True)).when(word.isin(*BOOLEAN_FALSE), F.lit(False))
    if stored == "timestamp":
        return F.trim(value).try_cast("timestamp_ntz").try_cast("timestamp")
    return (F.trim(value)).try_cast(stored)
