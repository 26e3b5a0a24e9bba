import pytest
from pyspark.sql import functions as F

from driftload.functions.types import convert_text, is_valid_text, known_type_py

CASES = [
    ("int", " 42 ", True),
    ("int", "+7", True),
    ("int", "4.0", False),
    ("int", "", False),
    ("int", "2147483648", False),
    ("smallint", "200", True),
    ("smallint", "40000", False),
    ("bigint", "9223372036854775807", True),
    ("bigint", "9223372036854775808", False),
    ("boolean", "On", True),
    ("boolean", "no", True),
    ("boolean", "2", False),
    ("decimal(12,2)", "1299.005", True),
    ("decimal(12,2)", "1,299.00", False),
    ("decimal(12,2)", "1e3", False),
    ("decimal(3,2)", "9.995", False),
    ("double", "1.5e-3", True),
    ("double", "n/a", False),
    ("date", "2024-02-29", True),
    ("date", "2023-02-29", False),
    ("date", "0000-00-00", False),
    ("timestamp_ntz", "2024-01-02 03:04:05.123456", True),
    ("timestamp_ntz", "2024-01-02 03:04:05.1234567", False),
    ("timestamp_ntz", "2024-01-02", True),
    ("timestamp_ntz", "0000-00-00 00:00:00", False),
    ("timestamp_ntz", "2024-01-02 25:00:00", False),
    ("char(2)", "DE", True),
    ("char(2)", "DEU", False),
    ("nvarchar(5)", "", True),
    ("string", "", True),
]
WHOLE = [("int", "12"), ("smallint", "3"), ("bigint", "4"), ("boolean", "yes"), ("decimal(12,2)", "1.5"), ("float", "1e3"),
         ("double", "2.5"), ("date", "2024-02-29"), ("timestamp", "2024-01-02"), ("timestamp_ntz", "2024-01-02 03:04:05.1")]
CASES += [case for t, v in WHOLE for case in ((t, v, True), (t, f"{v}\n", False), (t, f"\n{v}", False))]


@pytest.mark.parametrize("type_name,text,valid", CASES)
def test_validity(spark, type_name, text, valid):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(is_valid_text(F.col("v"), type_name).alias("ok")).first().ok is valid


def test_conversion(spark):
    df = spark.createDataFrame([(" 42 ", "ON", "1.005", "2024-01-02 03:04:05")], "i string, b string, d string, t string")
    row = df.select(
        convert_text(F.col("i"), "int").alias("i"),
        convert_text(F.col("b"), "boolean").alias("b"),
        convert_text(F.col("d"), "decimal(12,2)").alias("d"),
        convert_text(F.col("t"), "timestamp_ntz").alias("t"),
    ).first()
    assert row.i == 42 and row.b is True and str(row.d) == "1.01" and row.t.hour == 3


def test_known_types():
    assert all(known_type_py(t) for t in ["int", "decimal(38,9)", "varchar(255)", "nchar(1)", "timestamp_ntz"])
    assert not any(known_type_py(t) for t in ["nvarchar", "money", "decimal(39,2)", "varbinary", "int unsigned", None])
