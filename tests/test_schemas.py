"""Strict reading of sidecars and of field values. All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from driftload.functions.types import is_valid_text
from driftload.operators.schemas import sidecar_scan
from driftload.sources.landing import Landing

GOOD = '[{"column_name": "A", "column_type": "int"}]'


def test_text_after_the_list_makes_a_sidecar_invalid(spark):
    texts = [GOOD, f" {GOOD}\r\n", f"{GOOD}[]", f"{GOOD}]", f"{GOOD} x]", f"{GOOD},{GOOD}", f'{GOOD},"y":[1]', f"{GOOD}}}]", "[]", None]
    sidecars = spark.createDataFrame([(i, "a.json", t) for i, t in enumerate(texts)], "archive_id long, member string, content string")
    found = sidecar_scan(Landing(None, None, sidecars, None, None, None)).collect()
    assert sorted((r.archive_id, r.column_name) for r in found) == [(0, "a"), (1, "a")]


@pytest.mark.parametrize(("kind", "text"), [("int", "5"), ("boolean", "True"), ("decimal(5,2)", "1.5"), ("double", "1e3"), ("date", "2026-01-02")])
def test_only_integers_may_have_spaces_around(spark, kind, text):
    rows = spark.createDataFrame([(text,), (f" {text} ",)], "v string").select(is_valid_text(F.col("v"), kind).alias("ok")).collect()
    assert [r.ok for r in rows] == [True, kind == "int"]
