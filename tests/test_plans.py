import os
import tempfile

from pyspark.sql import functions as F

from driftload import jobs
from driftload.operators import parse
from driftload.operators.loads import LoadPlan
from driftload.plans import analytics as A
from driftload.plans import ingest as I
from driftload.plans.warehouse import Warehouse
from driftload.session import materialise
from driftload.sources.landing import read_landing
from tests.landing_builder import sample


def plan_text(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_parent_scan_prunes_versions_and_columns(spark, capsys):
    wh = Warehouse(tempfile.mkdtemp(prefix="wh-"), "t_plans")
    I.ingest_dumps(spark, sample(spark), wh)
    text = plan_text(spark.table("t_plans.users").filter(F.col("src_version") == "v1").select("email"), capsys)
    assert "PartitionFilters: [isnotnull(src_version" in text
    assert "ReadSchema: struct<email:string>" in text


def test_rollup_broadcasts_the_course_side(spark, data_dir, capsys):
    wh = Warehouse(tempfile.mkdtemp(prefix="wh-"), "t_plans_rollup")
    I.ingest_dumps(spark, read_landing(spark, os.path.join(data_dir, "sf0.001")), wh)
    rollup = plan_text(A.cross_version_rollup(spark, wh), capsys)
    assert "BroadcastExchange" in rollup


def test_record_checks_broadcast_load_metadata(spark, capsys):
    plan = LoadPlan(sample(spark))
    text = plan_text(plan.checked_records, capsys)
    assert "BroadcastHashJoin" in text
    assert "FlatMapGroupsInArrow" in text


def below_first_line_join(df, capsys):
    """The part of a plan that reads all lines to pick the first ones."""
    tree = plan_text(df, capsys).split("\n\n")[0].splitlines()
    return tree[next(i for i, line in enumerate(tree) if "BroadcastHashJoin LeftSemi" in line) :]


def test_header_scan_sorts_only_first_lines(spark, capsys):
    assert not any("Sort" in line for line in below_first_line_join(parse.header_scan(sample(spark)), capsys))


def test_identifier_validation_sorts_only_first_lines(spark, data_dir, capsys):
    names = jobs.identifier_validation(spark, os.path.join(data_dir, "sf0.001"))
    assert not any("Sort" in line for line in below_first_line_join(names, capsys))


def test_small_derived_tables_take_one_partition(spark):
    table = materialise(spark.range(100).repartition(8))
    assert table.rdd.getNumPartitions() == 1
    assert sorted(r.id for r in table.collect()) == list(range(100))
