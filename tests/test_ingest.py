import contextlib
import datetime
import tempfile
import threading
from concurrent.futures import ThreadPoolExecutor

import pytest

from pyspark.sql import functions as F

from driftload import jobs
from driftload.plans import analytics as A
from driftload.plans import ingest as I
from driftload.plans import warehouse as W
from driftload.plans.warehouse import Warehouse
from driftload.session import tune
from driftload.sources.landing import LANDING_TABLES, Landing
from tests.landing_builder import build, sample, sidecar


def fresh(name):
    return Warehouse(tempfile.mkdtemp(prefix="wh-"), name)


def summary_of(df):
    return {r.version_table: (r.loads, r.failed_loads, r.rows) for r in df.collect()}


def test_ingest_all_or_nothing(spark):
    landing = sample(spark)
    wh = fresh("t_ingest")
    summary = summary_of(I.ingest_dumps(spark, landing, wh))
    # archive 3 holds a bad tier value: that load adds nothing; archive 4 has no version.
    assert summary == {"v1_users": (1, 0, 2), "v2_users": (3, 1, 2)}
    users = spark.table("t_ingest.users")
    assert users.count() == 4
    assert {r.src_version for r in users.select("src_version").distinct().collect()} == {"v1", "v2"}
    v2 = spark.table("t_ingest.v2_users").orderBy("user_id").collect()
    assert [(r.user_id, r.email, r.tier, r.is_active) for r in v2] == [("1", "a@x", 3, True), ("3", "b|c", 2, True)]
    assert "avatar" not in spark.table("t_ingest.v2_users").columns
    audit = {(r.archive_id, r.status, r.reason) for r in I.current_audit(spark, wh).collect()}
    assert (3, "failed", "bad_value") in audit and (5, "loaded", None) in audit
    assert A.parent_scan(spark, wh).filter(F.col("src_version") == "v1").count() == 2


def test_rerun_recreate_and_create(spark):
    landing = sample(spark)
    wh = fresh("t_rerun_a")
    I.ingest_dumps(spark, landing, wh)
    I.ingest_dumps(spark, landing, wh)
    assert spark.table("t_rerun_a.users").count() == 4
    wh2 = fresh("t_rerun_b")
    I.ingest_dumps(spark, landing, wh2, "create")
    I.ingest_dumps(spark, landing, wh2, "create")
    assert spark.table("t_rerun_b.users").count() == 8
    assert spark.table("t_rerun_b.v2_users").count() == 4


def test_resume_in_steps_equals_one_run(spark):
    landing = sample(spark)
    wh = fresh("t_resume")
    options = I.IngestOptions(max_batches=1)
    calls, summary = 0, None
    while summary is None:
        summary = I.ingest_dumps(spark, landing, wh, "recreate", options)
        calls += 1
    assert calls == 2
    assert summary_of(summary) == {"v1_users": (1, 0, 2), "v2_users": (3, 1, 2)}
    assert spark.table("t_resume.users").count() == 4


def test_retry_leaves_loaded_rows_alone(spark):
    landing = sample(spark)
    wh = fresh("t_retry")
    I.ingest_dumps(spark, landing, wh)
    after = summary_of(I.retry_failed_loads(spark, landing, wh))
    assert after == {"v1_users": (1, 0, 2), "v2_users": (3, 1, 2)}
    assert spark.table("t_retry.users").count() == 4


class Stopped(Exception):
    pass


@pytest.mark.parametrize(
    ("module", "step", "call"),
    [(W, "write_catalogue", 1), (I, "_write_batch", 2), (I, "_overwrite_parts", 1), (W, "register_batch", 1)],
)
def test_a_stop_after_any_write_is_made_good(spark, monkeypatch, module, step, call):
    landing = sample(spark)
    wh = fresh(f"t_stop_{step.strip('_')}")
    real, calls = getattr(module, step), []

    def stopping(*args):
        real(*args)
        calls.append(1)
        if len(calls) == call:
            raise Stopped

    monkeypatch.setattr(module, step, stopping)
    with pytest.raises(Stopped):
        I.ingest_dumps(spark, landing, wh)
    monkeypatch.setattr(module, step, real)
    assert summary_of(I.ingest_dumps(spark, landing, wh)) == {"v1_users": (1, 0, 2), "v2_users": (3, 1, 2)}
    assert spark.table(wh.qualified("users")).count() == 4
    assert {r.table_name: r.n_columns for r in A.schema_registry(spark, wh).collect()} == {"users": 3, "v1_users": 4, "v2_users": 5}


def test_an_unfinished_run_of_a_replaced_generation_is_not_resumed(spark):
    landing = sample(spark)
    wh = fresh("t_stale")
    assert I.ingest_dumps(spark, landing, wh, "create", I.IngestOptions(max_batches=1)) is None
    I.ingest_dumps(spark, landing, wh)
    I.ingest_dumps(spark, landing, wh, "create")
    assert spark.table("t_stale.users").count() == 8


def test_odd_names_load_and_tables_of_others_stay(spark):
    columns = [("user_id", "int"), ("instancecode", "nvarchar"), ("email", "nvarchar"), ("src_member", "nvarchar")]
    landing = build(
        spark,
        [
            (1, "/landing/2026-01-01/amer/lms_v2-rc1.zip", datetime.datetime(2026, 1, 1), {
                "users.json": sidecar(columns),
                "users.dat": [b"user_id|instancecode|email|src_member", b"1|amer|a@x|gold"],
            })
        ],
    )
    wh = fresh("t_names")
    W.ensure_database(spark, wh)
    spark.range(3).write.saveAsTable("t_names.report_users")
    assert [r.rows for r in I.ingest_dumps(spark, landing, wh).collect()] == [1]
    I.parent_refresh(spark, landing, wh, "create")
    (row,) = spark.table(wh.qualified("v2-rc1_users")).collect()
    assert (row.src_member, row.src_member_in_dump) == ("users.dat", "gold")
    assert [r.src_version for r in spark.table("t_names.users").collect()] == ["v2-rc1"]
    assert spark.table("t_names.report_users").count() == 3


def test_records_are_written_without_a_shuffle(spark, monkeypatch):
    real, plans = I.version_rows, []

    def recording(*args):
        rows = real(*args)
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return rows

    monkeypatch.setattr(I, "version_rows", recording)
    I.ingest_dumps(tune(spark), sample(spark), fresh("t_unshuffled"))
    assert len(plans) == 2
    assert not [p for p in plans if "Exchange hashpartitioning" in p]


def test_the_input_fingerprint_takes_one_query_for_all_files(spark, tmp_path):
    tables = {name: spark.range(3) for name in ("archives", "members", "sidecars", "lines", "type_maps", "parent_specs")}

    def written():
        for name, table in tables.items():
            table.write.mode("overwrite").parquet(f"{tmp_path}/{name}")
        return Landing(**{name: spark.read.parquet(f"{tmp_path}/{name}") for name in tables})

    landing = written()
    spark.sparkContext.setJobGroup("fingerprint", "")
    first = I.input_signature(landing)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("fingerprint")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(jobs) <= 4
    assert I.input_signature(landing) == first
    assert I.input_signature(written()) != first


def landing_folder(spark, folder):
    landing = sample(spark)
    tables = (landing.archives, landing.members, landing.sidecars, landing.lines, landing.type_maps, landing.parent_specs)
    for name, table in zip(LANDING_TABLES, tables):
        table.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame([], "table_name string").write.parquet(f"{folder}/catalog_relations.parquet")
    return str(folder)


@pytest.mark.parametrize("lock", [threading.Lock(), contextlib.nullcontext()], ids=["one session", "several sessions"])
def test_jobs_that_ingest_can_run_at_the_same_time(spark, tmp_path, monkeypatch, lock):
    monkeypatch.setattr(jobs, "_INGESTING", lock)
    folder = landing_folder(spark, tmp_path)
    names = [jobs.load_audit, jobs.load_audit, jobs.bad_rows_quarantine, jobs.ingest_dumps]
    with ThreadPoolExecutor(len(names)) as pool:
        found = list(pool.map(lambda job: job(spark, folder).collect(), names))
    assert sorted((r.archive_id, r.status) for r in found[0]) == sorted((r.archive_id, r.status) for r in found[1])
    assert [r.archive_id for r in found[2]] == [3]
    assert {r.version_table: r.rows for r in found[3]} == {"v1_users": 2, "v2_users": 2}


def test_a_later_session_uses_a_complete_ingestion(spark, tmp_path, monkeypatch):
    folder = landing_folder(spark, tmp_path)
    first = jobs.ingested(spark, folder)[1]
    monkeypatch.setattr(jobs, "_READY", {})
    assert jobs.ingested(spark, folder)[1] == first
    assert jobs.ingested(spark, folder, always=True)[1] != first


def test_registry_rows_written_at_the_same_time_are_all_kept(spark):
    wh = fresh("t_registry")
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda i: W.record_run_event(spark, wh, str(i), "create", "", "g", "started"), range(16)))
    assert {s.run_key for s in W.run_states(spark, wh)} == {str(i) for i in range(16)}


def test_the_driver_drops_what_each_step_has_left(spark, monkeypatch):
    real, calls = I.release, []
    monkeypatch.setattr(I, "release", lambda session: calls.append(real(session)))
    assert summary_of(I.ingest_dumps(spark, sample(spark), fresh("t_release"))) == {"v1_users": (1, 0, 2), "v2_users": (3, 1, 2)}
    assert len(calls) == 3
