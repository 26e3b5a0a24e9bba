import os
import tempfile
from collections import Counter
from datetime import date, datetime

from driftload.plans import analytics as A
from driftload.plans import ingest as I
from driftload.plans import tables as T
from driftload.plans.warehouse import Warehouse
from driftload.sources.landing import read_landing


def test_backlog_has_every_month_and_counts_early_completions_once(spark):
    rows = [
        ("a", datetime(2026, 1, 5), datetime(2026, 1, 9)),
        ("a", datetime(2026, 1, 31, 23), datetime(2026, 4, 1)),
        ("a", datetime(2026, 2, 1), None),
        ("a", datetime(2026, 4, 2), datetime(2026, 2, 3)),  # completed before it was assigned
        ("a", None, datetime(2025, 1, 1)),
        ("b", datetime(2026, 3, 1), None),
    ]
    data = spark.createDataFrame(rows, "instance string, assigned_date timestamp_ntz, completed_date timestamp_ntz")
    found = sorted(map(tuple, A.monthly_assignment_backlog(data).collect()))
    assert found == [
        ("a", date(2026, 1, 1), 2, 1, 1),
        ("a", date(2026, 2, 1), 1, 1, 2),
        ("a", date(2026, 3, 1), 0, 0, 2),
        ("a", date(2026, 4, 1), 1, 1, 1),
        ("b", date(2026, 3, 1), 1, 0, 1),
    ]


def test_orphans_equal_a_lookup_by_hand(spark, data_dir):
    wh = Warehouse(tempfile.mkdtemp(prefix="wh-"), "t_orphans")
    I.ingest_dumps(spark, read_landing(spark, os.path.join(data_dir, "sf0.001")), wh)
    read = lambda parent, *keys: T.parent_rows(spark, wh, parent, dict.fromkeys(keys, "string")).collect()
    users = {(r.src_archive_id, r.user_id) for r in read("users", "user_id")}
    courses = {(r.src_archive_id, r.course_id) for r in read("courses", "course_id")}
    expected = Counter()
    for r in read("user_assigned_courses", "user_id", "course_id"):
        for missing, id_, known in (("user", r.user_id, users), ("course", r.course_id, courses)):
            if id_ is None or (r.src_archive_id, id_) not in known:
                expected[r.src_archive_id, missing, id_] += 1
    found = {tuple(r)[:3]: r.n_assignments for r in A.orphan_assignments(spark, wh).collect()}
    assert expected and found == dict(expected)
