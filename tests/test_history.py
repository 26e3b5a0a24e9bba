import os
import tempfile

from driftload.operators import archives as arc
from driftload.plans import analytics as A
from driftload.plans import ingest as I
from driftload.plans.warehouse import Warehouse
from driftload.sources.landing import read_landing

VALUES = ("email", "full_name", "is_active")


def snapshots_by_hand(spark, wh, landing):
    """instance -> [(archive_id, dump_date, {user_id: values})] in dump order."""
    audit = I.current_audit(spark, wh).collect()
    loaded = {r.archive_id for r in audit if r.status == "loaded" and r.table_name == "users"}
    facts = {r.archive_id: r for r in arc.archive_facts(landing).collect()}
    best = {}
    for r in A.users_snapshot_rows(spark, wh).collect():
        if r.src_archive_id not in loaded or r.user_id is None:
            continue
        key = (r.src_archive_id, r.user_id)
        rank = (r.src_record_no, r.src_member)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, tuple(r[v] for v in VALUES))
    per_instance = {}
    for aid in loaded:
        f = facts[aid]
        users = {u: v for (a, u), (_, v) in best.items() if a == aid}
        per_instance.setdefault(f.instance, []).append(((f.dump_date, f.landed_at, aid), aid, f.dump_date, users))
    return {i: [s[1:] for s in sorted(snaps)] for i, snaps in per_instance.items()}


def test_completion_matches_hand_computation(spark, data_dir):
    from driftload.plans.tables import parent_rows

    landing = read_landing(spark, os.path.join(data_dir, "sf0.01"))
    wh = Warehouse(tempfile.mkdtemp(prefix="wh-"), "t_completion")
    I.ingest_dumps(spark, landing, wh)
    audit = I.current_audit(spark, wh).collect()
    loaded = {r.archive_id for r in audit if r.status == "loaded" and r.table_name == "user_assigned_courses"}
    facts = {r.archive_id: r for r in arc.archive_facts(landing).collect()}
    latest = {}
    for aid in loaded:
        f = facts[aid]
        key = (f.dump_date, f.landed_at, aid)
        if f.instance not in latest or key > latest[f.instance]:
            latest[f.instance] = key
    latest_ids = {k[2]: i for i, k in latest.items()}
    kept = {}
    for r in parent_rows(spark, wh, "user_assigned_courses", A.ASSIGNMENTS).collect():
        if r.src_archive_id in latest_ids and r.assignment_id is not None:
            key = (latest_ids[r.src_archive_id], r.assignment_id)
            rank = (r.src_record_no, r.src_member)
            if key not in kept or rank > kept[key][0]:
                kept[key] = (rank, r.course_id, r.completed_date is not None)
    counts = {}
    for (instance, _), (_, course, done) in kept.items():
        n, c = counts.get((instance, course), (0, 0))
        counts[(instance, course)] = (n + 1, c + int(done))
    got = {(r.instance, r.course_id): (r.n_assigned, r.n_completed) for r in A.completion_by_course(spark, wh, landing).collect()}
    assert got == counts
    top = {}
    for (instance, course), (n, _) in counts.items():
        top.setdefault(instance, []).append((-n, course))
    want_top = {(i, c): (rank + 1, -neg) for i, lst in top.items() for rank, (neg, c) in enumerate(sorted(lst)[:3])}
    got_top = {(r.instance, r.course_id): (r.rank, r.n_assigned) for r in A.top_courses_by_assignments(spark, wh, landing).collect()}
    assert got_top == want_top
