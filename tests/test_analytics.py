import os
import tempfile
from collections import Counter

import duckdb
from pyspark.sql import functions as F

from driftload.plans import analytics as A
from driftload.plans import ingest as I
from driftload.plans.warehouse import Warehouse
from driftload.sources.landing import read_landing

ROLLUP_SQL = """
SELECT a.instancecode, c.course_category, count(*) AS n_assigned, count(a.completed_date) AS n_completed,
       count(DISTINCT u.email) AS n_reachable_users
FROM a JOIN u ON a.instancecode = u.instancecode AND a.user_id = u.user_id
       JOIN c ON a.instancecode = c.instancecode AND a.course_id = c.course_id
GROUP BY a.instancecode, c.course_category
"""

BY_VERSION_SQL = """
SELECT src_version, instancecode, count(*) AS n_users, count(email) AS n_with_email FROM u GROUP BY ALL
"""


def test_rollups_match_duckdb(spark, data_dir):
    landing = read_landing(spark, os.path.join(data_dir, "sf0.01"))
    wh = Warehouse(tempfile.mkdtemp(prefix="wh-"), "t_analytics")
    I.ingest_dumps(spark, landing, wh)
    con = duckdb.connect()
    for name, parent in (("a", "user_assigned_courses"), ("u", "users"), ("c", "courses")):
        frame = A.parent_scan(spark, wh, parent).toPandas()
        con.register(name, frame)
    for sql, df in ((ROLLUP_SQL, A.cross_version_rollup(spark, wh)), (BY_VERSION_SQL, A.users_by_instance_version(spark, wh))):
        rel = con.execute(sql)
        names = [d[0] for d in rel.description]
        want = Counter(tuple(r[names.index(c)] for c in df.columns) for r in rel.fetchall())
        got = Counter(tuple(r[c] for c in df.columns) for r in df.collect())
        assert got == want


def test_distinct_estimates_are_close_and_keep_the_plan_small(spark):
    columns = {
        "many": "id % 20000",
        "odd`name": "concat('v', id % 7000)",
        "few": "cast(id % 3 as double)",
        "days": "date_add(date'2026-01-01', cast(id % 400 as int))",
        "half": "if(id % 2 = 0, id % 50, null)",
        "none": "cast(null as boolean)",
    }
    rows = spark.range(60000).select(*[F.expr(x).alias(name) for name, x in columns.items()])
    found = rows.agg(*[A.distinct_estimate(name).alias(str(i)) for i, name in enumerate(columns)])
    for estimate, exact in zip(found.first(), (20000, 7000, 3, 400, 25, 0)):
        assert abs(estimate - exact) <= 0.05 * exact
    assert "more fields" not in found._jdf.queryExecution().executedPlan().toString()
