import datetime
import random

from driftload.plans.identity import user_identity_clusters


def union_find(rows):
    nodes = {}
    for inst, uid, email, name, hired in rows:
        if inst is None or uid is None:
            continue
        nodes.setdefault(f"{inst.strip().lower()}:{uid}", []).append((email, name, hired))
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for n, facts in nodes.items():
        for email, name, hired in facts:
            keys = []
            if email is not None and email.strip().lower() != "":
                keys.append(("e", email.strip().lower()))
            if name is not None and hired is not None:
                keys.append(("n", name.lower(), hired))
            for k in keys:
                if k in owner:
                    a, b = find(n), find(owner[k])
                    if a != b:
                        parent[max(a, b)] = min(a, b)
                else:
                    owner[k] = n
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_clusters_match_union_find(spark):
    # Made-up accounts: shared emails (case and spaces vary), shared name and hire date,
    # chains across instances, empty and missing emails, and a key shared by many accounts.
    rng = random.Random(7)
    day = datetime.date(2020, 1, 1)
    rows = []
    for i in range(300):
        inst = rng.choice(["amer", " AMER ", "emea", "apac"])
        email = rng.choice([None, "", f"p{rng.randrange(40)}@x.org", f" P{rng.randrange(40)}@X.org "])
        name = rng.choice([None, f"Name {rng.randrange(60)}", f"NAME {rng.randrange(60)}"])
        hired = rng.choice([None, day + datetime.timedelta(days=rng.randrange(3))])
        rows.append((inst, str(rng.randrange(200)), email, name, hired))
    rows += [("nordics", str(1000 + i), "shared@x.org", None, None) for i in range(50)]
    rows.append((None, "5", "p1@x.org", None, None))
    df = spark.createDataFrame(rows, "instancecode string, user_id string, email string, full_name string, hire_date date")
    got = {f"{r.instance}:{r.user_id}": r.cluster_id for r in user_identity_clusters(df).collect()}
    assert got == union_find(rows)
