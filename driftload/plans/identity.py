"""Accounts of different regional instances that belong to the same person.

Two accounts are linked when they share a normalised email, or both a name and
a hire date; clusters are the connected components of those links. Instead of
emitting every pair of accounts that share a key (quadratic for a popular key),
accounts are joined to their keys, giving a bipartite graph, and the smallest
account label is propagated account -> key -> account until nothing changes.
Each round is two keyed aggregations with partial aggregation, so a key shared
by a third of all accounts is still combined map-side; labels are checkpointed
every round to keep the plan short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftload.session import materialise


def account_keys(users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accounts with their labels, account-key links) from user rows.

    `users` has instancecode, user_id, email, full_name and hire_date.
    """
    rows = users.select(
        F.lower(F.trim("instancecode")).alias("instance"),
        F.col("user_id"),
        F.lower(F.trim("email")).alias("email"),
        F.lower(F.col("full_name")).alias("name"),
        F.col("hire_date"),
    ).filter(F.col("instance").isNotNull() & F.col("user_id").isNotNull())
    rows = rows.withColumn("node", F.concat_ws(":", "instance", "user_id"))
    nodes = rows.select("instance", "user_id", "node").distinct()
    by_email = rows.filter(F.col("email").isNotNull() & (F.col("email") != "")).select(
        "node", F.concat(F.lit("e\x00"), "email").alias("key")
    )
    by_name = rows.filter(F.col("name").isNotNull() & F.col("hire_date").isNotNull()).select(
        "node", F.concat(F.lit("n\x00"), "name", F.lit("\x00"), F.col("hire_date").cast("string")).alias("key")
    )
    return nodes, by_email.unionByName(by_name).distinct()


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Smallest node label of each node's component (binary string order)."""
    links = materialise(links)
    labels = materialise(nodes.select("node", F.col("node").alias("label")))
    while True:
        key_labels = links.join(labels, "node").groupBy("key").agg(F.min("label").alias("key_label"))
        offered = links.join(key_labels, "key").groupBy("node").agg(F.min("key_label").alias("offered"))
        updated = labels.join(offered, "node", "left").select(
            "node",
            F.least("label", F.coalesce("offered", "label")).alias("label"),
            (F.coalesce("offered", "label") < F.col("label")).alias("changed"),
        )
        updated = materialise(updated)
        if updated.filter("changed").limit(1).count() == 0:
            return updated.select("node", "label")
        labels = updated.select("node", "label")


def user_identity_clusters(users: DataFrame) -> DataFrame:
    nodes, links = account_keys(users)
    clusters = connected_components(nodes.select("node"), links)
    return nodes.join(clusters, "node").select("instance", "user_id", F.col("label").alias("cluster_id"))
