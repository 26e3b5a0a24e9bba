"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftload.llm.frames import saved


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One step: tie the larger (or the smaller) neighbours of every node to its smallest one.

    The smallest neighbour is aggregated first and written out, so that the join
    back is between two plainly shuffled tables and a node with very many links
    can be split over tasks.
    """
    if large:
        links = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = saved(links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "stars")
    tied = links.join(least, "a")
    if large:
        out = tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = tied.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b"))
        )
    return saved(out.where("a > b").distinct(), "links")


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach.

    `links` has the columns a and b (ids; order, repeats, nulls and links to itself
    don't matter). Returns (id, component_id) for every id that isn't the smallest
    of its component; an empty table gives an empty table. Each step is a grouping
    and a join over all links, and their number grows with the logarithm of the
    longest chain.
    """
    now = saved(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    size = _size(now)
    while size[0]:
        now = _star(_star(now, large=True), large=False)
        before, size = size, _size(now)
        if size == before:
            break
    return now.select(F.col("a").alias("id"), F.col("b").alias("component_id"))


def _size(links: DataFrame) -> tuple:
    """Number and checksum of the links: equal when a double step changes nothing."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
