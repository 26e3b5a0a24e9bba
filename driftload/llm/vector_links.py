"""Near-duplicate embeddings by exact cosine, compared in tiles with early stopping.

Vectors are scaled to length one and rotated to their principal axes, so most of every
product lies in the leading dimensions. For all pairs of a tile those are multiplied
first. The rest of a product is at most the product of the norms of the two remainders;
pairs that cannot reach the threshold stop there, and only the others are computed in
full, in double precision.

Equal vectors are compared once. A tile returns the number of links of each vector and a
spanning forest of its links, never the pairs themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftload.llm.components import components
from driftload.llm.frames import map_batches, saved

THRESHOLD = 0.95
BLOCK = 8192  # vectors on each side of a tile
STRIP = 256  # rows of a tile that are multiplied at a time
LEADING = 16
# Vectors that the principal axes are taken from. They decide the speed, not the result.
AXES_SAMPLE = 20_000
_SLACK = 1e-4  # single-precision error of the leading products


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """List column as rows of one length; shorter vectors are filled up with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), size))
    out[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _axes(vectors: np.ndarray) -> np.ndarray:
    """Orthogonal axes, those of largest variance first."""
    return np.linalg.eigh(vectors.T @ vectors)[1][:, ::-1]


def _forest(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """The smallest index that each of `size` items reaches over the links a-b."""
    label = np.arange(size)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        np.minimum.at(new, label[a], least)
        np.minimum.at(new, label[b], least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def compare(left: np.ndarray, right: np.ndarray, axes: np.ndarray, threshold: float, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of rows whose cosine reaches the threshold; for one block with itself, each pair once."""
    turned = [(x @ axes).astype(np.float32) for x in (left, right)]
    rest = [np.linalg.norm(x[:, LEADING:], axis=1) for x in turned]
    for at in range(0, len(left), STRIP):
        rows = slice(at, at + STRIP)
        reach = turned[0][rows, :LEADING] @ turned[1][:, :LEADING].T
        reach += rest[0][rows, None] * rest[1]
        a, b = np.nonzero(reach >= threshold - _SLACK)
        if same:
            a, b = a[b > a + at], b[b > a + at]
        if len(a) > reach.size // 50:
            linked = (left[rows] @ right.T)[a, b] >= threshold
        else:
            linked = np.einsum("ij,ij->i", left[rows][a], right[b]) >= threshold
        yield a[linked] + at, b[linked]


def vector_links(vectors: DataFrame, threshold: float = THRESHOLD, block: int = BLOCK) -> DataFrame:
    """Link vectors whose cosine is at least `threshold`: vec_id, n_links, component_id, kept.

    `vectors` has vec_id and embedding (a list of numbers); other columns are ignored.
    n_links counts the other vectors linked directly, component_id is the smallest vec_id
    reachable over links. Vectors that are null, empty, zero or hold null or non-finite
    components link with nothing. Vectors of different lengths compare as if the shorter
    one went on with zeros. Rows that repeat a vec_id count as vectors of their own and
    share a component; a row without vec_id has no component and is kept.
    """
    value = F.col("embedding").cast("array<double>")
    usable = F.coalesce(
        F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)) & F.exists(value, lambda x: x != 0), F.lit(False)
    )
    keyed = vectors.select("vec_id", F.when(usable & F.col("vec_id").isNotNull(), value).alias("embedding"))
    keyed = keyed.withColumns({"key1": F.xxhash64("embedding"), "key2": F.xxhash64(F.lit(1), "embedding")})
    worded = keyed.where("embedding is not null")
    classes = saved(
        worded.groupBy("key1", "key2").agg(F.min("vec_id").alias("least"), F.count("*").alias("n"), F.first("embedding").alias("embedding")), "classes"
    )
    count, size = classes.agg(F.count("*"), F.max(F.size("embedding"))).first()
    blocks = math.ceil(count / block) or 1
    members = saved(
        worded.select("vec_id", "key1", "key2").join(classes.select("key1", "key2", "least"), ["key1", "key2"]).select("vec_id", "least"), "members"
    )
    if count:
        sample = classes.select("embedding").limit(AXES_SAMPLE).toArrow()["embedding"].combine_chunks()
        axes = _axes(_matrix(sample, size))
    else:
        axes = np.zeros((0, 0))

    def pack(table: pa.Table) -> pa.Table:
        """One row for each block: ids, numbers of copies and unit vectors as bytes."""
        values = _matrix(table["embedding"].combine_chunks(), size)
        parts = [table["least"].to_numpy().tobytes(), table["n"].to_numpy().tobytes(), values.tobytes()]
        return pa.table({"block": table["block"][:1], **{x: [y] for x, y in zip(("ids", "n", "data"), parts, strict=True)}})

    def tile(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        sides = [
            (np.frombuffer(i, np.int64), np.frombuffer(n, np.int64), np.frombuffer(x, np.float64).reshape(-1, size))
            for i, n, x in zip(*(table[c].to_pylist() for c in ("ids", "n", "data")), strict=True)
        ]
        same = len(sides) == 1
        (ids, n, left), (other_ids, other_n, right) = sides[0], sides[-1]
        offset = 0 if same else len(ids)
        if not same:
            ids, n = np.concatenate([ids, other_ids]), np.concatenate([n, other_n])
        links, label = np.zeros(len(ids)), np.arange(len(ids))
        for a, b in compare(left, right, axes, threshold, same):
            if len(a):
                b = b + offset
                links += np.bincount(a, n[b], len(ids)) + np.bincount(b, n[a], len(ids))
                label = _forest(np.concatenate([a, np.arange(len(ids))]), np.concatenate([b, label]), len(ids))
        some = np.flatnonzero(links)
        return pa.table({"id": ids[some], "other": ids[label[some]], "links": links[some].astype(np.int64)})

    packed = (
        classes.withColumn("block", F.pmod(F.xxhash64("least"), F.lit(blocks)).cast("int"))
        .select("block", "least", "n", "embedding")
        .groupBy("block")
        .applyInArrow(pack, "block int, ids binary, n binary, data binary")
    )
    tiles = saved(packed, "blocks").withColumn("with", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    tiles = tiles.withColumns({"low": F.least("block", "with"), "high": F.greatest("block", "with")})
    found = saved(tiles.drop("with").groupBy("low", "high").applyInArrow(tile, "id long, other long, links long"), "tiles")
    component = components(
        found.select(F.col("id").alias("a"), F.col("other").alias("b")).union(members.select("vec_id", "least"))
    )
    totals = classes.select("least", "n").join(found.groupBy("id").agg(F.sum("links").alias("links")), F.col("least") == F.col("id"), "left")
    totals = saved(totals.select("least", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")), "totals")
    linked = members.join(totals, "least").select("vec_id", "n_links").groupBy("vec_id").agg(F.max("n_links").alias("n_links"))
    return (
        vectors.select("vec_id")
        .join(linked, "vec_id", "left")
        .join(component.withColumnRenamed("id", "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate embeddings of a corpus folder, one row per vector."""
    return vector_links(spark.read.parquet(f"{folder}/embeddings.parquet"))
