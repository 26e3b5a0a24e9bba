"""Near-duplicate documents: MinHash bands, signature check, exact check, components.

1. Every text becomes the set of its five-word shingles, and the set a signature of
   200 minima under universal hash functions.
2. Equal sets form classes by a grouping; only one document of each goes on.
3. Signatures are cut into 40 bands of 5. Documents that agree in a band meet in a
   bucket. Within a bucket each is paired with the smallest one, not with all.
4. Pairs that the signatures don't rule out are confirmed on the full sets.
5. Buckets whose members did not all become one component are looked at again: the
   full sets of members outside the largest component are compared with those of all
   members they are not yet connected to. So no link is lost, and a bucket of near
   copies that are one component costs nothing more.
6. Components of the confirmed links are found by alternating star steps.

A pair at the threshold of 0.75 misses all 40 bands with a chance of 2 in 100,000,
one at 0.8 with a chance of 1 in 10 million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftload.llm.arrays import mix, span_hashes, text_slices, windows, words_of
from driftload.llm.components import components
from driftload.llm.frames import map_batches, saved, small_or_shuffled

SHINGLE = 5
PERCENT = 75
BANDS, BAND_ROWS = 40, 5
# Signatures hold one byte of each minimum. A pair of similarity 0.75 is estimated
# below 0.58 with a chance under 1 in 10 million.
LEAST_ESTIMATE = 0.58
_NO_LINKS = pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
GROUP = 1000  # members of a crowded bucket on each side of one comparison

_random = np.random.Generator(np.random.PCG64(11))
_FACTORS = _random.integers(0, 2**63, BANDS * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(0, 2**63, BANDS * BAND_ROWS, dtype=np.uint64)


def shingle_sets(column: pa.Array, limit: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Sets of shingle hashes: first row, all hashes (sorted and distinct in each row), row bounds.

    A text of fewer than five words has its whole word sequence as its only shingle;
    a text without words has an empty set.
    """
    for texts in text_slices(column, limit):
        words = words_of(texts, lower=True)
        hashes, at = windows(words.hashes, words.first, SHINGLE)
        bounds = np.searchsorted(at, words.first)
        counts = np.diff(words.first)
        sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        for row in np.flatnonzero((counts > 0) & (counts < SHINGLE)):
            sets[row] = span_hashes(words.hashes, words.first[row : row + 1], words.first[row + 1 : row + 2])
        yield texts.first_row, np.concatenate(sets), np.concatenate([[0], np.cumsum([len(x) for x in sets])])


def _signatures(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for row, hashes, bounds in shingle_sets(batch.column("text")):
        n = np.diff(bounds)
        some = np.flatnonzero(n)
        starts = bounds[:-1][some]
        minima = np.empty((BANDS * BAND_ROWS, len(some)), dtype=np.uint64)
        if len(some):
            for i in range(len(minima)):
                np.minimum.reduceat(hashes * _FACTORS[i] + _SHIFTS[i], starts, out=minima[i])
        bands = np.zeros((len(n), BANDS), dtype=np.int64)
        sketch = np.zeros((len(n), BANDS * BAND_ROWS), dtype=np.uint8)
        keys = np.zeros((len(n), 2), dtype=np.uint64)
        if len(some):
            parts = (minima * _FACTORS[:, None]).reshape(BANDS, BAND_ROWS, -1)
            folded = np.zeros((BANDS, len(some)), dtype=np.uint64)
            for i in range(BAND_ROWS):
                folded = mix(folded + parts[:, i] + np.uint64(i))
            bands[some] = mix(folded + np.arange(BANDS, dtype=np.uint64)[:, None]).T.view(np.int64)
            sketch[some] = (mix(minima) & np.uint64(255)).T
            keys[some, 0] = np.add.reduceat(hashes, starts)
            keys[some, 1] = np.add.reduceat(mix(hashes + np.uint64(1)), starts)
        keys = keys.view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").slice(row, len(n)).cast(pa.int64()),
                pa.array(n.astype(np.int64)),
                pa.array(keys[:, 0]),
                pa.array(keys[:, 1]),
                pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), pa.array(bands.ravel())),
                pa.FixedSizeBinaryArray.from_buffers(
                    pa.binary(sketch.shape[1]), len(n), [None, pa.py_buffer(sketch.tobytes())]
                ).cast(pa.binary()),
            ],
            names=["doc_id", "n_shingles", "key1", "key2", "bands", "sketch"],
        )


def _sets(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for row, hashes, bounds in shingle_sets(batch.column("text")):
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").slice(row, len(bounds) - 1).cast(pa.int64()),
                pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(hashes.view(np.int64))),
            ],
            names=["id", "shingles"],
        )


def _similar(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Whether signatures allow a similarity at the threshold; one byte in 256 agrees by chance."""
    return ((x == y).mean(axis=-1) - 1 / 256) / (1 - 1 / 256) >= LEAST_ESTIMATE


def _estimated(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Drop pairs whose signatures differ too much for a similarity at the threshold."""

    def keep(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        x, y = (
            np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint8).reshape(batch.num_rows, -1)
            for c in ("x", "y")
        )
        yield batch.select(["a", "b"]).filter(pa.array(_similar(x, y)))

    sketches = members.select("doc_id", "sketch")
    joined = pairs.join(sketches.toDF("a", "x"), "a").join(sketches.toDF("b", "y"), "b")
    return map_batches(joined.select("a", "b", "x", "y"), keep, "a long, b long")


def _sets_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Full shingle sets of the documents in `ids` (doc_id, distinct), built from their texts."""
    texts = docs.join(small_or_shuffled(saved(ids, "paired")), "doc_id", "left_semi")
    return saved(map_batches(texts, _sets, "id long, shingles array<long>"), "sets")


def _reach(table: pa.Table) -> pa.Table:
    """Exact links from the outer members of a group to its other components, one for each component."""
    outer = table["outer"].to_numpy()
    ids, roots = table["doc_id"].to_numpy(), table["root"].to_numpy()
    shingles = table["shingles"].combine_chunks()
    sizes = shingles.value_lengths().to_numpy()
    _, codes = np.unique(shingles.flatten().to_numpy(), return_inverse=True)
    bounds = np.append(0, np.cumsum(sizes))
    marked = np.zeros(len(codes), dtype=bool)
    inner = np.flatnonzero(~outer)
    first_inner = bounds[inner[0]]  # inner members come last
    links: list[tuple[int, int]] = []
    for i in np.flatnonzero(outer):
        mine = codes[bounds[i] : bounds[i + 1]]
        marked[mine] = True
        shared = np.add.reduceat(marked[codes[first_inner:]], bounds[inner] - first_inner, dtype=np.int64)
        marked[mine] = False
        linked = inner[(100 * shared >= PERCENT * (sizes[i] + sizes[inner] - shared)) & (roots[inner] != roots[i])]
        _, one = np.unique(roots[linked], return_index=True)
        links += [(ids[i], x) for x in ids[linked[one]]]
    return pa.table({"a": [x for x, _ in links], "b": [x for _, x in links]}, _NO_LINKS.schema)


def _unconnected(docs: DataFrame, rooted: DataFrame) -> DataFrame:
    """Links within buckets between what are different components so far.

    Members outside a bucket's largest component meet all its members, in groups of
    bounded size that return a link for each component reached, not all pairs.
    """
    sizes = rooted.groupBy("band", "root").count().groupBy("band")
    sizes = sizes.agg(F.sum("count").alias("n"), F.max_by("root", "count").alias("main"), F.count("*").alias("roots"))
    split = small_or_shuffled(saved(sizes.where("roots > 1").select("band", "n", "main"), "split"))
    rows = saved(rooted.join(split, "band"), "divided")
    sets = _sets_of(docs, rows.select("doc_id").distinct()).dropDuplicates(["id"])
    parts = F.ceil(F.col("n") / GROUP).cast("int")
    rows = rows.withColumns({"part": F.pmod(F.xxhash64("doc_id"), parts).cast("int"), "parts": parts})
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    outer = rows.where("root != main").select("band", F.col("part").alias("x"), every.alias("y"), F.lit(True).alias("outer"), "doc_id", "root")
    inner = rows.select("band", every.alias("x"), F.col("part").alias("y"), F.lit(False).alias("outer"), "doc_id", "root")
    met = outer.union(inner).join(sets.withColumnRenamed("id", "doc_id"), "doc_id")

    def compare(table: pa.Table) -> pa.Table:
        both = len(set(table["outer"].to_pylist())) == 2
        return _reach(table.sort_by([("outer", "descending")])) if both else _NO_LINKS

    return met.groupBy("band", "x", "y").applyInArrow(compare, "a long, b long").distinct()


def _confirmed(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Pairs whose full shingle sets are similar enough. Sets are built only for documents in pairs."""
    sets = _sets_of(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    both = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(100 * shared >= PERCENT * (F.size("x") + F.size("y") - shared)).select("a", "b")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document: its set size, its class and whether it is the one to keep.

    `documents` needs doc_id and text; other columns are ignored. Returns doc_id,
    n_shingles, component_id (the smallest doc_id of the class) and kept. Texts that
    are null, empty or without words are linked with nothing. Rows that repeat a
    doc_id belong to one class and all return its id. A row without doc_id has no
    component_id and is kept. An empty table gives an empty table.
    """
    docs = documents.select("doc_id", "text")
    signed = saved(
        map_batches(
            docs, _signatures, "doc_id long, n_shingles long, key1 long, key2 long, bands array<long>, sketch binary"
        ),
        "signatures",
    )
    worded = signed.where("n_shingles > 0 and doc_id is not null")
    set_key = ["n_shingles", "key1", "key2"]
    classes = saved(worded.groupBy(*set_key).agg(F.min("doc_id").alias("least")), "classes")
    copies = worded.join(classes, set_key).where("doc_id != least").select(F.col("doc_id").alias("a"), F.col("least").alias("b"))
    copies = saved(copies, "copies")
    members = worded.join(classes.select(*set_key, F.col("least").alias("doc_id")), [*set_key, "doc_id"])
    members = saved(members.select("doc_id", "bands", "sketch").dropDuplicates(["doc_id", "bands"]), "members")

    in_bands = members.select("doc_id", F.explode("bands").alias("band"))
    buckets = saved(
        in_bands.groupBy("band")
        .agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"), F.count("*").alias("n"))
        .where("n > 1"),
        "buckets",
    )
    crowded = small_or_shuffled(saved(buckets.where("n > 2").select("band", "least"), "crowded"))
    held = saved(in_bands.join(crowded, "band"), "held")
    pairs = (
        buckets.select(F.col("most").alias("a"), F.col("least").alias("b"))
        .union(held.select("doc_id", "least"))
        .where("a != b")
        .distinct()
    )
    links = saved(_confirmed(docs, saved(_estimated(pairs, members), "pairs")), "confirmed")
    found = components(links)

    rooted = held.join(found, F.col("doc_id") == F.col("id"), "left")
    rooted = saved(rooted.select("band", "doc_id", F.coalesce("component_id", "doc_id").alias("root")), "rooted")
    links = links.union(saved(_unconnected(docs, rooted), "reached"))
    found = components(links.union(copies))
    return (
        signed.select("doc_id", "n_shingles")
        .join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of near-duplicate documents of a corpus folder, one row per document."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
