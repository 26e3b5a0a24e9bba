"""Removal of passages that an earlier document already holds.

Every run of 13 words is hashed (Rabin-Karp). A run whose words also start somewhere
in a document with a smaller doc_id is a repeat, and all its words go; overlapping
repeats merge into maximal intervals.

The hashes of all runs are the bulk of the work, so they travel packed: about a million
runs of a task at a time send one row per bucket of hash values. A run that several of
their documents share is settled there, and only that of the smallest doc_id goes on.
So a passage that a third of all documents hold reaches its bucket once per million
runs and not once per document.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftload.llm.arrays import Texts, Words, mix, text_slices, windows_of, words_of
from driftload.llm.frames import begin_step, map_batches, saved, small_or_shuffled

WINDOW = 13
# Text bytes whose runs meet in one bucket; they need about 40 bytes of memory a run.
BUCKET_BYTES = 6 << 20
# Runs that a task packs together, at 20 bytes each: more of them mean fewer, longer rows.
PACKED_RUNS = 1 << 20
_SPANS = "spans to cut"


def _pack(values: np.ndarray) -> bytes:
    """Bytes of the values by significance, so that equal leading bytes compress away."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpack(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    parts = [np.frombuffer(x.as_buffer(), np.uint8).reshape(size, -1).T.copy().view(kind).ravel() for x in column]
    return np.concatenate(parts) if parts else np.empty(0, kind)


def _repeats(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort order of the hashes, and for each in that order whether a smaller id has the same hash."""
    order = np.argsort(hashes)
    ordered, ids = hashes[order], ids[order]
    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    if len(starts) == len(order):
        return order, np.zeros(len(order), dtype=bool)
    least = np.minimum.reduceat(ids, starts)
    return order, ids > np.repeat(least, np.diff(np.append(starts, len(order))))


def _by_document(ids: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Distinct positions of each document, ascending."""
    order = np.lexsort((at, ids))
    ids, at = ids[order], at[order]
    new = np.append(True, (ids[1:] != ids[:-1]) | (at[1:] != at[:-1]))
    ids, at = ids[new], at[new]
    cuts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    yield from zip(ids[cuts].tolist(), np.split(at, cuts[1:]), strict=True)


def _intervals(at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximal intervals of words that runs of `length` words cover; `at` ascends."""
    cuts = np.flatnonzero(at[1:] > at[:-1] + length) + 1
    return at[np.append(0, cuts)], at[np.append(cuts - 1, len(at) - 1)] + length


def _sent(ids: np.ndarray, places: np.ndarray, parts: int) -> dict[str, list]:
    """Removed runs packed into one row for each part of the documents."""
    part = (mix(ids.astype(np.uint64)) % np.uint64(parts)).astype(np.int64)
    order = np.lexsort((places, ids, part))
    cuts = np.flatnonzero(np.diff(part[order], prepend=-1))
    split = lambda x: [_pack(y) for y in np.split(x[order], cuts[1:])] if len(x) else []
    return {"part": part[order][cuts].tolist(), "ids": split(ids), "places": split(places)}


# A row holds packed runs of a bucket (hashes, ids, places), or runs that are known to be
# repeats, for one part of the documents (part, ids, places).
_RUNS = pa.schema([(x, pa.int64() if x in ("bucket", "part") else pa.binary()) for x in ("bucket", "hashes", "part", "ids", "places")])
_SETTLED = pa.schema([_RUNS.field(x) for x in ("part", "ids", "places")])


def _hashed_runs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hash, doc_id and first word of all runs of a batch, about PACKED_RUNS at a time."""
    ids_of_rows = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for texts in text_slices(batch.column("text")):
        words = words_of(texts)
        hashes, at = windows_of(words, WINDOW)
        row = np.searchsorted(words.first, at, side="right") - 1
        held.append((hashes, ids_of_rows[texts.first_row + row], (at - words.first[row]).astype(np.uint32)))
        if sum(len(x) for x, _, _ in held) >= PACKED_RUNS:
            yield tuple(map(np.concatenate, zip(*held, strict=True)))
            held = []
    if any(len(x) for x, _, _ in held):
        yield tuple(map(np.concatenate, zip(*held, strict=True)))


def _runs(buckets: int, parts: int):
    """Step that emits the packed runs of each bucket, and what is settled among runs packed together."""
    limits = np.array([(i << 64) // buckets for i in range(1, buckets)], dtype=np.uint64)

    def step(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for hashes, ids, places in _hashed_runs(batch):
            order, repeated = _repeats(hashes, ids)
            gone = order[repeated]
            if len(gone):
                rows = _sent(ids[gone], places[gone], parts)
                rows |= {"bucket": [x % buckets for x in rows["part"]], "hashes": [None] * len(rows["part"])}
                yield pa.RecordBatch.from_pydict(rows, schema=_RUNS)
            order = order[~repeated]
            hashes, ids, places = hashes[order], ids[order], places[order]
            cuts = np.concatenate([[0], np.searchsorted(hashes, limits), [len(hashes)]])
            full = np.flatnonzero(np.diff(cuts))
            steps = np.diff(hashes, prepend=np.uint64(0))
            steps[cuts[full]] = hashes[cuts[full]]
            packed = [[_pack(x[cuts[b] : cuts[b + 1]]) for b in full] for x in (steps, ids, places)]
            columns = {"bucket": full, "hashes": packed[0], "part": [None] * len(full), "ids": packed[1], "places": packed[2]}
            yield pa.RecordBatch.from_pydict(columns, schema=_RUNS)

    return step


def _settle(runs: pa.Table, parts: int) -> pa.Table:
    """Runs of one bucket that also start in a document with a smaller id, and those settled before."""
    begin_step("settle")
    known = runs.select(_SETTLED.names).filter(runs["part"].is_valid())
    runs = runs.filter(runs["hashes"].is_valid())
    if not len(runs):
        return known
    hashes = np.concatenate([np.cumsum(_unpack([x], np.uint64), dtype=np.uint64) for x in runs["hashes"]])
    ids, places = _unpack(runs["ids"], np.int64), _unpack(runs["places"], np.uint32)
    order, repeated = _repeats(hashes, ids)
    gone = order[repeated]
    return pa.concat_tables([known, pa.table(_sent(ids[gone], places[gone], parts), _SETTLED)])


def _merge(removed: pa.Table) -> pa.Table:
    """Maximal intervals of removed words for each document of one part."""
    begin_step("merge")
    found = list(_by_document(_unpack(removed["ids"], np.int64), _unpack(removed["places"], np.uint32).astype(np.int64)))
    spans = [_intervals(at, WINDOW) for _, at in found]
    kind = pa.list_(pa.int32())
    return pa.table(
        {"id": pa.array([i for i, _ in found], pa.int64()), "starts": pa.array([a for a, _ in spans], kind), "ends": pa.array([b for _, b in spans], kind)}
    )


def repeated_words(documents: DataFrame) -> DataFrame:
    """Intervals of words to remove: id, starts and ends (arrays), one row per affected document."""
    docs = documents.select("doc_id", "text").where("doc_id is not null")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = math.ceil(total / BUCKET_BYTES) or 1
    parts = buckets // 2 + 1
    runs = map_batches(docs, _runs(buckets, parts), "bucket long, hashes binary, part long, ids binary, places binary")
    settled = runs.groupBy("bucket").applyInArrow(lambda table: _settle(table, parts), "part long, ids binary, places binary")
    merged = settled.groupBy("part").applyInArrow(_merge, "id long, starts array<int>, ends array<int>")
    return saved(merged, "intervals")


def _removed(texts: Texts, words: Words, starts: pa.Array, ends: pa.Array) -> np.ndarray:
    """For every word of a slice, whether it goes."""
    gone = np.zeros(len(words.starts), dtype=bool)
    for row in np.flatnonzero(starts.is_valid().to_numpy(zero_copy_only=False)[texts.first_row : texts.first_row + texts.rows]):
        first, last = words.first[row], words.first[row + 1]
        at = int(texts.first_row + row)
        for a, b in zip(starts[at].as_py(), ends[at].as_py(), strict=True):
            gone[first + a : min(first + b, last)] = True
    return gone


def _kept_digests(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for texts in text_slices(batch.column("text")):
        words = words_of(texts)
        gone = _removed(texts, words, batch.column("starts"), batch.column("ends"))
        kept = np.flatnonzero(~gone)
        # Kept words one behind the other, each with a space.
        sizes = words.ends[kept] - words.starts[kept] + 1
        closes = np.cumsum(sizes)
        joined = np.append(texts.data, np.uint8(32))[
            np.arange(int(sizes.sum())) + np.repeat(words.starts[kept] - closes + sizes, sizes)
        ]
        joined[closes - 1] = 32
        bounds = np.append(0, closes)[np.searchsorted(kept, words.first)]
        digests = [hashlib.sha256(joined[a : max(a, b - 1)]).hexdigest() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        total = np.diff(words.first)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").slice(texts.first_row, texts.rows).cast(pa.int64()),
                pa.array(total.astype(np.int64)),
                pa.array((total - np.diff(np.searchsorted(kept, words.first))).astype(np.int64)),
                pa.array(digests),
            ],
            names=["doc_id", "n_words", "n_removed", "kept_sha256"],
        )


def removal_summary(documents: DataFrame) -> DataFrame:
    """What is left of every document: doc_id, n_words, n_removed, kept_sha256.

    The digest covers the kept words joined by one space. `documents` needs doc_id
    and text; other columns are ignored. A null text has no words. Rows that repeat a
    doc_id never remove each other's words, and what goes from one goes at the same
    place from all. Rows without doc_id keep everything and remove nothing.
    """
    docs = documents.select("doc_id", "text")
    spans = small_or_shuffled(repeated_words(docs)).withColumnRenamed("id", "doc_id")
    return map_batches(
        docs.join(spans, "doc_id", "left"),
        _kept_digests,
        "doc_id long, n_words long, n_removed long, kept_sha256 string",
    )


def without_repeats(documents: DataFrame) -> DataFrame:
    """The documents with repeated passages cut out of their texts; all rows and columns stay.

    White space stays as it was between kept words; texts without repeats, null ones
    included, stay as they are. Repeated and missing doc_ids count as in
    removal_summary.
    """
    spans = small_or_shuffled(repeated_words(documents)).select(
        F.col("id").alias("doc_id"), F.struct("starts", "ends").alias(_SPANS)
    )

    def cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        names = [x for x in batch.schema.names if x != _SPANS]
        spans = batch.column(_SPANS)
        starts, ends = spans.flatten()
        for texts in text_slices(batch.column("text")):
            words = words_of(texts)
            gone = _removed(texts, words, starts, ends)
            edges = np.append(words.starts[1:], 0)  # white space goes with the word before it
            some = np.diff(words.first) > 0
            edges[words.first[1:][some] - 1] = texts.offsets[1:][some]
            marks = np.zeros(len(texts.data) + 1, dtype=np.int8)
            marks[words.starts[gone]] += 1
            marks[edges[gone]] -= 1
            stays = np.cumsum(marks[:-1], dtype=np.int8) == 0
            part = batch.slice(texts.first_row, texts.rows)
            whole = part.column("text")
            bounds = zip(texts.offsets[:-1], texts.offsets[1:], whole.is_valid().to_pylist(), strict=True)
            out = [texts.data[a:b][stays[a:b]].tobytes().decode() if valid else None for a, b, valid in bounds]
            yield part.select(names).set_column(names.index("text"), "text", pa.array(out, whole.type))

    joined = documents.join(spans, "doc_id", "left").select(*documents.columns, _SPANS)
    return map_batches(joined, cut, documents.schema)


def repeated_passage_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages of a corpus folder, one row per document."""
    return removal_summary(spark.read.parquet(f"{folder}/documents.parquet"))
