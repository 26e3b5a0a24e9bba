"""Removal of long byte strings that stand in more than one place of a corpus.

Every string of 400 bytes that also starts anywhere else goes, in all its places. Suffix
arrays find them: two suffixes that share 400 bytes are neighbours in order, or have only
such suffixes between them.

One array over a whole corpus doesn't fit a task, so equal strings have to meet in the same
shard. Each string of 400 bytes has an anchor: the 100 bytes in it with the smallest hash.
Equal strings have equal anchors, so strings whose anchor occurs only once are done. The
others are sent to the shard of the first text that holds their anchor. Neighbouring strings
mostly share it, and travel as one stretch of text.

Equal texts are handled once, as a text that stands twice.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftload.llm.arrays import SLICE_BYTES, byte_values, span_hashes
from driftload.llm.frames import map_batches, saved
from driftload.llm.suffix_arrays import common_prefixes, suffix_array

LENGTH = 400
ANCHOR = 100
# Text bytes of one suffix array; a task needs about 60 times as much memory.
SHARD_BYTES = 3 << 20
# Packed stretches or spans up to this size are broadcast to the texts, larger ones joined by a shuffle.
BROADCAST_BYTES = 64 << 20
# Starts in one stretch at most, so that runs of one character become many equal stretches.
LONGEST_RUN = 1 << 14
_END = 255  # no byte of UTF-8 text


def _sliding(best: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """Least or greatest of every `size` consecutive values, from running ones within blocks."""
    blocks = np.concatenate([values, np.full(-len(values) % size, values[-1])]).reshape(-1, size)
    forward = best.accumulate(blocks, axis=1).ravel()
    backward = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(backward[: len(values) - size + 1], forward[size - 1 : len(values)])


def _text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of a string column without nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8), offsets


def _anchored(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of string starts that share an anchor: anchor, ref, start, run (starts), places (of the anchor, 1 or 2)."""
    data, offsets = _text_buffer(batch.column("text"))
    refs = batch.column("ref").to_numpy()
    twice = batch.column("copies").to_numpy() > 1
    for first in range(int(offsets[0]), int(offsets[-1]) - LENGTH + 1, SLICE_BYTES):
        part = byte_values(data[first : min(first + SLICE_BYTES + LENGTH - 1, int(offsets[-1]))])
        at = np.arange(len(part) - ANCHOR + 1)
        hashes = span_hashes(part, at, at + ANCHOR)
        anchors = _sliding(np.minimum, hashes, LENGTH - ANCHOR + 1)
        starts = np.arange(len(anchors)) + first
        row = np.searchsorted(offsets, starts, side="right") - 1
        inside = starts + LENGTH <= offsets[row + 1]
        new = np.append(True, (anchors[1:] != anchors[:-1]) | (row[1:] != row[:-1]) | (inside[1:] != inside[:-1]))
        new[::LONGEST_RUN] = True
        opens = np.flatnonzero(new)
        run = np.diff(np.append(opens, len(anchors)))
        keep = inside[opens]
        opens, run = opens[keep], run[keep]
        # An anchor can stand twice within one run: a place of it is one that is least in some string.
        size = min(LENGTH - ANCHOR + 1, len(anchors))
        places = size - 1 + np.flatnonzero(_sliding(np.maximum, anchors, size) == hashes[size - 1 : len(anchors)])
        edges = np.append(np.arange(size - 1), np.arange(len(anchors), len(hashes)))  # not all their strings are here
        placed, times = np.unique(hashes[np.append(places, edges)], return_counts=True)
        again = placed[times > 1]
        row = row[opens]
        yield pa.RecordBatch.from_pydict(
            {
                "anchor": anchors[opens].view(np.int64),
                "ref": refs[row],
                "start": starts[opens] - offsets[row],
                "run": run,
                "places": np.where(twice[row] | (run > size) | np.isin(anchors[opens], again), 2, 1),
            }
        )


def _cut_stretches(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The text of every stretch that a shard gets; runs that follow each other to one shard are one stretch."""
    data, offsets = _text_buffer(batch.column("text"))
    held, size = [], 0
    for row, (ref, copies, runs) in enumerate(zip(*(batch.column(x).to_pylist() for x in ("ref", "copies", "runs")), strict=True)):
        start, run, shard = np.frombuffer(runs, ">i8").astype(np.int64).reshape(-1, 3).T
        order = np.argsort(start)
        start, run, shard = start[order], run[order], shard[order]
        opens = np.flatnonzero(np.append(True, (start[1:] != start[:-1] + run[:-1]) | (shard[1:] != shard[:-1])))
        ends = np.append(start[opens[1:] - 1] + run[opens[1:] - 1], start[-1] + run[-1]) + LENGTH - 1
        texts = [data[offsets[row] + a : offsets[row] + b].tobytes() for a, b in zip(start[opens], ends, strict=True)]
        held += zip(shard[opens].tolist(), [ref] * len(opens), start[opens].tolist(), [copies] * len(opens), texts, strict=True)
        size += sum(map(len, texts))
        if size > SLICE_BYTES or row + 1 == batch.num_rows:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*held, strict=True))), ["shard", "ref", "start", "copies", "stretch"])
            held, size = [], 0


_SPANS = pa.schema([("ref", pa.int64()), ("spans", pa.binary())])


def _merged(starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Overlapping or touching spans as one, packed; `starts` ascends."""
    until = np.maximum.accumulate(ends)
    cuts = np.flatnonzero(starts[1:] > until[:-1]) + 1
    return np.stack([starts[np.append(0, cuts)], until[np.append(cuts - 1, len(ends) - 1)]], 1).astype(">i8").tobytes()


def _repeats_in_shard(stretches: pa.Table) -> pa.Table:
    """Spans of the strings that a shard's suffix array finds in more than one place."""
    texts = stretches["stretch"].to_pylist()
    copies = [i for i, n in enumerate(stretches["copies"].to_pylist()) if n > 1]
    joined = b"".join(x + b"\xff" for x in [*texts, *(texts[i] for i in copies)])
    text = np.frombuffer(joined, np.uint8)
    neighbour, shared = common_prefixes(text, suffix_array(text))
    found = np.flatnonzero(shared >= LENGTH)
    repeated = np.zeros(len(text), bool)
    repeated[found] = True
    repeated[neighbour[found]] = True
    # Strings that run over the end of their stretch belong to another shard.
    bounds = np.cumsum([0, *(len(x) + 1 for x in texts)])
    at = np.flatnonzero(repeated[: bounds[-1]])
    row = np.searchsorted(bounds, at, side="right") - 1
    own = at + LENGTH < bounds[row + 1]
    at, row = at[own], row[own]
    if not len(at):
        return _SPANS.empty_table()
    rows, cuts = np.unique(row, return_index=True)
    refs, starts = stretches["ref"].to_numpy()[rows], stretches["start"].to_numpy()
    spans = [_merged(x, x + LENGTH) for x in (y - bounds[i] + starts[i] for i, y in zip(rows, np.split(at, cuts[1:]), strict=True))]
    return pa.table({"ref": refs, "spans": spans}, _SPANS)


def _string_hashes(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Every string of 400 bytes of a stretch by itself: digest, ref, start, copies."""
    for ref, start, copies, text in zip(*(batch.column(x).to_pylist() for x in ("ref", "start", "copies", "stretch")), strict=True):
        for first in range(0, len(text) - LENGTH + 1, LONGEST_RUN):
            at = range(first, min(first + LONGEST_RUN, len(text) - LENGTH + 1))
            digests = [hashlib.blake2b(text[i : i + LENGTH], digest_size=16).digest() for i in at]
            n = len(digests)
            yield pa.RecordBatch.from_pydict(
                {"digest": digests, "ref": np.full(n, ref), "start": np.arange(at.start, at.stop) + start, "copies": np.full(n, copies)}
            )


def _union(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Each text's spans from all shards as one ascending list."""
    out = []
    for spans in batch.column("spans").to_pylist():
        starts, ends = np.frombuffer(b"".join(spans), ">i8").astype(np.int64).reshape(-1, 2).T
        order = np.argsort(starts, kind="stable")
        out.append(_merged(starts[order], ends[order]))
    yield pa.RecordBatch.from_pydict({"ref": batch.column("ref"), "spans": out}, schema=_SPANS)


def _kept(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    data, offsets = _text_buffer(batch.column("text"))
    held, size = [], 0
    for row, spans in enumerate(batch.column("spans").to_pylist()):
        text = data[offsets[row] : offsets[row + 1]]
        starts, ends = np.frombuffer(spans, ">i8").astype(np.int64).reshape(-1, 2).T
        kept = b"".join(text[a:b].tobytes() for a, b in zip(np.append(0, ends), np.append(starts, len(text)), strict=True))
        held.append((starts.tolist(), ends.tolist(), kept))
        size += len(kept)
        if size > SLICE_BYTES or row + 1 == batch.num_rows:
            digests = batch.column("digest").slice(row + 1 - len(held), len(held))
            kinds = (pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary())
            columns = [pa.array(x, kind) for x, kind in zip(zip(*held, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([digests, *columns], ["digest", "starts", "ends", "kept"])
            held, size = [], 0


def _for_texts(table: DataFrame, packed: str) -> DataFrame:
    """A saved table of packed rows, marked for broadcast if its measured size is small."""
    size = table.agg(F.sum(F.octet_length(packed) + 40)).first()[0] or 0
    return F.broadcast(table) if size <= BROADCAST_BYTES else table


def repeated_spans(documents: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Texts that lose bytes: digest (SHA-256 of the text), starts and ends of the removed spans, kept (the other bytes).

    `documents` needs a column text; others are ignored. There is one row for each
    distinct text. Null and empty texts, and those without a repeated string, have none.
    Repeated rows are repeats of each other, so all 400 bytes or more of them go.

    Anchors that so many texts hold that their surroundings would overfill a shard are
    settled by counting digests of all their strings instead.
    """
    texts = documents.select("text").where(F.octet_length("text") >= LENGTH).groupBy("text").count()
    texts = saved(texts.select(F.monotonically_increasing_id().alias("ref"), F.least("count", F.lit(2)).alias("copies"), "text"), "texts")
    runs = saved(map_batches(texts, _anchored, "anchor long, ref long, start long, run long, places long"), "anchors")
    sent = F.col("run") + LENGTH
    anchors = runs.groupBy("anchor").agg(F.sum("places").alias("places"), F.min("ref").alias("home"), F.sum(sent).alias("bytes"))
    anchors = saved(anchors.where("places > 1").drop("places"), "repeated-anchors")
    crowded = F.col("bytes") > 4 * shard_bytes
    homes = anchors.where(~crowded).groupBy("home").agg(F.sum("bytes").alias("all_bytes"))
    total = homes.agg(F.sum("all_bytes")).first()[0] or 0
    shards = math.ceil(total / shard_bytes) or 1
    # A home with more text than a shard takes is split by anchor.
    split = F.when(F.col("all_bytes") > shard_bytes, F.col("anchor")).otherwise(0)
    shard = F.when(crowded, -1).otherwise(F.pmod(F.xxhash64("home", split), F.lit(shards)))
    anchors = anchors.join(homes, "home", "left").select("anchor", shard.alias("shard"))
    as_bytes = F.concat(*(F.unhex(F.lpad(F.hex(x), 16, "0")) for x in ("start", "run")), F.unhex(F.lpad(F.hex("shard"), 16, "0")))
    packed = runs.join(anchors, "anchor").groupBy("ref").agg(F.array_join(F.collect_list(F.hex(as_bytes)), "").alias("runs"))
    packed = saved(packed.select("ref", F.unhex("runs").alias("runs")), "stretches")
    stretches = map_batches(
        texts.join(_for_texts(packed, "runs"), "ref"), _cut_stretches, "shard long, ref long, start long, copies long, stretch binary"
    )
    spans = stretches.where("shard >= 0").groupBy("shard").applyInArrow(_repeats_in_shard, "ref long, spans binary")
    if not anchors.where("shard < 0").isEmpty():
        strings = saved(
            map_batches(stretches.where("shard < 0"), _string_hashes, "digest binary, ref long, start long, copies long"), "strings"
        )
        again = strings.groupBy("digest").agg(F.sum("copies").alias("places")).where("places > 1")
        span = F.concat(*(F.unhex(F.lpad(F.hex(x), 16, "0")) for x in (F.col("start"), F.col("start") + LENGTH)))
        spans = spans.union(strings.join(again, "digest", "left_semi").select("ref", span))
    spans = map_batches(spans.groupBy("ref").agg(F.collect_list("spans").alias("spans")), _union, "ref long, spans binary")
    cut = texts.join(_for_texts(saved(spans, "spans"), "spans"), "ref").select(F.sha2("text", 256).alias("digest"), "text", "spans")
    return map_batches(cut, _kept, "digest string, starts array<long>, ends array<long>, kept binary")


def byte_removal_summary(documents: DataFrame) -> DataFrame:
    """What is left of every document: doc_id, n_bytes, n_removed, n_spans, kept_sha256.

    Rows may repeat a doc_id or lack one; a null text is empty. See repeated_spans.
    """
    cut = saved(
        repeated_spans(documents).select(
            "digest", F.octet_length("kept").alias("kept"), F.size("starts").alias("spans"), F.sha2("kept", 256).alias("kept_sha256")
        ),
        "removed",
    )
    text = F.coalesce("text", F.lit(""))
    docs = documents.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("digest"))
    return docs.join(cut, "digest", "left").select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.coalesce("kept", "n_bytes")).alias("n_removed"),
        F.coalesce("spans", F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("kept_sha256", "digest").alias("kept_sha256"),
    )


def repeated_byte_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed as repeated strings from the documents of a corpus folder, one row per document."""
    return byte_removal_summary(spark.read.parquet(f"{folder}/documents.parquet"))
