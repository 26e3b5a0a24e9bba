"""Benchmark passages in documents, found also when some of their words were changed.

Documents are searched for windows of the length of each benchmark item that differ from
it by at most a quarter of its words (inserted, deleted or replaced).

1. Of any `edits + 1` words of an item at least one stands unchanged in such a window. The
   words that are rarest in the texts at hand are looked up; each hit names a window.
2. Window and item are embedded by random walks (CGK): a walk reads one word a step and
   moves on or stays by a random bit of step and word. After an edit the two walks soon
   meet again, so few edits leave most steps equal.
3. Every repetition compares a few sampled steps. A window that agrees with its item in
   all samples of any repetition is a candidate. 96 repetitions find a window that agrees
   in 40 % of the steps with a chance above 99.8 %. Deleted words leave a shorter passage,
   so windows are compared at their full length and at lengths with fewer words.
4. The exact edit distance decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftload.llm.arrays import LOWER, Texts, text_slices, words_of
from driftload.llm.frames import map_batches

EDITS = 0.25
WALKS, SAMPLES_OF_WALK, SAMPLED_STEPS = 8, 12, 3
# Lengths at which a window is compared: the item's, less these shares of the edits allowed.
SHORTER = (0, 0.5, 1)
# Bytes of benchmark text that go to every task at once; more are searched in several passes.
ITEM_BYTES = 8 << 20
_STEPS = 2_000_000  # steps of walks compared at a time
_PLAIN = np.array([b if chr(LOWER[b]).isalnum() or b >= 128 else 32 for b in range(256)], dtype=np.uint8)


def _plain_words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all rows without case and punctuation, and the first word of each row."""
    words = words_of(Texts(_PLAIN[texts.data], texts.offsets, texts.first_row), lower=True)
    return words.hashes, words.first


@dataclass
class Items:
    """Benchmark items as numbers of their distinct words."""

    ids: np.ndarray
    vocabulary: np.ndarray
    words: np.ndarray
    first: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.first)


def read_items(ids: np.ndarray, texts: pa.Array) -> Items:
    """Items that hold at least one word."""
    parts = [_plain_words(x) for x in text_slices(texts, 1 << 62)]
    hashes, first = parts[0] if parts else (np.empty(0, np.uint64), np.zeros(1, np.int64))
    vocabulary, words = np.unique(hashes, return_inverse=True)
    full = np.diff(first) > 0
    return Items(ids[full], vocabulary, words, np.append(first[:-1][full], first[-1]))


def _spread(begin: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges begin, begin + 1, ... and the range of each."""
    owner = np.repeat(np.arange(len(count)), count)
    return np.arange(len(owner)) + np.repeat(begin - np.cumsum(count) + count, count), owner


def _hits(items: Items, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Items and starts of their possible windows, by their rarest words."""
    known = np.flatnonzero(codes >= 0)
    places = known[np.argsort(codes[known], kind="stable")]
    counts = np.bincount(codes[known], minlength=len(items.vocabulary))
    before = np.cumsum(counts) - counts
    item = np.repeat(np.arange(len(items.ids)), items.sizes)
    order = np.lexsort((counts[items.words], item))
    rank = np.arange(len(order)) - items.first[item[order]]
    chosen = order[rank <= (EDITS * items.sizes[item[order]]).astype(int)]
    code = items.words[chosen]
    at, owner = _spread(before[code], counts[code])
    place = chosen[owner] - items.first[item[chosen[owner]]]
    pairs = np.unique(np.stack([item[chosen[owner]], places[at] - place], axis=1), axis=0)
    return pairs[:, 0], pairs[:, 1]


def _walk(codes: np.ndarray, begin: np.ndarray, end: np.ndarray, steps: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """CGK embeddings of codes[begin:end]: the word read at each step, -2 behind the end, and its place."""
    out = np.full((steps, len(begin)), -2, dtype=np.int64)
    places = np.empty((steps, len(begin)), dtype=np.int64)
    at = begin.copy()
    for step in range(steps):
        inside = at < end
        word = np.where(inside, codes[np.minimum(at, len(codes) - 1)], -2)
        out[step], places[step] = word, at
        # A random bit for each pair of step and word.
        bit = ((word.astype(np.uint64) + np.uint64(step * 1_000_003 + seed * 7_368_787)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)
        at += inside & (bit * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(63)).astype(bool)
    return out, places


def _alike(items: Items, item: np.ndarray, codes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Whether item and window, at any of its lengths, agree in all sampled steps of any repetition."""
    found = np.zeros(len(item), dtype=bool)
    sizes = items.sizes[item]
    steps = 2 * int(sizes.max())
    for seed in range(WALKS):
        of_item, _ = _walk(items.words, items.first[item], items.first[item + 1], steps, seed)
        window, places = _walk(codes, begin, end, steps, seed)
        samples = np.random.Generator(np.random.PCG64(seed)).random((SAMPLES_OF_WALK, SAMPLED_STEPS))
        for share in SHORTER:
            # A shorter window is walked alike up to its end.
            last = end - (share * EDITS * sizes).astype(int)
            same = np.where(places < last, window, -2) == of_item
            for sample in samples:
                found |= np.logical_and.reduce([same[(2 * x * sizes).astype(int), np.arange(len(item))] for x in sample])
    return found


def _distances(items: Items, item: np.ndarray, codes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Least word edits between each item and any part of codes[begin:end]."""
    width, sizes = int((end - begin).max()), items.sizes[item]
    row = np.zeros((len(item), width + 1), dtype=np.int32)
    out = np.zeros(len(item), dtype=np.int32)
    column = np.arange(width)
    at = begin[:, None] + column
    text = np.where(at < end[:, None], codes[np.minimum(at, len(codes) - 1)], -3)
    for i in range(int(sizes.max())):
        word = items.words[np.minimum(items.first[item] + i, len(items.words) - 1)]
        new = np.empty_like(row)
        new[:, 0] = i + 1
        new[:, 1:] = np.minimum(row[:, :-1] + (text != word[:, None]), row[:, 1:] + 1)
        # Insertions: the least value to the left plus the distance from it.
        new = np.minimum.accumulate(new - np.arange(width + 1), axis=1) + np.arange(width + 1)
        row = new.astype(np.int32)
        out = np.where(sizes == i + 1, row.min(axis=1), out)
    return out


def search(items: Items, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, item and least edits of every item that a text of the slice holds."""
    hashes, first = _plain_words(texts)
    if not len(hashes) or not len(items.ids):
        return (np.empty(0, dtype=np.int64),) * 3
    codes = np.minimum(np.searchsorted(items.vocabulary, hashes), len(items.vocabulary) - 1)
    codes = np.where(items.vocabulary[codes] == hashes, codes, -1)
    item, start = _hits(items, codes)
    found = []
    most_hits = max(1, _STEPS // (2 * int(items.sizes.max())))
    for at in range(0, len(item), most_hits):
        i, s = item[at : at + most_hits], start[at : at + most_hits]
        size = items.sizes[i]
        most = (EDITS * size).astype(int)
        # The word that led here lies in the window, and so does the row that holds it.
        middle = np.clip(s + size // 2, 0, len(codes) - 1)
        row = np.searchsorted(first, middle, side="right") - 1
        begin, end = np.maximum(s, first[row]), np.minimum(s + size, first[row + 1])
        near = np.flatnonzero(end - begin >= size - 2 * most)
        near = near[_alike(items, i[near], codes, begin[near], end[near])] if len(near) else near
        if len(near):
            i, row, most = i[near], row[near], most[near]
            begin = np.maximum(begin[near] - most, first[row])
            end = np.minimum(end[near] + most, first[row + 1])
            edits = _distances(items, i, codes, begin, end)
            close = edits <= most
            if close.any():
                found.append(np.stack([row[close], i[close], edits[close]]))
    if not found:
        return (np.empty(0, dtype=np.int64),) * 3
    row, item, edits = np.concatenate(found, axis=1)
    order = np.lexsort((edits, item, row))
    new = np.flatnonzero(np.append(True, (np.diff(row[order]) != 0) | (np.diff(item[order]) != 0)))
    return row[order[new]], item[order[new]], edits[order[new]]


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item: doc_id, item_id, edits, n_words (of the item).

    `benchmark` has item_id and text. One row per document and item, with the fewest word
    edits found. Items without item_id, and items and texts that are null or without words, match nothing. Items with
    equal texts are found each; rows of documents that repeat are found each. Other columns
    are ignored, and with an empty table the result is empty.
    """
    docs, items = documents.select("doc_id", "text"), benchmark.select("item_id", "text").where("item_id is not null and text is not null")
    passes = math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / ITEM_BYTES) or 1
    schema = "doc_id long, item_id long, edits int, n_words int"

    def searched(part: DataFrame) -> DataFrame:
        table = part.toArrow()
        spread = documents.sparkSession.sparkContext.broadcast(
            read_items(table["item_id"].to_numpy(), table["text"].combine_chunks())
        )

        def step(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            items = spread.value
            for texts in text_slices(batch.column("text")):
                row, item, edits = search(items, texts)
                ids = batch.column("doc_id").take(pa.array(row + texts.first_row)).cast(pa.int64())
                columns = [pa.array(items.ids[item]).cast(pa.int64()), pa.array(edits, pa.int32()), pa.array(items.sizes[item], pa.int32())]
                yield pa.RecordBatch.from_arrays([ids, *columns], names=["doc_id", "item_id", "edits", "n_words"])

        return map_batches(docs, step, schema)

    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    found = searched(items.where(block == 0))
    for i in range(1, passes):
        found = found.union(searched(items.where(block == i)))
    return found


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in a corpus folder's documents, one row per document and item."""
    return contaminated(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
