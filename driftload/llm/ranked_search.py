"""Ranked lexical search: the highest-scoring documents of a corpus for each of many queries.

Rare terms weigh more, and a term counts for less in a long document (see `weight` and
`impacts`). Scores are whole numbers, so equal ones are equal on every machine.

Documents are indexed in blocks of a task. Each term of the queries has a posting list of
the documents that hold it, with a sparse table that answers where its highest impact in
any interval of documents lies. The sum of these answers bounds every score in the
interval. A search takes the intervals with the highest bounds first, scores the document
with the highest impact of each, and goes on with the parts before and after it, until no
interval can reach the documents found so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftload.llm.arrays import separated_slices, words_of
from driftload.llm.frames import map_batches, saved, ship_package

TOP = 20
# Documents of one index block, and intervals that a search splits at once.
BLOCK_DOCUMENTS = 10_000
BLOCK_BYTES = 16 << 20
STEP = 64
# Terms of queries (each once per query) that one pass over the documents handles; more make further passes.
PASS_TERMS = 500_000
# Documents times query terms whose places in the posting lists a search holds at once.
PLACES = 1 << 22
# Letters, digits and all characters beyond ASCII make terms.
SEPARATORS = ~np.array([x >= 128 or chr(x).isalnum() for x in range(256)])
_INDEX = "doc_id long, n_terms long, postings binary"


def weight(documents: int, holding: int) -> int:
    """How much a term counts that `holding` of all `documents` with terms hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impacts(times: np.ndarray, length: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """What a term adds for each unit of its weight, where it stands `times` in a document of `length` terms.

    Half of the most it can add is reached at 1.2 times in a document of average length.
    """
    slope = 75 + 25 * length * documents // terms
    return 1_000_000_000 * times // (1000 * times + 12 * slope)


def _terms(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of a batch and the hashes of their terms, a bounded piece of text at a time."""
    for texts in separated_slices(batch.column("text"), SEPARATORS):
        words = words_of(texts, lower=True, white=SEPARATORS)
        yield np.repeat(np.arange(texts.rows) + texts.first_row, np.diff(words.first)), words.hashes


def _query_terms(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for row, terms in _terms(batch):
        yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(row)), pa.array(terms.view(np.int64))], ["item_id", "term"])


def _postings(wanted: np.ndarray):
    """Step that keeps, for every document with terms, their number and those of `wanted` with their counts."""

    def step(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        lengths = np.zeros(batch.num_rows, np.int64)
        found = [np.empty(0, np.int64)]
        for row, terms in _terms(batch):
            lengths += np.bincount(row, minlength=len(lengths))
            at = np.minimum(np.searchsorted(wanted, terms), len(wanted) - 1)
            hit = wanted[at] == terms
            found.append(row[hit] << 32 | at[hit])
        pairs, times = np.unique(np.concatenate(found), return_counts=True)
        cuts = np.searchsorted(pairs >> 32, np.arange(len(lengths) + 1))
        packed = np.stack([pairs & 0xFFFFFFFF, times], 1).astype("<u4")
        rows = np.flatnonzero(lengths)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(rows)).cast(pa.int64()), pa.array(lengths[rows]), pa.array([packed[cuts[i] : cuts[i + 1]].tobytes() for i in rows], pa.binary())],
            ["doc_id", "n_terms", "postings"],
        )

    return step


def _unpacked(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document (row), term and count of every posting."""
    postings = batch.column("postings")
    sizes = np.diff(np.frombuffer(postings.buffers()[1], np.int32)[postings.offset : postings.offset + len(postings) + 1]) // 8
    terms, times = np.frombuffer(b"".join(postings.to_pylist()), "<u4").astype(np.int64).reshape(-1, 2).T
    return np.repeat(np.arange(len(sizes)), sizes), terms, times


def _holding(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    terms, counts = np.unique(_unpacked(batch)[1], return_counts=True)
    yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(counts)], ["term", "holding"])


class Index:
    """Posting lists of a block of documents, each with a sparse table of its highest impacts."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, terms: np.ndarray, impact: np.ndarray, n_terms: int):
        self.ids = ids
        order = np.argsort(terms * len(ids) + rows)
        self.documents = rows[order].astype(np.int32)
        self.impact = impact[order]
        self.starts = np.searchsorted(terms[order], np.arange(n_terms + 1))
        longest = int(np.diff(self.starts).max(initial=1))
        self.size = len(order)
        best = np.arange(self.size, dtype=np.int32)
        tables = [best]
        for level in range(1, longest.bit_length()):
            best = best.copy()
            other = tables[-1][1 << level - 1 :]
            here = best[: len(other)]
            best[: len(other)] = np.where(self.impact[other] > self.impact[here], other, here)
            tables.append(best)
        self.table = np.concatenate(tables)
        self.level = np.array([max(0, x.bit_length() - 1) for x in range(longest + 1)])

    def highest(self, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Posting with the highest impact between two places of a list, and that impact (0: none there)."""
        level = self.level[end - first]
        a = self.table[np.minimum(level * self.size + first, len(self.table) - 1)]
        b = self.table[np.maximum(level * self.size + end - (1 << level), 0)]
        a = np.where(self.impact[b] > self.impact[a], b, a)
        return a, np.where(end > first, self.impact[a], 0)

    def search(self, terms: np.ndarray, weights: np.ndarray, found: list[tuple[int, int]], top: int) -> list[tuple[int, int]]:
        """The `top` highest of `found` and this block's documents: (-score, doc_id), ascending."""
        size = max(1, PLACES // len(terms))
        for start in range(0, len(self.ids), size):
            found = self._search(terms, weights, found, top, start, min(start + size, len(self.ids)))
        return found

    def _search(self, terms, weights, found, top, start, stop):
        # Place in each list of its first posting at or after each document.
        places = np.zeros((stop - start + 1, len(terms)), np.int32)
        for i, t in enumerate(terms.tolist()):
            listed = self.documents[self.starts[t] : self.starts[t + 1]]
            a, b = np.searchsorted(listed, [start, stop])
            places[listed[a:b] + 1 - start, i] = 1
            places[0, i] = self.starts[t] + a
        np.cumsum(places, axis=0, out=places)
        first, end = np.array([start]), np.array([stop])
        bounds = self.highest(places[:1], places[-1:])[1] @ weights
        while True:
            least, last_id = (-found[-1][0], found[-1][1]) if len(found) == top else (1, np.iinfo(np.int64).max)
            open_ = (bounds > least) | ((bounds == least) & (self.ids[first] <= last_id))
            first, end, bounds = first[open_], end[open_], bounds[open_]
            if not len(first):
                return found
            take = np.argpartition(-bounds, STEP)[:STEP] if len(bounds) > STEP else np.arange(len(bounds))
            a, b = first[take], end[take]
            posting, impact = self.highest(places[a - start], places[b - start])
            split = self.documents[posting[np.arange(len(take)), np.argmax(impact * weights, axis=1)]].astype(np.int64)
            at = places[split - start]
            held = places[split + 1 - start] > at
            scores = np.where(held, self.impact[np.minimum(at, self.size - 1)], 0) @ weights
            found += zip((-scores).tolist(), self.ids[split].tolist(), strict=True)
            found = sorted(x for x in found if x[0] < 0)[:top]
            keep = np.ones(len(first), bool)
            keep[take] = False
            a, b = np.concatenate([a, split + 1]), np.concatenate([split, b])
            a, b = a[a < b], b[a < b]
            first, end = np.append(first[keep], a), np.append(end[keep], b)
            bounds = np.append(bounds[keep], self.highest(places[a - start], places[b - start])[1] @ weights)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches joined up to about BLOCK_DOCUMENTS rows or BLOCK_BYTES."""
    held, rows, size = [], 0, 0
    for batch in batches:
        held.append(batch)
        rows, size = rows + batch.num_rows, size + batch.nbytes
        if rows >= BLOCK_DOCUMENTS or size >= BLOCK_BYTES:
            yield pa.concat_batches(held)
            held, rows, size = [], 0, 0
    if rows:
        yield pa.concat_batches(held)


def _best(scores: DataFrame, keys: list, top: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def ranked_documents(documents: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The `top` highest-scoring documents of each item: item_id, rank (from 1), doc_id, score (above 0).

    `documents` needs doc_id and text, `items` item_id and text; other columns are
    ignored. Terms are runs of letters, digits and characters beyond ASCII, only A-Z
    lower-cased. Null and empty texts have none: such documents aren't found and don't
    count, such items find nothing. Equal scores rank by doc_id. Rows that share an
    item_id are one item with the terms of all. Rows that share a doc_id are ranked one
    by one; those without doc_id count for the weights, but aren't returned.
    """
    kind = items.schema["item_id"].dataType.simpleString()
    terms = map_batches(items.select("item_id", "text"), _query_terms, f"item_id {kind}, term long")
    queries = saved(terms.groupBy("item_id", "term").count(), "query-terms")
    passes = math.ceil(queries.count() / PASS_TERMS)
    out = documents.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for i in range(passes):
        out = out.union(_pass(documents, queries.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i), top))
    return out


def _pass(documents: DataFrame, queries: DataFrame, top: int) -> DataFrame:
    """Search all documents for one pass of queries, which the tasks hold in memory."""
    rows = queries.toArrow().combine_chunks()
    if not len(rows):
        return queries.selectExpr("item_id", "0 as rank", "0L as doc_id", "0L as score")
    wanted, term_of = np.unique(rows["term"].to_numpy().view(np.uint64), return_inverse=True)
    names = rows["item_id"].combine_chunks().dictionary_encode("encode")
    item_of, names = names.indices.to_numpy(), names.dictionary
    index = saved(map_batches(documents.select("doc_id", "text"), _postings(wanted), _INDEX), "postings")
    n_documents, all_terms = index.agg(F.count("*"), F.sum("n_terms")).first()
    holding = np.zeros(len(wanted), np.int64)
    for term, count in map_batches(index, _holding, "term long, holding long").groupBy("term").sum("holding").collect():
        holding[term] = count
    weights = np.array([weight(n_documents, x) for x in holding.tolist()], np.int64)
    order = np.argsort(item_of, kind="stable")
    cuts = np.searchsorted(item_of[order], np.arange(len(names) + 1))
    times = rows["count"].to_numpy()
    asked = [(term_of[x], weights[term_of[x]] * times[x]) for x in (order[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True))]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[list[tuple[int, int]]] = [[] for _ in asked]
        for part in _blocks(batches):
            part = part.sort_by("doc_id")
            documents_of, term, count = _unpacked(part)
            if not len(term):
                continue
            impact = impacts(count, part.column("n_terms").to_numpy()[documents_of], n_documents, all_terms)
            block = Index(part.column("doc_id").to_numpy(), documents_of, term, impact, len(wanted))
            found = [block.search(*query, best, top) for query, best in zip(asked, found, strict=True)]
        out = [(i, doc_id, -score) for i, best in enumerate(found) for score, doc_id in best]
        if out:
            item, *numbers = (pa.array(x, pa.int64()) for x in zip(*out, strict=True))
            yield pa.RecordBatch.from_arrays([names.take(item), *numbers], ["item_id", "doc_id", "score"])

    ship_package(documents.sparkSession)
    kind = queries.schema["item_id"].dataType.simpleString()
    scores = index.where("doc_id is not null").mapInArrow(search, f"item_id {kind}, doc_id long, score long")
    # First the best of each part of the documents, so that no task gets what all tasks found for an item.
    scores = _best(scores, ["item_id", F.pmod(F.xxhash64("doc_id"), F.lit(64))], top).drop("rank")
    return _best(scores, ["item_id"], top).select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents of a corpus folder that match each benchmark item best."""
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    return ranked_documents(read("documents"), read("benchmark"))
