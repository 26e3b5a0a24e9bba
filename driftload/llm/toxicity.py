"""Toxicity scores from subword embeddings and a linear softmax, trained together in numpy.

A word is the average of the vectors of its character n-grams and of itself, so an unseen
misspelling or inflection shares most of its vector with known words. A stretch of two
words is the average of its words, and a softmax layer turns that into two classes. A text
is as toxic as its most toxic stretch: one insult in a long text counts as much as in a
short one. Training looks at that stretch of each text too, in every pass anew.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftload.llm.arrays import _VALUES, LOWER, Texts, span_hashes, text_slices, words_of
from driftload.llm.frames import map_batches

# At most so many labelled texts that are clean and toxic are learned from, the same in every run.
SAMPLE = (4000, 1500)
THRESHOLD = 0.3
GRAMS, BUCKETS, SIZE = (3, 4, 5), 1 << 20, 8
# Subwords in fewer of the labelled texts have no vector: they would only be learned by heart.
LEAST_TEXTS = 5
STRETCH, STEP = 2, 1
PASSES, RATE, DECAY = 40, 0.02, 0.02
# Spread of the softmax layer's first weights, and the share of toxic texts in the loss.
OUT, TOXIC_SHARE = 20.0, 0.25


@dataclass
class Bags:
    """Texts as words, and distinct words as subwords.

    word[first[i]:first[i + 1]] numbers the words of text i; word j has the subwords
    gram[bounds[j]:bounds[j + 1]].
    """

    word: np.ndarray
    first: np.ndarray
    gram: np.ndarray
    bounds: np.ndarray

    def word_means(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(weights[self.gram], self.bounds[:-1]) / np.diff(self.bounds)


def bags_of(texts: Texts) -> Bags:
    words = words_of(texts, lower=True)
    distinct, at, word = np.unique(words.hashes, return_index=True, return_inverse=True)
    starts, ends = words.starts[at], words.ends[at]
    values = _VALUES[LOWER[texts.data]]
    owners, grams = [np.arange(len(distinct))], [distinct]
    for n in GRAMS:
        count = np.maximum(ends - starts - n + 1, 0)
        owner = np.repeat(np.arange(len(distinct)), count)
        begin = np.arange(int(count.sum())) + np.repeat(starts - np.cumsum(count) + count, count)
        owners.append(owner)
        grams.append(span_hashes(values, begin, begin + n))
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    gram = (np.concatenate(grams)[order] % np.uint64(BUCKETS)).astype(np.int32)
    return Bags(word, words.first, gram, np.append(0, np.cumsum(np.bincount(owner, minlength=len(distinct)))))


def _merged(parts: list[Bags]) -> Bags:
    words = np.cumsum([0] + [len(x.bounds) - 1 for x in parts])
    places = np.cumsum([0] + [len(x.word) for x in parts])
    grams = np.cumsum([0] + [len(x.gram) for x in parts])
    return Bags(
        np.concatenate([x.word + n for x, n in zip(parts, words, strict=False)]),
        np.concatenate([[0]] + [x.first[1:] + n for x, n in zip(parts, places, strict=False)]),
        np.concatenate([x.gram for x in parts]),
        np.concatenate([[0]] + [x.bounds[1:] + n for x, n in zip(parts, grams, strict=False)]),
    )


def _stretches(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and text of all stretches of words; a text without words has an empty one."""
    first = first.astype(np.int32)  # half the memory, as there is a stretch for every word
    counts = np.maximum(1, -(-(np.diff(first) - STRETCH) // STEP) + 1)
    text = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    number = np.arange(len(text), dtype=np.int32) - np.repeat(np.cumsum(counts, dtype=np.int32) - counts, counts)
    begin = first[text] + number * STEP
    return begin, np.minimum(begin + STRETCH, first[text + 1]), text


def _highest(bags: Bags, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The highest mean of word weights over the stretches of each text, and where it is."""
    begin, end, text = _stretches(bags.first)
    sums = np.append(0, np.cumsum(bags.word_means(weights)[bags.word])) if len(bags.word) else np.zeros(1)
    means = (sums[end] - sums[begin]) / np.maximum(end - begin, 1)
    highest = np.maximum.reduceat(means, np.flatnonzero(np.diff(text, prepend=-1)))
    best = np.flatnonzero(means == highest[text])
    best = best[np.flatnonzero(np.diff(text[best], prepend=-1))]
    return highest, begin[best], end[best]


def _texts_with(bags: Bags) -> np.ndarray:
    """Number of texts that hold each subword."""
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for a, b in zip(bags.first[:-1], bags.first[1:], strict=True):
        word = np.unique(bags.word[a:b])
        begin, sizes = bags.bounds[word], bags.bounds[word + 1] - bags.bounds[word]
        at = np.arange(int(sizes.sum())) + np.repeat(begin - np.cumsum(sizes) + sizes, sizes)
        counts[np.unique(bags.gram[at])] += 1
    return counts


@dataclass
class Model:
    """What remains of the trained layers for scoring: a weight per subword, and the bias.

    Of a text without words only `share` is known: how many of the labelled texts are toxic.
    """

    weights: np.ndarray
    bias: float
    share: float = 0.0

    def scores(self, texts: Texts) -> np.ndarray:
        bags = bags_of(texts)
        highest, _, _ = _highest(bags, self.weights)
        scores = 1 / (1 + np.exp(-np.clip(highest + self.bias, -30, 30)))
        return np.where(np.diff(bags.first) > 0, scores, self.share)


def train(texts: pa.Array, toxic: np.ndarray, passes: int = PASSES) -> Model:
    """Fit embeddings and softmax to labelled texts. With one class or none, every score is 0."""
    toxic = np.asarray(toxic, dtype=bool)
    if not toxic.any():
        return Model(np.zeros(BUCKETS), -30.0)
    bags = _merged([bags_of(x) for x in text_slices(texts)])
    known = np.flatnonzero(_texts_with(bags) >= LEAST_TEXTS)
    row_of = np.full(BUCKETS, len(known), dtype=np.int32)  # the last row stays zero
    row_of[known] = np.arange(len(known))
    bags.gram = row_of[bags.gram]
    rows = len(known) + 1
    random = np.random.Generator(np.random.PCG64(5))
    layers = [random.normal(0, 0.01, (rows, SIZE)), random.normal(0, OUT, (SIZE, 2)), np.zeros(2)]
    layers[0][-1] = 0
    moments = [(np.zeros_like(x), np.zeros_like(x)) for x in layers]
    share = np.where(toxic, TOXIC_SHARE / toxic.sum(), (1 - TOXIC_SHARE) / max((~toxic).sum(), 1))[:, None]
    target = np.stack([~toxic, toxic], axis=1)
    for step in range(1, passes + 1):
        vectors, out, bias = layers
        _, begin, end = _highest(bags, vectors @ (out[:, 1] - out[:, 0]))
        sizes = end - begin
        at = np.arange(int(sizes.sum())) + np.repeat(begin - np.cumsum(sizes) + sizes, sizes)
        word, text = bags.word[at], np.repeat(np.arange(len(sizes)), sizes)
        grams = np.diff(bags.bounds)[word]
        gram = bags.gram[np.arange(int(grams.sum())) + np.repeat(bags.bounds[word] - np.cumsum(grams) + grams, grams)]
        owner, weight = np.repeat(text, grams), np.repeat(1 / (grams * sizes[text]), grams)
        hidden = np.stack([np.bincount(owner, vectors[gram, k] * weight, len(sizes)) for k in range(SIZE)], axis=1)
        logits = hidden @ out + bias
        chances = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = (chances / chances.sum(axis=1, keepdims=True) - target) * share
        back = error @ out.T
        slopes = [
            np.stack([np.bincount(gram, back[owner, k] * weight, rows) for k in range(SIZE)], axis=1),
            hidden.T @ error,
            error.sum(axis=0),
        ]
        slopes[0][-1] = 0
        layers[0] *= 1 - DECAY
        for layer, slope, (mean, square) in zip(layers, slopes, moments, strict=True):  # Adam
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            layer -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    vectors, out, bias = layers
    weights = np.zeros(BUCKETS, dtype=np.float32)
    weights[known] = (vectors @ (out[:, 1] - out[:, 0]))[:-1]
    return Model(weights, float(bias[1] - bias[0]), float(toxic.mean()))


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learned from: a quarter, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit(documents: DataFrame, labels: DataFrame) -> Model:
    """Train on a bounded sample of labelled documents outside the held-out quarter."""
    usable = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    order = F.xxhash64("doc_id")
    some = [usable.where(F.col("toxic") == x).orderBy(order).limit(SAMPLE[x]) for x in (0, 1)]
    chosen = F.broadcast(some[0].union(some[1]).groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    rows = documents.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "text", "toxic").toArrow()
    rows = rows.take(pa.compute.sort_indices(rows, [("doc_id", "ascending")]))
    return train(rows["text"], rows["toxic"].to_numpy() == 1)


def toxicity(documents: DataFrame, labels: DataFrame, learned_from: DataFrame | None = None) -> DataFrame:
    """Score every text: doc_id, held_out, score (0 to 1), predicted (1 from a score of 0.3).

    `labels` has doc_id and toxic (0 or 1; other values and nulls are ignored; if a doc_id
    has both, it is toxic). Only texts enter a score. Null texts count as empty; all texts
    without words have the same score. Other columns are ignored. The doc_ids of `labels`
    are those of `learned_from`, if given.
    """
    spread = documents.sparkSession.sparkContext.broadcast(fit(documents if learned_from is None else learned_from, labels))  # 1 MB

    def score(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        scores = np.concatenate([spread.value.scores(x) for x in text_slices(batch.column("text"))])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(scores)], names=["doc_id", "score"])

    scored = map_batches(documents.select("doc_id", "text"), score, "doc_id long, score double")
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of a corpus folder's documents, one row per document."""
    return toxicity(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
