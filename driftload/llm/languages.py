"""Language identification by cross-parsing.

For every language a suffix automaton holds all substrings of a sample of its texts. A
text is parsed from left to right into the longest phrases that the sample holds. The
better the sample knows the language, the longer the phrases: the language that needs the
fewest wins. Samples have about the same size; what is left of the difference is
normalised by the bits that name a place in the sample.

All texts of a slice are parsed side by side, one character of each at a time, in
stretches of 256 bytes. So a very long text takes no longer than many short ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftload.llm.arrays import LOWER, Texts, text_slices
from driftload.llm.frames import map_batches

# A language is learned from at most so many distinct texts and about so many bytes in all. Each
# text has an equal part in them, in pieces of so many characters spread over all of it.
SAMPLE_TEXTS, SAMPLE_BYTES, PIECE = 100, 24_000, 60
STRETCH = 256
UNKNOWN = "und"
_LETTERS = np.array([97 <= b <= 122 or b >= 128 for b in range(256)])


def _folded(data: np.ndarray) -> np.ndarray:
    """Bytes in lower case (ASCII and Latin-1 letters); all that is no letter becomes a space."""
    out = np.where(_LETTERS[LOWER[data]], LOWER[data], 32).astype(np.uint8)
    out[1:][(data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)] += 32
    return out


def suffix_automaton(data: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton for all substrings; state 0 is the start."""
    following, link, length = [{}], [-1], [0]
    last = 0
    for byte in data:
        new = len(following)
        following.append({})
        link.append(0)
        length.append(length[last] + 1)
        state = last
        while state >= 0 and byte not in following[state]:
            following[state][byte] = new
            state = link[state]
        if state >= 0:
            found = following[state][byte]
            if length[found] == length[state] + 1:
                link[new] = found
            else:
                twin = len(following)
                following.append(following[found].copy())
                link.append(link[found])
                length.append(length[state] + 1)
                link[found] = link[new] = twin
                while state >= 0 and following[state].get(byte) == found:
                    following[state][byte] = twin
                    state = link[state]
        last = new
    return following


@dataclass
class Model:
    """Automata of all languages in one table of next states; 0 stands for none."""

    languages: list[str]
    symbols: np.ndarray
    table: np.ndarray
    starts: np.ndarray
    bits: np.ndarray

    def phrases(self, texts: Texts) -> np.ndarray:
        """Phrases that each text needs in each language."""
        codes = self.symbols[_folded(texts.data)]
        width = int(self.symbols.max()) + 1
        sizes = np.diff(texts.offsets)
        counts = -(-sizes // STRETCH)
        text = np.repeat(np.arange(len(sizes)), counts)
        begin = (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * STRETCH
        length = np.minimum(sizes[text] - begin, STRETCH)
        begin += texts.offsets[text]
        order = np.argsort(-length, kind="stable")
        text, begin, length = text[order], begin[order], length[order]
        state = np.repeat(self.starts[:, None], len(text), axis=1)
        phrases = np.ones(state.shape, dtype=np.int32)
        restart = self.table[self.starts[:, None] * width + np.arange(width)]
        restart = np.where(restart > 0, restart, self.starts[:, None]).astype(np.int32)
        for t, active in enumerate(np.searchsorted(-length, -np.arange(STRETCH), side="left")):
            if not active:
                break
            code = codes[begin[:active] + t]
            now = self.table.take(state[:, :active] * width + code)
            ended = now == 0
            phrases[:, :active] += ended
            state[:, :active] = np.where(ended, restart[:, code], now)
        return np.stack([np.bincount(text, x, len(sizes)) for x in phrases], axis=1)


def train(samples: dict[str, list[str]]) -> Model:
    """Build the automata; a language whose texts hold no letter is left out."""
    joined = {}
    for language, texts in sorted(samples.items()):
        data = _folded(np.frombuffer(" ".join(texts).encode(), dtype=np.uint8))
        if (data != 32).any():
            joined[language] = data.tobytes()
    symbols = np.zeros(256, dtype=np.int32)
    used = sorted({b for x in joined.values() for b in x})
    symbols[used] = np.arange(1, len(used) + 1)
    width, rows, starts = len(used) + 1, [np.zeros((1, len(used) + 1), dtype=np.int32)], []
    for data in joined.values():
        automaton, offset = suffix_automaton(data), sum(map(len, rows))
        table = np.zeros((len(automaton), width), dtype=np.int32)
        for state, following in enumerate(automaton):
            for byte, to in following.items():
                table[state, symbols[byte]] = to + offset
        rows.append(table)
        starts.append(offset)
    bits = np.array([math.log2(len(x) + 1) for x in joined.values()])
    return Model(list(joined), symbols, np.concatenate(rows).ravel(), np.array(starts, dtype=np.int32), bits)


def held_out(doc_id: Column) -> Column:
    """Documents that are never learned from: a third, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def spread_sample(text: Column, size: Column) -> Column:
    """About `size` bytes of a text, in pieces at equal distances from its start to its end."""
    length = F.length(text)
    pieces = F.greatest(F.lit(2), F.ceil(size * length / F.octet_length(text) / PIECE)).cast("int")
    begin = lambda i: (F.lit(1) + F.floor(i * (length - PIECE) / (pieces - 1))).cast("int")
    cut = F.transform(F.sequence(F.lit(0), pieces - 1), lambda i: F.substring(text, begin(i), F.lit(PIECE)))
    return F.when(length <= pieces * PIECE, text).otherwise(F.array_join(cut, " "))


def fit(documents: DataFrame) -> Model:
    """Learn from a bounded sample of the labelled documents outside the held-out third."""
    usable = documents.where(F.col("lang").isNotNull() & (F.length("text") > 0) & ~held_out(F.col("doc_id")))
    usable = usable.select("lang", "text", F.xxhash64("text").alias("text_id"))
    of_language = Window.partitionBy("lang")
    chosen = (
        usable.select("lang", "text_id").distinct()
        .withColumn("n", F.row_number().over(of_language.orderBy("text_id"))).where(F.col("n") <= SAMPLE_TEXTS)
        .select("lang", "text_id", (SAMPLE_BYTES / F.count("*").over(of_language)).alias("size"))
    )
    rows = usable.join(F.broadcast(chosen), ["lang", "text_id"])
    rows = rows.select("lang", "text_id", spread_sample(F.col("text"), F.col("size")).alias("text"))
    samples: dict[str, list[str]] = {}
    for row in sorted(rows.groupBy("lang", "text_id").agg(F.min("text").alias("text")).collect(), key=lambda x: x.text_id):
        samples.setdefault(row.lang, []).append(row.text)
    return train(samples)


def languages(documents: DataFrame) -> DataFrame:
    """Predict the language of every text: doc_id, held_out, lang_pred, score.

    `documents` has doc_id, text and lang; only texts enter a prediction, and other
    columns are ignored. score is near 1 if the runner-up needs many more phrases.
    Texts that are null or hold no letter are `und` with score 0, and so is every text
    if there is nothing to learn from. Ties go to the first language in the alphabet.
    """
    model = fit(documents)
    spread = documents.sparkSession.sparkContext.broadcast(model)  # about 10 MB a language

    def predict(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        model = spread.value
        names = pa.array(model.languages)
        for texts in text_slices(batch.column("text")):
            cost = model.phrases(texts) * (model.bits / model.bits.max())
            best = cost.argmin(axis=1)
            score = 1 / np.exp(cost.min(axis=1, keepdims=True) - cost).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(texts.first_row, texts.rows).cast(pa.int64()), names.take(pa.array(best)), pa.array(score),
                 batch.column("lettered").slice(texts.first_row, texts.rows)],
                names=["doc_id", "lang_pred", "score", "lettered"],
            )

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    rows = documents.select("doc_id", "text", lettered)
    if model.languages:
        rows = map_batches(rows, predict, "doc_id long, lang_pred string, score double, lettered boolean")
    else:
        rows = rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("lettered"))
    return rows.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.when(F.col("lettered"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of a corpus folder's documents, one row per document."""
    return languages(spark.read.parquet(f"{folder}/documents.parquet"))
