"""Token files: Parquet with one list of ids per document, in doc_id order.

Each file is a shard of consecutive documents. Ids of a vocabulary repeat, so Parquet
stores them dictionary-encoded in as few bits as the vocabulary needs. Row groups and
pages are small and carry min-max indexes on doc_id; a reader of a few documents, or of
the columns without ids, touches only those pages.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftload.llm.arrays import text_slices
from driftload.llm.frames import kept_in_process, map_batches, new_folder
from driftload.llm.pieces import PieceEncoder, library_encoder, load_tokenizer, read_tokenizer

TOKENIZER, END_ID = "word_bpe_49k.json", 1
ROW_GROUP_BYTES, PAGE_BYTES = 32 << 20, 256 << 10
_FILE = "doc_id long, shard int, start_in_shard long, n_tokens long, ids array<int>"


@kept_in_process
def _encoder(definition: str) -> PieceEncoder:
    return PieceEncoder(library_encoder(load_tokenizer(definition)))


def _with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append the end id to the ids of every row."""
    out = np.full(len(ids) + len(bounds) - 1, end_id, dtype=np.int32)
    closes = bounds[1:] + np.arange(len(bounds) - 1)
    keep = np.ones(len(out), dtype=bool)
    keep[closes] = False
    out[keep] = ids
    return out, bounds + np.arange(len(bounds))


def write_token_files(documents: DataFrame, folder: str, definition: str, end_id: int = END_ID) -> None:
    """Encode all texts and write them to `folder`, ascending by doc_id over all files.

    Null texts count as empty and hold only the end id. Rows without doc_id come
    first; rows that repeat one stand together, ordered by a hash of their text.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, start = _encoder(definition), TaskContext.get().partitionId(), 0
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                ids, bounds = _with_end(*encoder.encode(texts), end_id)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(texts.first_row, texts.rows).cast(pa.int64()),
                        pa.array(np.full(texts.rows, shard, dtype=np.int32)),
                        pa.array(start + bounds[:-1]),
                        pa.array(np.diff(bounds)),
                        pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(ids)),
                    ],
                    names=["doc_id", "shard", "start_in_shard", "n_tokens", "ids"],
                )
                start += len(ids)

    order = ["doc_id", F.xxhash64("text")]
    ordered = documents.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    (
        ordered.mapInArrow(encode, _FILE)
        .write.option("parquet.block.size", ROW_GROUP_BYTES)
        .option("parquet.page.size", PAGE_BYTES)
        .option("compression", "zstd")
        .parquet(folder)
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of token files: doc_id, start (ids of all documents before it), n_tokens, ids."""
    files = spark.read.schema(_FILE).parquet(folder)
    shards = files.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    # One row per file, so the running sum is as short as the list of files.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return files.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("before") + F.col("start_in_shard")).alias("start"), "n_tokens", "ids"
    )


def _checksums(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    ids = batch.column("ids")
    data = np.ascontiguousarray(ids.flatten().to_numpy(), dtype="<u4").view(np.uint8)
    bounds = 4 * np.append(0, np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False)))
    sums = [zlib.crc32(data[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    yield pa.RecordBatch.from_arrays(
        [*(batch.column(x) for x in ("doc_id", "start", "n_tokens")), pa.array(sums, pa.int64())],
        names=["doc_id", "start", "n_tokens", "ids_crc32"],
    )


def token_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write a corpus folder's documents as token files and describe what the files hold.

    Returns doc_id, start, n_tokens and the CRC-32 of the ids as little-endian 32-bit
    numbers, all from the files.
    """
    target = new_folder(spark, "tokens")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), target, read_tokenizer(TOKENIZER))
    return map_batches(
        read_token_files(spark, target), _checksums, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
