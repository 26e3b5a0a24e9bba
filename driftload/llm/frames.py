"""Small DataFrame helpers that the corpus operators share."""

from __future__ import annotations

import ctypes
import gc
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

# Bytes up to which a saved table is broadcast. Larger ones are joined by a shuffle, with the same result.
BROADCAST_BYTES = 64 << 20
# Bytes of the batches in which rows travel to Python. Spark's own limit is ten times as
# high, and a task holds a batch several times over.
BATCH_BYTES = 6 << 20
_shipped: set[str] = set()
_caches: list = []
_current_step = ""


def kept_in_process(function: Callable) -> Callable:
    """Cache what a step builds at some cost, for its later tasks in the same Python process.

    Processes outlive their tasks and go on with those of other steps; these drop it.
    """
    cached = lru_cache(2)(function)
    _caches.append(cached)
    return cached


def give_back_memory() -> None:
    """Return freed memory to the system, which allocators otherwise keep for themselves."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def begin_step(name: str) -> None:
    """Drop what an earlier step left in this Python process."""
    global _current_step
    if name != _current_step:
        _current_step = name
        for cached in _caches:
            cached.cache_clear()
        gc.collect()
        give_back_memory()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application: tasks import it there.

    Also bounds the batches that this session's tasks exchange with Python.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        _shipped.add(context.applicationId)
        package = Path(__file__).parents[1]
        archive = f"{tempfile.mkdtemp(prefix='driftload-package-')}/{package.name}"
        context.addPyFile(shutil.make_archive(archive, "zip", package.parent, package.name))


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder that driver and executors share.

    It is read from the session. Only a local session without one gets a temporary
    folder, as driver and executors are one process there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="driftload-llm-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder under the shared one that no other run uses."""
    ship_package(spark)
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str = "step") -> DataFrame:
    """Write a table that later steps read more than once, and read it back.

    The files lie in the shared folder, so a lost executor costs no recomputation.
    """
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _bytes(column: Column, kind: DataType) -> Column:
    """About the memory that a value takes."""
    if isinstance(kind, StructType):
        return sum((_bytes(column[x.name], x.dataType) for x in kind.fields), F.lit(16))
    if isinstance(kind, ArrayType):
        return F.coalesce(F.greatest(F.size(column), F.lit(0)) * 8, F.lit(0)) + 16
    if isinstance(kind, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(column), F.lit(0)) + 16
    return F.lit(16)


def small_or_shuffled(table: DataFrame, most: int = BROADCAST_BYTES) -> DataFrame:
    """Mark a saved table for broadcast if the bytes of its rows prove it small."""
    size = sum((_bytes(F.col(f"`{x.name}`"), x.dataType) for x in table.schema.fields), F.lit(0))
    total = table.agg(F.sum(size.cast("long"))).first()[0] or 0
    return F.broadcast(table) if total <= most else table


def map_batches(df: DataFrame, step: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]], schema: StructType | str) -> DataFrame:
    """Apply `step` to every Arrow batch of a table, inside the executors."""

    name = uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin_step(name)
        for batch in batches:
            if batch.num_rows:
                yield from step(batch)
        give_back_memory()

    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)
