"""Time that tasks spend on each data file, measured where its records pass through."""

from __future__ import annotations

import sys
import time

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftload.operators.loads import CHECKED_SCHEMA, LOAD_KEYS

# Executors receive these functions by value, so they run without this package
# being installed on the cluster.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TIMED_SCHEMA = f"{CHECKED_SCHEMA}, seconds double"


def with_seconds(batches):
    """Add to every record its share of the time that its task took since the last batch.

    A task pulls its records, so that time covers reading, parsing and checking a batch
    and writing the one before.
    """
    before = time.perf_counter()
    for batch in batches:
        now = time.perf_counter()
        share = pa.array([(now - before) / max(1, batch.num_rows)] * batch.num_rows, pa.float64())
        before = now
        yield pa.RecordBatch.from_arrays([*batch.columns, share], [*batch.schema.names, "seconds"])


def file_metrics(timed: DataFrame, outcomes: DataFrame, sizes: DataFrame) -> DataFrame:
    """Rows loaded, decoded bytes and seconds of each load's data file; 0 where it has none."""
    seconds = timed.groupBy(*LOAD_KEYS).agg(F.sum("seconds").alias("seconds"))
    sizes = sizes.select("archive_id", F.col("member").alias("data_member"), "bytes")
    zero = lambda name, kind: F.coalesce(name, F.lit(0)).cast(kind).alias(name)
    return (
        outcomes.join(seconds, LOAD_KEYS, "left")
        .join(sizes, ["archive_id", "data_member"], "left")
        .select("version_table", *LOAD_KEYS, "data_member", F.col("rows_loaded").alias("rows"), zero("bytes", "bigint"), zero("seconds", "double"))
    )
