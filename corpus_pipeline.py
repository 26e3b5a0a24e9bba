"""From raw documents to training tokens: the stages of a corpus build, in order.

Toxic documents go, one document of each group of near duplicates stays, passages that
an earlier document holds are cut out, documents with benchmark passages go, and what is
left is encoded. Every stage but the last returns the columns of `documents`. Between
stages the documents are written as Parquet, so a stage can be rerun on its own and a
lost executor never repeats earlier ones.

Rows are removed one by one, also where a doc_id is missing or names several of them.
Documents may have any other columns, which all stages keep as they are; only n_chars, if
there is one, follows the text. Null and empty texts pass all stages, and without any
documents every stage returns an empty table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftload.llm.contamination import contaminated
from driftload.llm.frames import saved, small_or_shuffled
from driftload.llm.near_duplicates import near_duplicates
from driftload.llm.pieces import read_tokenizer
from driftload.llm.repeated_passages import without_repeats
from driftload.llm.reused_chunks import TOKENIZER, encoding_summary
from driftload.llm.toxicity import toxicity


def _without(docs: DataFrame, rejected: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Documents but those that `rejected` returns the doc_id of.

    It's given the documents under ids that name one row each: their doc_id, or the number
    of the row if any doc_id is missing or repeated.
    """
    row = "row"
    while row in map(str.lower, docs.columns):
        row += "_"
    unclear = docs.groupBy("doc_id").agg(F.count("*").alias("rows")).where("doc_id is null or rows > 1")
    if unclear.isEmpty():
        rows = docs.withColumn(row, F.col("doc_id"))
    else:
        rows = saved(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    ids = rejected(rows.select(F.col(row).alias("doc_id"), "text")).select(F.col("doc_id").alias(row)).distinct()
    return rows.join(small_or_shuffled(saved(ids, "removed")), row, "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents but the toxic ones, as learned from the labels of the folder."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return _without(docs, lambda rows: toxicity(rows, labels, learned_from=docs).where("predicted = 1"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest doc_id (or row, where ids are unclear)."""
    return _without(docs, lambda rows: near_duplicates(rows).where("not kept"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages that a document with a smaller doc_id holds."""
    cut = without_repeats(docs)
    if "n_chars" not in docs.columns:
        return cut
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the folder's benchmark items."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _without(docs, lambda rows: contaminated(rows, benchmark))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, as counts and digests."""
    return encoding_summary(docs, read_tokenizer(TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), "stage")
    return STAGES[-1][1](spark, docs, folder)
