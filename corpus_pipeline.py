"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir), where docs is what the stage before it kept, and returns a DataFrame.  All but the
last return documents with their original columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import jobs, mixing, near_duplicates, packing, quality, repeated_passages
from ledgerlens.llm.tables import lookup, row_key, whole_row, written


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules, learned from the labels, do not reject."""
    measured = quality.text_statistics(docs.select(whole_row(), "doc_id", "text"), ["_row", "doc_id"])
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return quality.score_quality(measured, labels).filter(F.col("score") >= jobs.REJECT_BELOW).select("_row.*")


def distinct_documents(docs: DataFrame) -> DataFrame:
    """(_row, _id): one row per doc_id and text.  _id is the doc_id or, where rows share that or lack it, a hash of both."""
    repeated = written(docs.groupBy(F.col("doc_id").alias("_repeated")).count().filter("count > 1 or _repeated is null").select("_repeated"), "repeated-ids")
    same = F.col("doc_id").eqNullSafe(F.col("_repeated"))
    single = docs.join(repeated, same, "left_anti").select(whole_row(), F.col("doc_id").cast("long").alias("_id"))
    shared = docs.join(repeated, same, "left_semi").select(whole_row(), *row_key("doc_id", "text")).dropDuplicates(["_k1", "_k2"])
    return single.unionByName(shared.select("_row", F.col("_k1").alias("_id")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles, and one row per doc_id and text."""
    documents = distinct_documents(docs)
    groups = near_duplicates.near_duplicate_groups(documents.select(F.col("_id").alias("doc_id"), "_row.text"), width=5, percent=80)
    dropped = groups.filter("not kept").select(F.col("doc_id").alias("_id"))
    return documents.join(lookup(dropped), "_id", "left_anti").select("_row.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without passages of 35 words or more that occur more than once; n_chars follows the text."""
    return repeated_passages.remove_repeats(docs, width=35).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn so that sources meet their weights; a document appears once for each time it is drawn."""
    return mixing.mixed_documents(docs, jobs.SOURCE_WEIGHTS, most_repeats=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their sequence and offset."""
    return packing.pack_documents(docs, jobs.tokenizer_file(), end_id=2, capacity=1024)


STAGES = [
    ("quality", keep_good_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table `documents`; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
