"""Ready-to-run jobs over the tables `documents`, `labels` and `embeddings`: job(spark, data_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import workspace
from ledgerlens.llm import (
    embedding_duplicates, language_model, mixing, near_duplicates, nearest_neighbours, packing, phrase_fingerprints, phrase_mining, quality, repeated_passages,
    sharding, token_store, whitening,
)

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
REJECT_BELOW = 0.3
HELD_OUT = "crc32(cast(doc_id as string)) % {n} = 0"


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place in 24 equal shards, and its shard if there were 25."""
    return sharding.shard_documents(_read(spark, data_dir, "documents"), 24)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates.near_duplicate_groups(_read(spark, data_dir, "documents"), width=4, percent=80)


def store_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as a token store and list what the store holds of each."""
    path = workspace.fresh_folder(spark, "token-store")
    token_store.write_token_store(_read(spark, data_dir, "documents"), path, tokenizer_file(), end_id=0)
    return token_store.read_token_store(spark, path)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest neighbours of every hundredth embedding."""
    return nearest_neighbours.nearest_neighbours(_read(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels of those that are not held out."""
    held_out = F.coalesce(F.expr(HELD_OUT.format(n=5)), F.lit(False)).alias("held_out")
    measured = quality.text_statistics(_read(spark, data_dir, "documents").select("doc_id", "text", held_out), ["doc_id", "held_out"])
    return quality.score_quality(measured, _read(spark, data_dir, "labels"), "not held_out").select(
        "doc_id", "held_out", "score", (F.col("score") >= REJECT_BELOW).cast("int").alias("predicted"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of at least 0.9."""
    return embedding_duplicates.embedding_links(_read(spark, data_dir, "embeddings"), 0.9)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words or more that occur more than once."""
    cleaned = repeated_passages.remove_repeats(_read(spark, data_dir, "documents").select("doc_id", "text"), width=35)
    return cleaned.select("doc_id", "n_words", "n_removed", "kept_sha256")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return packing.pack_documents(_read(spark, data_dir, "documents"), tokenizer_file(), end_id=2, capacity=1024)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 5, 2 and 1 in turn."""
    return mixing.mixture_shares(_read(spark, data_dir, "documents"), SOURCE_WEIGHTS, most_repeats=3)


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document under models learned from nine tenths of them."""
    return language_model.score_documents(_read(spark, data_dir, "documents"), HELD_OUT.format(n=10))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's phrase fingerprint, and how alike it stays when half the text is replaced."""
    return phrase_fingerprints.compare_with_edits(_read(spark, data_dir, "documents"))


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 strongest uncorrelated components of every embedding, taken in steps of 1/64."""
    return whitening.whitened_components(_read(spark, data_dir, "embeddings"), components=16, steps=64, origin=1_000_000)


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of 2 to 5 words in each language, among phrases that occur 100 times or more."""
    return phrase_mining.top_phrases(phrase_mining.mine_phrases(_read(spark, data_dir, "documents"), least=100, longest=5), 2_000)
