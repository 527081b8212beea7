"""Rendezvous sharding: every record goes to the shard that draws the best lot for its key.

Each shard draws a lot from the hash of (key, shard), scaled by its weight; the smallest lot wins.  A lot never depends
on the other shards, so adding one moves only the records that it wins, about weight / total of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import parts_for, running_total, whole_row


def shard_of(key: Sequence[Column], weights: Sequence[float]) -> Column:
    """The shard, 0 to len(weights) - 1, of a record; a null key is a key like any other.

    Shard i receives a share of keys in proportion to weights[i]; a weight of 0 receives nothing.
    """
    if not any(w > 0 for w in weights):
        raise ValueError("at least one shard needs a weight above 0")
    lots = [
        F.struct((-F.log((F.shiftrightunsigned(F.xxhash64(*key, F.lit(i)), 11) + F.lit(0.5)) * F.lit(2.0**-53)) / F.lit(float(w))).alias("lot"), F.lit(i).alias("shard"))
        for i, w in enumerate(weights) if w > 0
    ]
    return F.array_min(F.array(*lots))["shard"]


def assign_shards(records: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """Add shard and slot, the record's gapless position from 0 within its shard.

    Slots follow a hash of the whole row, so reruns agree; rows equal in every column may swap slots.  Works on empty
    input and on null or repeated keys.  Existing columns named shard or slot are replaced.
    """
    sharded = records.select(whole_row(), shard_of([F.col(f"`{key}`")], weights).alias("shard")).withColumn("_order", F.xxhash64("_row"))
    part = F.pmod(F.col("_order"), F.lit(parts_for(records.count())))
    placed = running_total(sharded, ["shard"], part, [F.col("_order")], F.lit(1), "slot")
    rest = [F.col(f"_row.`{c}`") for c in records.columns if c not in ("shard", "slot")]
    return placed.select(*rest, "shard", F.col("slot").cast("long").alias("slot"))


def shard_documents(documents: DataFrame, shards: int) -> DataFrame:
    """Where each document goes with `shards` equal shards, and where it would go with one more.

    One row per document: doc_id, size (UTF-8 bytes of the text plus 8), text_crc32 (0 for an empty or null text), law,
    shard, slot and grown_shard, which is either the same shard or the new one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    narrow = documents.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    grown = shard_of([F.col("doc_id")], [1.0] * (shards + 1)).alias("grown_shard")
    return assign_shards(narrow, "doc_id", [1.0] * shards).select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", grown)
