"""Token ids stored as compressed byte planes.

A store is a Parquet dataset with one row per segment, a run of whole documents in ascending order of their id.  The
ids of a segment are 32-bit integers cut into blocks of BLOCK ids; each block is transposed into its four byte planes,
and every plane is compressed by itself, which leaves the high planes almost nothing.  Columns:

    shard, segment    place in the store's order
    doc_id, n_tokens  arrays: the segment's documents and their numbers of ids
    n_ids             ids in the segment
    planes            array: compressed size of each plane, four to a block, lowest byte first
    payload           the compressed planes in that order
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.text_arrays import text_slices
from ledgerlens.llm.token_encoder import encoder

BLOCK = 1 << 16
SEGMENT_SCHEMA = "shard int, segment long, doc_id array<long>, n_tokens array<long>, n_ids long, planes array<int>, payload binary"
DOCUMENT_SCHEMA = "shard int, segment long, doc_id long, before long, n_tokens long, ids_crc32 long"


def pack_planes(ids: np.ndarray) -> tuple[list[int], bytes]:
    """Compressed byte planes of the ids, and the size of each."""
    squeeze = zstandard.ZstdCompressor(level=1)
    blocks = [ids[i : i + BLOCK].astype("<u4").view(np.uint8).reshape(-1, 4) for i in range(0, len(ids), BLOCK)]
    planes = [squeeze.compress(np.ascontiguousarray(b[:, k]).tobytes()) for b in blocks for k in range(4)]
    return [len(p) for p in planes], b"".join(planes)


def unpack_planes(n_ids: int, sizes: list[int], payload: bytes) -> np.ndarray:
    """The ids that `pack_planes` was given."""
    ids, at, expand = np.zeros((n_ids, 4), np.uint8), 0, zstandard.ZstdDecompressor()
    for i, size in enumerate(sizes):
        first = i // 4 * BLOCK
        ids[first : first + BLOCK, i % 4] = np.frombuffer(expand.decompress(payload[at : at + size]), np.uint8)
        at += size
    return ids.reshape(-1).view("<u4")


def write_token_store(documents: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode the whole text of every document, append end_id, and write a store at `path`.

    A null text is empty and leaves only the end id.  Null document ids come first; rows with equal ids keep together.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard, segment = encoder(tokenizer).encode, TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in text_slices(batch):
                ids, first = encode(rows["text"])
                ids, counts = np.insert(ids, first[1:], end_id), np.diff(first) + 1
                planes, payload = pack_planes(ids)
                yield pa.RecordBatch.from_arrays([
                    pa.array([shard], pa.int32()), pa.array([segment], pa.int64()), pa.array([rows["doc_id"].to_pylist()], pa.list_(pa.int64())),
                    pa.array([counts], pa.list_(pa.int64())), pa.array([len(ids)], pa.int64()), pa.array([planes], pa.list_(pa.int32())), pa.array([payload], pa.binary()),
                ], names=["shard", "segment", "doc_id", "n_tokens", "n_ids", "planes", "payload"])
                segment += 1

    ordered = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(segments, SEGMENT_SCHEMA).write.option("compression", "none").parquet(path)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: doc_id, start (ids of all documents before it), n_tokens and ids_crc32."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                ids, ends = unpack_planes(r["n_ids"], r["planes"], r["payload"]), np.cumsum(r["n_tokens"])
                begins = ends - r["n_tokens"]
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(begins, ends, strict=True)]
                n = len(ends)
                yield pa.RecordBatch.from_arrays([
                    pa.array([r["shard"]] * n, pa.int32()), pa.array([r["segment"]] * n, pa.int64()), pa.array(r["doc_id"], pa.int64()),
                    pa.array(begins, pa.int64()), pa.array(r["n_tokens"], pa.int64()), pa.array(sums, pa.int64()),
                ], names=["shard", "segment", "doc_id", "before", "n_tokens", "ids_crc32"])

    store = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    shards = store.groupBy("shard").agg(F.sum("n_ids").alias("_ids")).withColumn("_shard", F.coalesce(F.sum("_ids").over(earlier.orderBy("shard")), F.lit(0)))
    starts = store.withColumn("_segment", F.coalesce(F.sum("n_ids").over(earlier.partitionBy("shard").orderBy("segment")), F.lit(0)))
    starts = starts.join(shards, "shard").select("shard", "segment", (F.col("_shard") + F.col("_segment")).alias("_start"))
    documents = store.mapInArrow(rows, DOCUMENT_SCHEMA).join(starts, ["shard", "segment"])
    return documents.select("doc_id", (F.col("_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
