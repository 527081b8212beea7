"""Approximate nearest neighbours by multi-index hashing.

Vectors become binary codes: signs after several learned rotations, each fitted so that the signs lose as little as
possible.  A code is cut into 16-bit substrings, and each tile of vectors has an index of every substring's values.  If
two codes differ in at most R bits, one of their m substrings differs in at most R // m, so probing the indexes within
that distance finds every code within R.  Those codes are ranked by the exact distance of the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import written
from ledgerlens.llm.vector_tiles import sample_matrix, tiles, unpack, usable

CODE_BITS = 256
PART_BITS = 16
TILE = 8_192
QUERY_TILE = 1_024
COVERAGE = 0.98
_ONES = np.array([bin(i).count("1") for i in range(1 << 8)], np.uint8)
_ONES = (_ONES[:, None] + _ONES[None, :]).reshape(-1)


def learn_rotations(sample: np.ndarray, rounds: int = 15) -> np.ndarray:
    """dims x CODE_BITS: rotations of the centred sample, each refined so that every vector lies near its signs."""
    dims, rng = sample.shape[1], np.random.default_rng(5)
    blocks = []
    for _ in range(-(-CODE_BITS // dims)):
        turn = np.linalg.qr(rng.standard_normal((dims, dims)))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(np.sign(sample @ turn).T @ sample)
            turn = (left @ right).T
        blocks.append(turn)
    return np.hstack(blocks)[:, :CODE_BITS]


def codes(vectors: np.ndarray, centre: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    """The codes as CODE_BITS / PART_BITS substrings of 16 bits per vector."""
    return np.packbits((vectors - centre) @ rotations > 0, axis=1).view(np.uint16)


def differing_bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The Hamming distance of each code in a to each in b."""
    total = np.zeros((len(a), len(b)), np.uint16)
    for k in range(a.shape[1]):
        total += _ONES[a[:, k, None] ^ b[None, :, k]]
    return total


def learn_radius(sample: np.ndarray, sample_codes: np.ndarray, k: int) -> int:
    """The Hamming radius that holds COVERAGE of the k nearest neighbours of some sample vectors within the sample."""
    asked = min(256, len(sample))
    distance = ((sample[:asked] ** 2).sum(1)[:, None] - 2 * sample[:asked] @ sample.T) + (sample**2).sum(1)
    np.fill_diagonal(distance, np.inf)
    nearest = np.argsort(distance, axis=1)[:, : min(k, len(sample) - 1)]
    bits = np.take_along_axis(differing_bits(sample_codes[:asked], sample_codes), nearest, 1)
    return int(np.quantile(bits, COVERAGE)) if bits.size else CODE_BITS


def within_radius(asked: np.ndarray, stored: np.ndarray, radius: int) -> np.ndarray:
    """Which stored codes lie within the radius of each asked code, found by probing each substring's index."""
    found, parts = np.zeros((len(asked), len(stored)), bool), stored.shape[1]
    for k in range(parts):
        values, back = np.unique(stored[:, k], return_inverse=True)
        found |= (_ONES[asked[:, k, None] ^ values[None, :]] <= radius // parts)[:, back]
    found[found] = differing_bits(asked, stored)[found] <= radius
    return found


def nearest_neighbours(embeddings: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """query_id, rank from 1, vec_id and score (Euclidean distance) of the k nearest other vectors found for each query.

    Rotations and radius come from a bounded sample; every vector is indexed.  A query that finds fewer than k is asked
    again with a radius that holds every code.  Ties go to the smaller vec_id.  Vectors that are null, zero or hold a null
    or non-finite component take no part; the others must have one length.  Repeated rows count once.
    """
    usable_rows = embeddings.filter(usable("embedding")).filter("vec_id is not null")
    named = usable_rows.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", is_query.alias("_asked"))
    vectors = written(named.dropDuplicates(["vec_id", "embedding"]), "distinct-vectors")
    sample = sample_matrix(vectors, "vec_id", "embedding")
    empty = embeddings.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if not len(sample):
        return empty
    dims, centre = sample.shape[1], sample.mean(0)
    rotations = learn_rotations(sample - centre)
    radius = learn_radius(sample, codes(sample, centre, rotations), k)
    stored = tiles(vectors, "vec_id", "embedding", dims, TILE)
    asked = tiles(vectors.filter("_asked"), "vec_id", "embedding", dims, QUERY_TILE)

    def search(asked: DataFrame, radius: int) -> DataFrame:
        def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(batch.num_rows):
                    r = batch.slice(row, 1).to_pylist()[0]
                    (queries, q), (ids, x) = unpack(r["query_ids"], r["query_data"], dims), unpack(r["ids"], r["data"], dims)
                    found = within_radius(codes(q, centre, rotations), codes(x, centre, rotations), radius)
                    for i, query in enumerate(queries):
                        at = np.flatnonzero(found[i] & (ids != query))
                        score = np.sqrt(((x[at] - q[i]) ** 2).sum(1))
                        best = np.lexsort((ids[at], score))[:k]
                        yield pa.RecordBatch.from_arrays([pa.array([query] * len(best), pa.int64()), pa.array(ids[at[best]]), pa.array(score[best])], names=["query_id", "vec_id", "score"])

        partner = F.explode(F.sequence(F.lit(0), F.lit(stored.count() - 1))).alias("tile")
        blocks = asked.select(F.col("ids").alias("query_ids"), F.col("data").alias("query_data"), partner).join(stored.select("tile", "ids", "data"), "tile")
        found = blocks.repartition("tile", F.xxhash64("query_ids")).mapInArrow(probe, "query_id long, vec_id long, score double")
        order = Window.partitionBy("query_id").orderBy("score", "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    if not asked.take(1):
        return empty
    found = written(search(asked, radius), "neighbours")
    full = found.groupBy("query_id").agg(F.count("*").alias("_n")).filter(F.col("_n") >= k).select(F.col("query_id").alias("vec_id"))
    short = written(vectors.filter("_asked").join(full, "vec_id", "left_anti"), "short-queries")
    if not short.take(1):
        return found
    again = search(tiles(short, "vec_id", "embedding", dims, QUERY_TILE), CODE_BITS)
    return found.join(full.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi").select(*again.columns).unionByName(again)
