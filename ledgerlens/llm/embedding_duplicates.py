"""Near-duplicate embeddings by tiled comparison along principal directions.

Vectors are rotated to their principal directions, which changes no cosine.  Two tiles are compared on the leading
directions first; what the others can still add is at most the product of the remaining norms, so most pairs stop there.
Only pairs that can still reach the threshold are computed in full.

A tile travels once to each tile it is compared with.  So tiles are large, and each pair is compared in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import written
from ledgerlens.llm.vector_tiles import sample_matrix, tiles, unpack, usable
from ledgerlens.operators.networks import connected_components

TILE = 8_192
BLOCK = 1_024
LEADING = (16, 32)
SLACK = 1e-9
LINK_SCHEMA = "vec_id long, n_links long, linked_to long"


def close_pairs(a: np.ndarray, b: np.ndarray, rotated_a: np.ndarray, rotated_b: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows of a and b (unit vectors, and the same rotated) have a cosine of at least the threshold."""
    done, dots, open_pairs = 0, np.zeros((len(a), len(b))), None
    for upto in [d for d in LEADING if d < a.shape[1]]:
        rest_a, rest_b = (np.sqrt((r[:, upto:] ** 2).sum(1)) for r in (rotated_a, rotated_b))
        if open_pairs is None:
            dots = rotated_a[:, :upto] @ rotated_b[:, :upto].T
            open_pairs = np.nonzero(dots + np.outer(rest_a, rest_b) >= threshold - SLACK)
            dots = dots[open_pairs]
        else:
            i, j = open_pairs
            dots = dots + np.einsum("ij,ij->i", rotated_a[i, done:upto], rotated_b[j, done:upto])
            still = dots + rest_a[i] * rest_b[j] >= threshold - SLACK
            open_pairs, dots = (i[still], j[still]), dots[still]
        done = upto
        if len(open_pairs[0]) > a.size // 4:  # a dense group: one full product is cheaper
            open_pairs = None
            break
    if open_pairs is None:
        return a @ b.T >= threshold
    near = np.zeros((len(a), len(b)), bool)
    i, j = open_pairs
    near[i, j] = np.einsum("ij,ij->i", a[i], b[j]) >= threshold
    return near


def block_pairs(a: np.ndarray, b: np.ndarray, same: bool, reach: float) -> Iterator[tuple[slice, slice]]:
    """The blocks of two tiles that may hold close vectors, given each one's leading component; within one tile each pair once."""
    for i in range(0, len(a), BLOCK):
        for j in range(i if same else 0, len(b), BLOCK):
            one, other = a[i : i + BLOCK], b[j : j + BLOCK]
            if one.min() <= other.max() + reach and other.min() <= one.max() + reach:
                yield slice(i, i + BLOCK), slice(j, j + BLOCK)


def least_linked(near: np.ndarray, ids_a: np.ndarray, ids_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column the least id that it reaches through the links of this matrix, its own included."""
    a, b, none = ids_a.copy(), ids_b.copy(), np.iinfo(np.int64).max
    i, j = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
    some = near[np.ix_(i, j)]
    while len(i):
        before = a[i].sum(), b[j].sum()
        a[i] = np.minimum(a[i], np.where(some, b[j], none).min(1))
        b[j] = np.minimum(b[j], np.where(some, a[i][:, None], none).min(0))
        if before == (a[i].sum(), b[j].sum()):
            break
    return a, b


def embedding_links(embeddings: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Per vector: vec_id, n_links (others with at least this cosine), component_id (the least vec_id reachable) and kept.

    Vectors that are null, zero or hold a null or non-finite component link with nothing.  Groups of copies are counted
    within each pair of tiles and reported as at most one link per vector, never as all their pairs.  All usable vectors
    must have one length.  Repeated rows count once and give one row; different vectors under one id share their links.
    """
    embeddings = written(embeddings.select("vec_id", "embedding").distinct(), "distinct-vectors")
    vectors = embeddings.filter(usable("embedding")).filter("vec_id is not null").select("vec_id", "embedding")
    sample = sample_matrix(vectors, "vec_id", "embedding")
    if not len(sample):
        return embeddings.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    dims = sample.shape[1]
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    axes = np.linalg.eigh(unit.T @ unit)[1][:, ::-1]
    packed = tiles(vectors, "vec_id", "embedding", dims, TILE, axes[:, 0])
    reach = float(np.sqrt(2 - 2 * threshold)) + SLACK

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                r = batch.slice(k, 1).to_pylist()[0]
                (ids_a, a), (ids_b, b) = unpack(r["ids"], r["data"], dims), unpack(r["ids_b"], r["data_b"], dims)
                a, b = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (a, b))
                rotated_a, rotated_b, same = a @ axes, b @ axes, r["tile"] == r["tile_b"]
                for i, j in block_pairs(rotated_a[:, 0], rotated_b[:, 0], same, reach):
                    near = close_pairs(a[i], b[j], rotated_a[i], rotated_b[j], threshold)
                    once = same and i == j
                    if once:
                        np.fill_diagonal(near, False)
                    least_a, least_b = least_linked(near, ids_a[i], ids_b[j])
                    ids, counts, least = ids_a[i], near.sum(1), least_a
                    if not once:
                        ids, counts, least = np.concatenate([ids, ids_b[j]]), np.concatenate([counts, near.sum(0)]), np.concatenate([least, least_b])
                    some = counts > 0
                    if some.any():
                        yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(counts[some], pa.int64()), pa.array(least[some])], names=["vec_id", "n_links", "linked_to"])

    spans = packed.select("tile", "low", "high")
    partner = F.explode(F.sequence(F.col("tile"), F.lit(packed.count() - 1))).alias("tile_b")
    near_tiles = spans.select("tile", "high", partner).join(spans.select(F.col("tile").alias("tile_b"), F.col("low").alias("_low")), "tile_b")
    near_tiles = near_tiles.filter(F.col("_low") <= F.col("high") + reach).select("tile", "tile_b")
    other = packed.select(F.col("tile").alias("tile_b"), F.col("ids").alias("ids_b"), F.col("data").alias("data_b"))
    pairs = near_tiles.join(packed.select("tile", "ids", "data"), "tile").join(other, "tile_b").repartition("tile", "tile_b")
    partial = written(pairs.mapInArrow(compare, LINK_SCHEMA), "embedding-links")
    components = connected_components(partial.select(F.col("vec_id").alias("a"), F.col("linked_to").alias("b")))
    counts = partial.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    found = embeddings.select("vec_id").join(counts, "vec_id", "left").join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
