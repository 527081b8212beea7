"""Vectors packed into tiles: rows that hold the ids and the components of up to a few thousand vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from ledgerlens.llm.tables import written

SAMPLE = 8_192


def usable(vector: str) -> Column:
    """Whether a vector is neither null nor zero and all its components are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & ~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def sample_matrix(vectors: DataFrame, key: str, vector: str, rows: int = SAMPLE) -> np.ndarray:
    """At most `rows` vectors, first by a hash of their key, as a float64 matrix; all must have one length."""
    taken = vectors.orderBy(F.xxhash64(key), key).limit(rows).select(vector).toPandas()[vector]
    return np.array([np.asarray(v, float) for v in taken])


def stack(batch: pa.RecordBatch, vector: str, dims: int) -> np.ndarray:
    return batch[vector].flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def tiles(vectors: DataFrame, key: str, vector: str, dims: int, size: int, lead: np.ndarray | None = None) -> DataFrame:
    """(tile, n, low, high, ids, data): tiles numbered from 0, each of up to `size` vectors as packed values.

    Rows must differ in key or vector.  Components of type float are packed in 32 bits, others in 64.

    With a unit vector `lead`, vectors are sorted by their normalised component along it, whose range is low to high.
    """

    packed = "<f4" if vectors.schema[vector].dataType.elementType == FloatType() else "<f8"

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def cut(everything: bool) -> Iterator[pa.RecordBatch]:
            joined = pa.Table.from_batches(held).combine_chunks().to_batches() if held else []
            held.clear()
            for batch in joined:
                for i in range(0, batch.num_rows, size):
                    part = batch.slice(i, size)
                    if part.num_rows < size and not everything:
                        held.append(part)
                        continue
                    order = part["_order"].to_numpy()
                    data = stack(part, vector, dims).astype(packed)
                    yield pa.RecordBatch.from_arrays([
                        pa.array([part.num_rows], pa.int64()), pa.array([order.min()]), pa.array([order.max()]),
                        pa.array([part[key].to_numpy().astype("<i8").tobytes()], pa.binary()), pa.array([data.tobytes()], pa.binary()),
                    ], names=["n", "low", "high", "ids", "data"])

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= size:
                yield from cut(False)
        yield from cut(True)

    if lead is None:
        placed = vectors.select(key, vector, F.lit(0.0).alias("_order"))
    else:
        weights = F.array(*[F.lit(float(w)) for w in lead])
        add = lambda total, x: total + x
        dot = F.aggregate(F.zip_with(vector, weights, lambda x, w: x.cast("double") * w), F.lit(0.0), add)
        norm = F.sqrt(F.aggregate(F.transform(vector, lambda x: x.cast("double") * x.cast("double")), F.lit(0.0), add))
        placed = vectors.select(key, vector, (dot / norm).alias("_order")).repartitionByRange("_order").sortWithinPartitions("_order")
    bundled = written(placed.mapInArrow(bundle, "n long, low double, high double, ids binary, data binary"), "tiles")
    numbers = bundled.select("low", F.xxhash64("ids", "data").alias("_ids")).withColumn("tile", F.row_number().over(Window.orderBy("low", "_ids")) - 1)
    return written(bundled.withColumn("_ids", F.xxhash64("ids", "data")).join(numbers.drop("low"), "_ids").drop("_ids"), "numbered-tiles")


def unpack(ids: bytes, data: bytes, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids, and the vectors in double precision."""
    width = 8 * len(data) // (len(ids) * dims)
    return np.frombuffer(ids, "<i8"), np.frombuffer(data, f"<f{width}").reshape(-1, dims).astype(float)
