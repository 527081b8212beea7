"""Principal components of transfers, to compare the networks' shapes.

The heavy part runs in Spark: column means in one aggregate, then the sample covariance of the centred columns in
a second (centring first keeps large, uncentred values such as epoch seconds from cancelling).  The resulting
d x d matrix (d = 9) is the whole model; its eigen-decomposition is done with NumPy on the driver and the
projection is applied as plain column arithmetic.  Inputs are deliberately unscaled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import epoch_seconds
from ledgerlens.operators.encoding import ordinal_encode

CODED = ["transaction_hash", "sender_address", "receiver_address"]
PCA_INPUTS = [
    *CODED,
    "fee",
    "total_transferred_value",
    "total_input_value",
    "sent_value",
    "received_value",
    "block_timestamp",
]


@dataclass(frozen=True)
class PcaModel:
    columns: list[str]
    means: np.ndarray
    components: np.ndarray  # d x k, unit columns, largest-magnitude entry of each positive
    explained_ratio: np.ndarray  # k eigenvalues over the sum of all d


def pca_inputs(transfers: DataFrame) -> DataFrame:
    """The nine numeric inputs: ordinal codes of hash and both addresses, amounts, and epoch seconds."""
    coded = ordinal_encode(transfers, CODED)
    return coded.select(
        "network_name", *[F.col(c).cast("double").alias(c) for c in PCA_INPUTS[:-1]],
        epoch_seconds(F.col("block_timestamp")).cast("double").alias("block_timestamp"),
    )


def fit_pca(inputs: DataFrame, columns: Sequence[str] = PCA_INPUTS, k: int = 2) -> PcaModel:
    columns = list(columns)
    mean_row = inputs.agg(*[F.avg(c).alias(c) for c in columns], F.count(F.lit(1)).alias("_n")).first()
    means = np.array([mean_row[c] for c in columns], dtype=float)
    n = mean_row["_n"]
    centred = {c: F.col(c) - F.lit(float(m)) for c, m in zip(columns, means)}
    products = [
        F.sum(centred[a] * centred[b]).alias(f"{i}_{j}")
        for i, a in enumerate(columns)
        for j, b in enumerate(columns)
        if j >= i
    ]
    row = inputs.agg(*products).first()
    d = len(columns)
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = row[f"{i}_{j}"] / (n - 1)
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values, vectors = values[order], vectors[:, order]
    comps = vectors[:, :k].copy()
    for j in range(k):
        if comps[np.argmax(np.abs(comps[:, j])), j] < 0:
            comps[:, j] = -comps[:, j]
    total = values.sum()
    ratio = values[:k] / total if total > 0 else np.zeros(k)
    return PcaModel(columns, means, comps, ratio)


def project(inputs: DataFrame, model: PcaModel, tag: str = "network_name") -> DataFrame:
    """PC1..PCk of every row (centred by the fitted means), with the tag column kept."""
    pcs = []
    for j in range(model.components.shape[1]):
        expr = None
        for c, m, w in zip(model.columns, model.means, model.components[:, j]):
            term = (F.col(c) - F.lit(float(m))) * F.lit(float(w))
            expr = term if expr is None else expr + term
        pcs.append(expr.alias(f"PC{j + 1}"))
    return inputs.select(*pcs, tag)


def loadings(spark, model: PcaModel) -> DataFrame:
    """One row per input column: its weight in PC1 and PC2 and both explained-variance ratios (a d-row table)."""
    rows = [
        (c, float(model.components[i, 0]), float(model.components[i, 1]),
         float(model.explained_ratio[0]), float(model.explained_ratio[1]))
        for i, c in enumerate(model.columns)
    ]
    schema = "feature string, pc1 double, pc2 double, explained_ratio_pc1 double, explained_ratio_pc2 double"
    return spark.createDataFrame(rows, schema)
