"""String encoders: popularity index (most frequent first) and ordinal code (sorted position).

Both are distributed ranks: distinct values (with counts) are range-partitioned in the wanted order and numbered
with per-partition offsets, so no label list is ever gathered on the driver or in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.order_stats import global_positions


def frequency_index(frame: DataFrame, column: str, name: str) -> DataFrame:
    """(value, index): 0 for the most frequent non-NULL value, ties by code-point order; index as DOUBLE."""
    counts = frame.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    ranked = global_positions(counts, [F.col("_n").desc(), F.col(column).asc()])
    return ranked.select(column, F.col("_pos").cast("double").alias(name))


def ordinal_codes(frame: DataFrame, column: str, name: str) -> DataFrame:
    """(value, code): 0-based position of each distinct non-NULL value in code-point order (dense codes)."""
    distinct = frame.where(F.col(column).isNotNull()).select(column).distinct()
    return global_positions(distinct, [F.col(column).asc()]).select(column, F.col("_pos").alias(name))


def ordinal_encode(frame: DataFrame, columns: list[str]) -> DataFrame:
    """Replace each column with its ordinal code among that column's distinct values (NULL stays NULL)."""
    out = frame
    for c in columns:
        codes = ordinal_codes(frame, c, "_code")
        out = out.join(codes, c, "left").withColumn(c, F.col("_code")).drop("_code")
    return out
