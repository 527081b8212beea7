"""Small helpers the operators share: written intermediate tables, stable row keys and distributed running totals."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import workspace

WORDS = r"[^\x20\x09-\x0D]+"


def written(df: DataFrame, name: str) -> DataFrame:
    """The frame, written once as Parquet under the shared checkpoint folder and read back, so nothing is recomputed."""
    return workspace.stored(df, name)


def lookup(df: DataFrame) -> DataFrame:
    """A small side of a join, with at most one short row per key: held as a hash table, so that the other side, which carries
    texts, need not be sorted and never spills."""
    return df.hint("shuffle_hash")


def whole_row() -> Column:
    """All columns of a frame nested in one, so that names used along the way cannot clash with them."""
    return F.struct("*").alias("_row")


def row_key(*columns: str) -> list[Column]:
    """Two 64-bit hashes named _k1 and _k2 that identify a row by the given columns; they are never null.

    Rows equal in these columns share the key, and every operator gives them the same result.
    """
    named = [F.col(f"`{c}`") for c in columns]
    nulls = F.concat(*[F.when(c.isNull(), "1").otherwise("0") for c in named])
    return [F.xxhash64(F.lit(1), nulls, *named).alias("_k1"), F.xxhash64(F.lit(2), *named, nulls).alias("_k2")]


def running_total(df: DataFrame, group: Sequence[str], part: Column, order: Sequence[Column], amount: Column, name: str) -> DataFrame:
    """Add `name`: the sum of `amount` over all earlier rows of the group, in order of (part, order).

    Each (group, part) is summed by itself and then lifted by the totals of the parts before it, so a group may hold
    any share of the rows.  With about sqrt(rows) parts neither step meets more than about sqrt(rows) rows at once.
    """
    keyed = df.withColumn("_part", part).withColumn("_amount", amount)
    keys = [*group, "_part"]
    totals = keyed.groupBy(*keys).agg(F.sum("_amount").alias("_sum"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    lift = totals.select(*[F.col(k).alias(f"_g{i}") for i, k in enumerate(keys)], F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_lift"))
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = keyed.withColumn("_within", F.coalesce(F.sum("_amount").over(within), F.lit(0)))
    same = [F.col(k).eqNullSafe(F.col(f"_g{i}")) for i, k in enumerate(keys)]
    return (summed.join(lift, same, "left").withColumn(name, F.col("_within") + F.col("_lift"))
            .drop("_part", "_amount", "_within", "_lift", *[f"_g{i}" for i in range(len(keys))]))


def parts_for(rows: int) -> int:
    return max(1, math.isqrt(rows))
