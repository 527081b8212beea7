"""Exact order statistics (medians, quartiles, quantiles) that never hold one group in one task.

Spark's ``median``/``percentile`` keep every distinct value of a group in one aggregation buffer, so a wallet that
carries a third of all rows would have to fit in one executor's memory.  Here values are first counted per
(group, value) with map-side combining, then range-partitioned on (group, value): a hot group is spread over many
partitions in value order.  Running counts inside each partition plus per-partition offsets (one small row per
group and partition) give every distinct value its global rank range, and the wanted ranks are picked out with
an ordinary aggregate.  Memory per task is bounded by the partition size, not by the group size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import workspace

# 0-based rank to pick, as a function of the group's row count n.
Rank = Callable[[Column], Column]


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """(keys..., value, _count) over the non-NULL values; combines map-side, so hot groups shrink early."""
    return df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_count"))


def range_parts(df: DataFrame, order: Sequence[Column | str], partitions: int | None = None) -> DataFrame:
    """The rows range-partitioned by ``order``, with the partition's number in ``_part``.

    The result is checkpointed: planned twice, Spark may choose other boundaries each time, and ``_part`` would then
    mean different rows on the two sides of a join.
    """
    workspace.ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    return ranged.withColumn("_part", F.spark_partition_id()).checkpoint()


def ranked_values(counts: DataFrame, keys: Sequence[str], value: str, partitions: int | None = None) -> DataFrame:
    """Each distinct value with the 0-based rank range [_start, _end) it covers in its group, and the group size _n.

    ``counts`` holds (keys..., value, _count) with one row per distinct value of a group.
    """
    keys = list(keys)
    ranged = range_parts(counts, [*keys, value], partitions)
    within = Window.partitionBy("_part", *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranged = ranged.withColumn("_upto", F.sum("_count").over(within))
    per_part = ranged.groupBy("_part", *keys).agg(F.sum("_count").alias("_part_total"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = per_part.select(
        "_part",
        *keys,
        F.coalesce(F.sum("_part_total").over(before), F.lit(0)).alias("_offset"),
        F.sum("_part_total").over(whole).alias("_n"),
    )
    return ranged.join(offsets, ["_part", *keys]).select(
        *keys,
        value,
        (F.col("_offset") + F.col("_upto") - F.col("_count")).alias("_start"),
        (F.col("_offset") + F.col("_upto")).alias("_end"),
        "_n",
    )


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    ranks: dict[str, Rank],
    partitions: int | None = None,
    counted: bool = False,
) -> DataFrame:
    """Per group: the value at each named 0-based rank (ranks are functions of the group size ``_n``).

    ``counted`` says ``df`` already holds (keys..., value, _count) value counts.
    """
    counts = df if counted else value_counts(df, keys, value)
    ranked = ranked_values(counts, keys, value, partitions)
    start, end, n = F.col("_start"), F.col("_end"), F.col("_n")
    picks = [F.max(F.when((start <= rank(n)) & (rank(n) < end), F.col(value))).alias(name) for name, rank in ranks.items()]
    return ranked.groupBy(*keys).agg(F.first("_n").alias("_n"), *picks)


def interpolated_quantile(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    p: float,
    name: str,
    partitions: int | None = None,
    counted: bool = False,
) -> DataFrame:
    """Per group: the linearly interpolated quantile at position p * (n - 1), as NumPy's default and Spark's
    ``percentile`` compute it (the median is p = 0.5)."""

    def lower(n: Column) -> Column:
        return F.floor((n - 1) * F.lit(p))

    def upper(n: Column) -> Column:
        return F.ceil((n - 1) * F.lit(p))

    picked = values_at_ranks(df, keys, value, {"_lo": lower, "_hi": upper}, partitions, counted)
    position = (F.col("_n") - 1) * F.lit(p)
    frac = position - F.floor(position)
    result = F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).otherwise(
        (F.lit(1.0) - frac) * F.col("_lo") + frac * F.col("_hi")
    )
    return picked.select(*keys, result.alias(name))


def discrete_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, probabilities: dict[str, float], partitions: int | None = None
) -> DataFrame:
    """Per group: for each p the value at 1-based rank ceil(p * n), i.e. SQL's percentile_disc."""
    ranks = {name: (lambda n, p=p: F.greatest(F.ceil(n * F.lit(p)) - 1, F.lit(0))) for name, p in probabilities.items()}
    picked = values_at_ranks(df, keys, value, ranks, partitions)
    return picked.select(*keys, *probabilities.keys())


def lowest_mode(df: DataFrame, keys: Sequence[str], value: str, name: str, counted: bool = False) -> DataFrame:
    """Per group: the most frequent non-NULL value, the lowest among equally frequent ones.

    Two aggregates with map-side combining: counts per (group, value), then the min of (-count, value) per group,
    so no group's values are ever held together.
    """
    counts = df if counted else value_counts(df, keys, value)
    best = F.min(F.struct((-F.col("_count")).alias("c"), F.col(value).alias("v")))
    return counts.groupBy(*keys).agg(best.getField("v").alias(name))


def previous_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str) -> DataFrame:
    """``lag(value)`` over (keys ordered by ``order``) without sending a whole key group to one task.

    Rows are range-partitioned on (keys, order), so a hot key spans many partitions in order.  Inside a
    partition an ordinary lag applies; the first row of a key in a partition takes the last value of that key
    in the nearest earlier partition (one small row per key and partition).  ``order`` must be unique within a
    key for the result to be deterministic.
    """
    keys, order = list(keys), list(order)
    ranged = range_parts(df, [*keys, *order])
    within = Window.partitionBy("_part", *keys).orderBy(*order)
    ranged = ranged.withColumn("_lag", F.lag(value).over(within)).withColumn("_rn", F.row_number().over(within))
    tails = ranged.groupBy("_part", *keys).agg(F.max_by(value, F.struct(*order)).alias("_tail"))
    carry = tails.select(
        "_part", *keys, F.lag("_tail").over(Window.partitionBy(*keys).orderBy("_part")).alias("_carry")
    )
    joined = ranged.join(carry, ["_part", *keys], "left")
    result = F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col("_lag"))
    return joined.withColumn(name, result).drop("_part", "_lag", "_rn", "_carry")


def totals_before(df: DataFrame, keys: Sequence[str], order: str, totals: dict[str, str], last: str) -> DataFrame:
    """Per row, sums over all rows of its key with a smaller ``order``, and the largest such ``order`` as ``last``.

    ``totals`` maps new names to the columns they add up.  ``order`` must be unique within a key.  As in
    ``previous_in_order``, a hot key spans many partitions, and each takes over the totals of those before it.  Without
    earlier rows sums are 0 and ``last`` is NULL.
    """
    keys = list(keys)
    ranged = range_parts(df, [*keys, order])
    earlier = Window.partitionBy("_part", *keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    summed = ranged.select("*", *[F.sum(c).over(earlier).alias(f"_here_{n}") for n, c in totals.items()], F.max(order).over(earlier).alias("_here"))
    per_part = ranged.groupBy("_part", *keys).agg(*[F.sum(c).alias(f"_sum_{n}") for n, c in totals.items()], F.max(order).alias("_latest"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_part.select("_part", *keys, *[F.sum(f"_sum_{n}").over(before).alias(f"_carried_{n}") for n in totals], F.max("_latest").over(before).alias("_carried"))
    added = [(F.coalesce(f"_here_{n}", F.lit(0)) + F.coalesce(f"_carried_{n}", F.lit(0))).alias(n) for n in totals]
    return summed.join(carried, ["_part", *keys]).select(*df.columns, *added, F.coalesce("_here", "_carried").alias(last))


def global_positions(df: DataFrame, order: Sequence[Column | str], name: str = "_pos") -> DataFrame:
    """Every row's 0-based position in one total order over the whole frame, computed without a single-task sort.

    Range partitioning puts contiguous slices of the order in consecutive partitions; a row number inside each
    partition plus the row count of all earlier partitions gives the global position.  The per-partition count
    table has one row per partition, so it is broadcast.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = range_parts(df, order)
    ranged = ranged.withColumn("_rn", F.row_number().over(Window.partitionBy("_part").orderBy(*order)) - 1)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    joined = ranged.join(F.broadcast(offsets), "_part")
    return joined.withColumn(name, F.col("_offset") + F.col("_rn")).drop("_part", "_rn", "_offset")
