"""Wallet profiles: per (network, address) statistics of amounts, fees, timing and counterparties.

The profile is computed from *legs*: each transfer seen from its sender ('out') and from its receiver ('in').
Bitcoin legs are first collapsed to one per (address, transaction, direction) with the mean own amount, undoing
the input x output fan-out.  All plain statistics of both directions then come from ONE aggregate keyed by
(network, address) with conditional inputs, which Spark combines map-side, so a hot wallet costs no more memory
than any other.  Mean gaps need no window: the gaps of a sorted sequence telescope to last - first.  Medians and
modes come from value counts (see ``functions.order_stats``) and degrees from distinct (address, counterparty)
pairs, each without holding one wallet's values in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens import schemas, workspace
from ledgerlens.functions.columns import epoch_seconds, ratio_or_zero
from ledgerlens.functions.order_stats import interpolated_quantile, lowest_mode, previous_in_order, value_counts

KEYS = ["network_name", "address"]
OUT, IN = "out", "in"
# (profile suffix, direction, leg measure) of the four amount measures.
MEASURE_SOURCES = [
    ("sent_value", OUT, "own"),
    ("received_value", IN, "own"),
    ("total_value_for_sender", OUT, "total"),
    ("total_value_for_receiver", IN, "total"),
]
APPROX_MEDIAN_ACCURACY = 10000


def _role_rows(transfers: DataFrame) -> DataFrame:
    """Each transfer twice: from the sender's side and from the receiver's, in one pass over the input."""
    out_side = F.struct(
        F.lit(OUT).alias("direction"),
        F.col("sender_address").alias("address"),
        F.col("receiver_address").alias("counterparty"),
        F.col("sent_value").alias("own"),
    )
    in_side = F.struct(
        F.lit(IN).alias("direction"),
        F.col("receiver_address").alias("address"),
        F.col("sender_address").alias("counterparty"),
        F.col("received_value").alias("own"),
    )
    return transfers.select(
        "network_name",
        "transaction_hash",
        F.col("total_transferred_value").alias("total"),
        "fee",
        F.col("block_timestamp").alias("ts"),
        F.explode(F.array(out_side, in_side)).alias("side"),
    ).select("network_name", "transaction_hash", "total", "fee", "ts", "side.*")


def wallet_legs(transfers: DataFrame) -> DataFrame:
    """Legs (network_name, address, direction, transaction_hash, own, total, fee, ts) with non-NULL address.

    Bitcoin legs are collapsed per (address, transaction, direction): the mean own amount (inputs of 1 and 3
    count as one leg of 2) and the transaction's constant total, fee and time.  Other networks pass through.
    """
    legs = _role_rows(transfers).where(F.col("address").isNotNull()).drop("counterparty")
    bitcoin = F.col("network_name") == F.lit(schemas.NETWORK_BITCOIN)
    collapsed = (
        legs.where(bitcoin)
        .groupBy("network_name", "address", "direction", "transaction_hash")
        .agg(
            F.avg("own").alias("own"),
            F.min("total").alias("total"),
            F.min("fee").alias("fee"),
            F.min("ts").alias("ts"),
        )
    )
    passed = legs.where(~bitcoin | F.col("network_name").isNull())
    return passed.unionByName(collapsed)


def btc_legs(transfers: DataFrame) -> DataFrame:
    """Bitcoin legs in transfer shape: sender rows carry sent_value, receiver rows received_value."""
    legs = wallet_legs(transfers.where(F.col("network_name") == F.lit(schemas.NETWORK_BITCOIN)))
    is_out = F.col("direction") == F.lit(OUT)
    none = F.lit(None).cast("string")
    return legs.select(
        F.when(is_out, F.col("address")).otherwise(none).alias("sender_address"),
        F.when(~is_out, F.col("address")).otherwise(none).alias("receiver_address"),
        "transaction_hash",
        F.when(is_out, F.col("own")).alias("sent_value"),
        F.when(~is_out, F.col("own")).alias("received_value"),
        F.col("total").alias("total_transferred_value"),
        "fee",
        F.col("ts").alias("block_timestamp"),
    )


def _of(direction: str, column: str) -> Column:
    return F.when(F.col("direction") == F.lit(direction), F.col(column))


def _plain_aggregates(legs: DataFrame) -> DataFrame:
    """Every statistic except medians and modes, per (network, address), in one aggregate."""
    aggs = []
    for suffix, direction, measure in MEASURE_SOURCES:
        value = _of(direction, measure)
        aggs += [
            F.avg(value).alias(f"avg_{suffix}"),
            F.sum(value).alias(f"sum_{suffix}"),
            F.min(value).alias(f"min_{suffix}"),
            F.max(value).alias(f"max_{suffix}"),
            F.stddev_samp(value).alias(f"stddev_{suffix}"),
        ]
    for direction in (OUT, IN):
        aggs += [
            F.count(_of(direction, "direction")).alias(f"_n_{direction}"),
            F.count(_of(direction, "ts")).alias(f"_m_{direction}"),
            F.min(_of(direction, "ts")).alias(f"_first_{direction}"),
            F.max(_of(direction, "ts")).alias(f"_last_{direction}"),
        ]
    fee = _of(OUT, "fee")
    aggs += [
        F.avg(fee).alias("avg_fee_paid"),
        F.sum(fee).alias("total_fee_paid"),
        F.min(fee).alias("min_fee_paid"),
        F.max(fee).alias("max_fee_paid"),
        F.min("ts").alias("first_transaction_timestamp"),
        F.max("ts").alias("last_transaction_timestamp"),
    ]
    return legs.groupBy(*KEYS).agg(*aggs)


def _measure_rows(legs: DataFrame) -> DataFrame:
    """Legs unpivoted to (network, address, direction, measure, v) for medians and modes."""
    return legs.select(
        *KEYS,
        "direction",
        F.explode(
            F.array(
                F.struct(F.lit("own").alias("measure"), F.col("own").alias("v")),
                F.struct(F.lit("total").alias("measure"), F.col("total").alias("v")),
            )
        ).alias("m"),
    ).select(*KEYS, "direction", "m.measure", "m.v")


def _medians_and_modes(legs: DataFrame, median: str) -> DataFrame:
    """Per (network, address): the four median and four mode columns."""
    rows = _measure_rows(legs)
    group = [*KEYS, "direction", "measure"]
    counts = value_counts(rows, group, "v")
    modes = lowest_mode(counts, group, "v", "_stat", counted=True).withColumn("_kind", F.lit("mode"))
    if median == "exact":
        medians = interpolated_quantile(counts, group, "v", 0.5, "_stat", counted=True)
    elif median == "approx":
        medians = rows.groupBy(*group).agg(
            F.percentile_approx("v", 0.5, APPROX_MEDIAN_ACCURACY).cast("double").alias("_stat")
        )
    else:
        raise ValueError(f"median must be 'exact' or 'approx', not {median!r}")
    stats = modes.unionByName(medians.withColumn("_kind", F.lit("median")))
    pivots = []
    for kind in ("median", "mode"):
        for suffix, direction, measure in MEASURE_SOURCES:
            hit = (F.col("_kind") == kind) & (F.col("direction") == direction) & (F.col("measure") == measure)
            pivots.append(F.max(F.when(hit, F.col("_stat"))).alias(f"{kind}_{suffix}"))
    return stats.groupBy(*KEYS).agg(*pivots)


def _derived(direction: str) -> dict[str, Column]:
    """Count, mean gap, speeds and accelerations of a direction from the aggregate's helper columns.

    The mean gap telescopes: the gaps between consecutive timed legs sum to last - first.  A direction the
    wallet never used gives NULL everywhere.
    """
    verb, word = ("sent", "outgoing") if direction == OUT else ("received", "incoming")
    n, m = F.col(f"_n_{direction}"), F.col(f"_m_{direction}")
    span = (epoch_seconds(F.col(f"_last_{direction}")) - epoch_seconds(F.col(f"_first_{direction}"))).cast("double")
    used = n > 0
    value_sum = F.col(f"sum_{'sent_value' if direction == OUT else 'received_value'}")
    speed_count = ratio_or_zero(n.cast("double"), span)
    speed_value = ratio_or_zero(value_sum, span)
    return {
        f"num_{verb}_transactions": F.when(used, n),
        f"avg_time_between_{verb}_transactions": F.when(m > 1, span / (m - 1)),
        f"sum_time_between_{verb}_transactions": F.when(m > 1, span.cast("bigint")),
        f"avg_{word}_speed_count": F.when(used, speed_count),
        f"avg_{word}_speed_value": F.when(used, speed_value),
        f"avg_{word}_acceleration_count": F.when(used, ratio_or_zero(speed_count, span)),
        f"avg_{word}_acceleration_value": F.when(used, ratio_or_zero(speed_value, span)),
    }


def wallet_statistics(transfers: DataFrame, median: str | None = "exact") -> DataFrame:
    """Both directions' statistics, fees, gap sums and activity span per (network, address), nothing filled.

    A direction the wallet never used is NULL; a single-leg direction has NULL stddev and mean gap.
    ``median`` is 'exact' (distributed exact ranks) or 'approx' (bounded-memory sketch); None leaves out medians and modes,
    which is one plain aggregate.  Otherwise legs are stored first, since two aggregates read them.
    """
    legs = wallet_legs(transfers)
    if median is None:
        joined, columns = _plain_aggregates(legs), [c for c in schemas.statistic_columns() if not c.startswith(("median_", "mode_"))]
    else:
        legs = workspace.stored(legs, "wallet-legs")
        joined, columns = _plain_aggregates(legs).join(_medians_and_modes(legs, median), KEYS, "left"), schemas.statistic_columns()
    derived = _derived(OUT) | _derived(IN)
    activity = (
        epoch_seconds(F.col("last_transaction_timestamp")) - epoch_seconds(F.col("first_transaction_timestamp"))
    ).alias("activity_duration")
    return joined.select(
        *KEYS,
        *columns,
        *[expr.alias(name) for name, expr in derived.items()],
        *schemas.FEE_COLUMNS,
        activity,
        "first_transaction_timestamp",
        "last_transaction_timestamp",
    )


TWO_SIDED_COLUMNS = schemas.PROFILE_COLUMNS[: -len(schemas.DEGREE_COLUMNS)]


def wallet_two_sided(transfers: DataFrame, median: str = "exact") -> DataFrame:
    """Outgoing and incoming statistics plus activity span per wallet, before NULLs are filled (49 columns)."""
    return wallet_statistics(transfers, median).select(*TWO_SIDED_COLUMNS)


def wallet_degrees(transfers: DataFrame) -> DataFrame:
    """Exact distinct counterparties out and in per (network, address); a direction never used gives 0.

    Distinct (address, direction, counterparty) triples are found first (hashing on the counterparty too, so a
    hot wallet spreads over many tasks), then counted per wallet with map-side combining.
    """
    sides = _role_rows(transfers).where(F.col("address").isNotNull())
    pairs = sides.select(*KEYS, "direction", "counterparty").distinct()
    return pairs.groupBy(*KEYS).agg(
        F.count(F.when(F.col("direction") == OUT, F.col("counterparty"))).alias("unique_out_degree"),
        F.count(F.when(F.col("direction") == IN, F.col("counterparty"))).alias("unique_in_degree"),
    )


def fill_numeric(frame: DataFrame, columns: list[str]) -> DataFrame:
    """Every NULL in the given numeric columns becomes 0; other columns (timestamps) keep their NULLs."""
    return frame.fillna(0, subset=columns)


def wallet_profiles(transfers: DataFrame, median: str = "exact") -> DataFrame:
    """The 51-column wallet profile per (network, address) seen as a non-NULL sender or receiver.

    Statistics of both directions, fees, timing and degrees; every numeric NULL (a direction never used, the
    stddev or mean gap of a single leg) becomes 0.
    """
    stats = wallet_two_sided(transfers, median)
    profiles = stats.join(wallet_degrees(transfers), KEYS, "left").select(*schemas.PROFILE_COLUMNS)
    return fill_numeric(profiles, schemas.PROFILE_NUMERIC)


def transfer_gaps(transfers: DataFrame) -> DataFrame:
    """Per transfer: seconds since the same sender last sent and since the same receiver last received.

    Order is block time, then transaction_id; the first transfer of a wallet gets NULL, a tie 0.
    """
    order = ["_t", "transaction_id"]
    base = transfers.select("transaction_id", "network_name", "sender_address", "receiver_address",
                            epoch_seconds(F.col("block_timestamp")).alias("_t"))
    by_sender = previous_in_order(base, ["network_name", "sender_address"], order, "_t", "_prev_sent")
    both = previous_in_order(by_sender, ["network_name", "receiver_address"], order, "_t", "_prev_received")
    return both.select(
        "transaction_id",
        F.when(F.col("sender_address").isNotNull(), F.col("_t") - F.col("_prev_sent")).alias("sender_gap_seconds"),
        F.when(F.col("receiver_address").isNotNull(), F.col("_t") - F.col("_prev_received")).alias(
            "receiver_gap_seconds"
        ),
    )
