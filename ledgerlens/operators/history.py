"""What was known about a transfer's wallets before it happened.

Wallet profiles cover the whole dataset, so a detector trained on them has seen the future.  These features use only
transactions of strictly earlier seconds: adding later transfers never changes them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens import workspace
from ledgerlens.functions.columns import epoch_seconds
from ledgerlens.functions.order_stats import totals_before

SENT, RECEIVED, BETWEEN = "sent", "received", "between"
KEYS = ["role", "network_name", "address", "counterparty"]


def wallet_history(transfers: DataFrame) -> DataFrame:
    """(role, network_name, address, counterparty, second, count, amount, last): for each second in which a wallet sent or
    received, or sent to a certain other, what it had done before.

    count is the number of its earlier transactions, amount the sum of its own amounts in them (its mean within each, since a
    Bitcoin transaction has many rows), last the second of the latest.  counterparty is empty unless the role is `between`.
    """

    def side(role: str, address: str, counterparty: Column, own: Column) -> Column:
        return F.struct(F.lit(role).alias("role"), F.col(address).alias("address"), counterparty.alias("counterparty"), own.alias("own"))

    nobody = F.lit("")
    sides = F.array(
        side(SENT, "sender_address", nobody, F.col("sent_value")),
        side(RECEIVED, "receiver_address", nobody, F.col("received_value")),
        side(BETWEEN, "sender_address", F.col("receiver_address"), F.lit(None).cast("double")),
    )
    rows = transfers.select("network_name", "transaction_hash", epoch_seconds(F.col("block_timestamp")).alias("second"), F.inline(sides))
    once = rows.groupBy(*KEYS, "transaction_hash").agg(F.min("second").alias("second"), F.avg("own").alias("own"))
    seconds = once.groupBy(*KEYS, "second").agg(F.count("*").alias("_count"), F.sum("own").alias("_amount"))
    return totals_before(seconds, KEYS, "second", {"count": "_count", "amount": "_amount"}, "last").drop("_count", "_amount")


def history_features(transfers: DataFrame) -> DataFrame:
    """Per transfer: how often and how much its sender had sent and its receiver received, how long ago, and how often this
    sender had sent to this receiver.

    Only transactions of earlier seconds count, each once.  Without any, counts are 0, means and idle seconds NULL.
    """
    history = workspace.stored(wallet_history(transfers), "wallet-history")
    second = epoch_seconds(F.col("block_timestamp")).alias("second")
    rows = transfers.select("transaction_id", "network_name", "sender_address", "receiver_address", second)

    def known(role: str, prefix: str, address: str) -> DataFrame:
        count = F.col("count")
        return history.where(F.col("role") == role).select(
            "network_name", F.col("address").alias(address), *([F.col("counterparty").alias("receiver_address")] if role == BETWEEN else []), "second",
            count.alias(f"{prefix}_prior_count"), F.when(count > 0, F.col("amount") / count).alias(f"{prefix}_prior_mean"),
            (F.col("second") - F.col("last")).alias(f"{prefix}_idle_seconds"),
        )

    for role, prefix, address in ((SENT, "sender", "sender_address"), (RECEIVED, "receiver", "receiver_address"), (BETWEEN, "pair", "sender_address")):
        past = known(role, prefix, address)
        rows = rows.join(past, [c for c in past.columns if c in rows.columns])
    figures = [f"{side}_{figure}" for side in ("sender", "receiver") for figure in ("prior_count", "prior_mean", "idle_seconds")]
    return rows.select("transaction_id", "network_name", *figures, "pair_prior_count")
