"""Alerts on live transfers: is this amount unusual for its sender?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens import schemas, workspace
from ledgerlens.operators.wallets import wallet_statistics

THRESHOLD = 3.0
ALERT_SCHEMA = T.StructType([
    *[schemas.TRANSFER_SCHEMA[c] for c in ("transaction_id", "transaction_hash", "block_timestamp", "sender_address", "sent_value")],
    T.StructField("usual_value", T.DoubleType()),
    T.StructField("deviation", T.DoubleType()),
    T.StructField("is_unusual", T.BooleanType()),
])


def usual_amounts(transfers: DataFrame) -> DataFrame:
    """(sender_address, usual_value, spread): mean and sample deviation of what each wallet sent, from one network's transfers.

    spread is NULL where all amounts are equal.  Wallets that sent nothing are absent.
    """
    varied = (F.col("max_sent_value") > F.col("min_sent_value")) & (F.col("stddev_sent_value") > 0)
    return wallet_statistics(transfers, median=None).where("num_sent_transactions > 0").select(
        F.col("address").alias("sender_address"), F.col("avg_sent_value").alias("usual_value"), F.when(varied, F.col("stddev_sent_value")).alias("spread")
    )


def compare_with_usual(transfers: DataFrame, usual: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Each transfer with its sender's usual amount, by how many deviations it exceeds that, and whether by over ``threshold``.

    Without earlier transfers, or if these are all equal, deviation is NULL and is_unusual false.  The transfers are taken to be
    few and the wallets many: only the senders' rows are picked from ``usual``, which is not shuffled if the batch is small.
    """
    batch = workspace.stored(transfers.select(*ALERT_SCHEMA.fieldNames()[:5]), "live-transfers")
    known = usual.join(batch.select("sender_address"), "sender_address", "left_semi")
    deviation = (F.col("sent_value") - F.col("usual_value")) / F.col("spread")
    compared = batch.join(known, "sender_address", "left").withColumn("deviation", deviation)
    return compared.withColumn("is_unusual", F.coalesce(F.col("deviation") > threshold, F.lit(False))).select(*ALERT_SCHEMA.fieldNames())
