"""What happened on each network each day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAY_SECONDS = 86_400
DAY = ["network_name", "day"]


def daily_activity(transfers: DataFrame) -> DataFrame:
    """Per network_name and UTC day: transactions, moved_value, total_fee, active_wallets and new_wallets.

    A transaction counts once, although a Bitcoin one repeats its total and fee on each of its rows.  A wallet is active on
    the days it sends or receives, and new on the first of them.  Days without transfers are absent.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("block_timestamp") / DAY_SECONDS).cast("int"))
    dated = transfers.withColumn("day", day)
    once = dated.groupBy(*DAY, "transaction_hash").agg(F.min("total_transferred_value").alias("value"), F.min("fee").alias("fee"))
    money = once.groupBy(*DAY).agg(F.count("*").alias("transactions"), F.sum("value").alias("moved_value"), F.sum("fee").alias("total_fee"))
    active = dated.select(*DAY, F.explode(F.array("sender_address", "receiver_address")).alias("address")).where("address is not null").distinct()
    first = active.groupBy("network_name", "address").agg(F.min("day").alias("day"))
    per_day = lambda wallets, name: wallets.groupBy(*DAY).agg(F.count("*").alias(name))
    joined = money.join(per_day(active, "active_wallets"), DAY, "left").join(per_day(first, "new_wallets"), DAY, "left")
    return joined.fillna(0, ["active_wallets", "new_wallets"])
