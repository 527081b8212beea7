"""Profile refresh: the transfers table -> the wallet profile table, replaced as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import schemas
from ledgerlens.operators import wallets
from ledgerlens.sources import tables


def refresh_wallet_profiles(
    spark: SparkSession, transfers_table: str, profiles_table: str, profiles_root: str, median: str = "exact"
) -> DataFrame:
    """Compute every wallet's profile from the transfers table, then fully replace the profile table.

    The new profiles are written completely to a new version folder before the table switches to it, so a
    failure leaves the previous profiles readable.
    """
    tables.create_table(spark, profiles_table, schemas.PROFILE_SCHEMA, profiles_root)
    profiles = wallets.wallet_profiles(spark.table(transfers_table), median)
    tables.replace_contents(spark, profiles_table, profiles)
    return spark.table(profiles_table).select(*schemas.PROFILE_COLUMNS)
