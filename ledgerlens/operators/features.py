"""Model-ready features: scaled transfers enriched with their sender's and receiver's scaled profiles.

Each transfer gets its sender's outgoing profile and its receiver's incoming profile plus the receiver's own fee
statistics (the fee columns are joined on the receiver, as the detector was trained), then identifiers are
dropped and the network becomes a boolean.  Profiles are scaled before the join, so every wallet counts once in
the quartiles.  Profiles are computed over all transfers, so features are not point-in-time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.operators import scaling

TRANSFER_SCALED = ["block_timestamp", *schemas.TRANSFER_NUMERIC]
PROFILE_SCALED = [*schemas.PROFILE_NUMERIC, *schemas.PROFILE_TIMESTAMPS]
SENDER_COLUMNS = schemas.direction_columns("out")
RECEIVER_COLUMNS = schemas.direction_columns("in") + schemas.FEE_COLUMNS


def epoch_seconds(transfers: DataFrame) -> DataFrame:
    """transaction_id and block_timestamp as whole epoch seconds."""
    return scaling.with_epoch_seconds(transfers.select("transaction_id", "block_timestamp"), ["block_timestamp"])


def scale_transfers(transfers: DataFrame, by: str | None = "network_name", exact: bool = False) -> DataFrame:
    """Transfer times (as epoch seconds) and the seven numeric columns scaled per network."""
    seconds = scaling.with_epoch_seconds(transfers, ["block_timestamp"])
    return scaling.robust_scale(seconds, TRANSFER_SCALED, by, exact)


def scale_profiles(profiles: DataFrame, exact: bool = False) -> DataFrame:
    """All 47 profile numbers and both profile times scaled per network; one wallet counts once."""
    seconds = scaling.with_epoch_seconds(profiles, schemas.PROFILE_TIMESTAMPS)
    return scaling.robust_scale(seconds, PROFILE_SCALED, "network_name", exact)


def _side(profiles: DataFrame, address_as: str, columns: list[str], suffix: str) -> DataFrame:
    return profiles.select(
        "network_name",
        F.col("address").alias(address_as),
        *columns,
        *[F.col(c).alias(f"{c}_{suffix}") for c in schemas.ACTIVITY_COLUMNS],
    )


def enrich_sender(transfers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left join of each transfer with its sender's outgoing columns and activity (suffix _for_sender)."""
    side = _side(profiles, "sender_address", SENDER_COLUMNS, "for_sender")
    return transfers.join(side, ["network_name", "sender_address"], "left").select(
        *transfers.columns, *SENDER_COLUMNS, *schemas.SENDER_ACTIVITY
    )


def enrich_receiver(transfers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left join of each transfer with its receiver's incoming columns, fee columns and activity."""
    side = _side(profiles, "receiver_address", RECEIVER_COLUMNS, "for_receiver")
    return transfers.join(side, ["network_name", "receiver_address"], "left").select(
        *transfers.columns, *RECEIVER_COLUMNS, *schemas.RECEIVER_ACTIVITY
    )


def enrich(transfers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Transfers with both sides' profile columns, in the enriched column order (plus any extra columns)."""
    extra = [c for c in transfers.columns if c not in schemas.TRANSFER_COLUMNS]
    both = enrich_receiver(enrich_sender(transfers, profiles), profiles)
    return both.select(*schemas.ENRICHED_COLUMNS, *extra)


def encode_network(column: str = "network_name"):
    """false for 'ethereum' exactly, true for anything else, NULL included."""
    return F.coalesce(F.col(column) != F.lit(schemas.NETWORK_ETHEREUM), F.lit(True))


def encode_features(frame: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Drop identifier and address columns (except those in ``keep``) and encode the network as a boolean."""
    keep = keep or []
    drop = [c for c in schemas.TRANSFER_IDENTIFIERS if c not in keep]
    return frame.drop(*drop).withColumn("network_name", encode_network())


def feature_matrix(
    transfers: DataFrame, profiles: DataFrame, keep: list[str] | None = None, exact: bool = False
) -> DataFrame:
    """The 61 feature columns (60 FLOAT, network_name BOOLEAN) per transfer, plus the ``keep`` columns first.

    Transfers are scaled per network on their own quartiles and profiles per network on theirs; scaling the test
    set with its own quartiles is deliberate (see the detector).
    """
    keep = keep or []
    scaled = enrich(scale_transfers(transfers, "network_name", exact), scale_profiles(profiles, exact))
    encoded = encode_features(scaled, keep=[k for k in keep if k in schemas.TRANSFER_IDENTIFIERS])
    extra = [k for k in keep if k not in schemas.FEATURE_COLUMNS]
    return encoded.select(*extra, *schemas.FEATURE_COLUMNS)
