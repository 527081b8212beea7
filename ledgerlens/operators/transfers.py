"""Normalise raw chain exports into one transfer table.

A transfer is one Ethereum transaction or one (input, output) pair of a Bitcoin transaction; both networks share
the 13-column shape of ``schemas.TRANSFER_SCHEMA``.  Every transfer carries a stable id derived from its network,
transaction hash and input/output positions, so re-ingesting the same raw rows never creates new ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.functions.columns import WEI_PER_ETHER, transfer_id

POSITION_COLUMNS = ["input_position", "output_position"]


def eth_columns(raw: DataFrame, network: Column) -> list[Column]:
    """The 13 transfer columns of a raw Ethereum row."""
    # Fee uses the gas limit times the offered price, as the profiles downstream expect.
    fee = F.col("gas") * (F.col("gas_price") / F.lit(WEI_PER_ETHER))
    moved = F.col("value") / F.lit(WEI_PER_ETHER)
    zero = F.lit(0)
    return [
        transfer_id(network, F.col("hash"), zero, zero).alias("transaction_id"),
        F.col("block_timestamp"),
        F.col("block_number"),
        F.col("hash").alias("transaction_hash"),
        F.col("transaction_index"),
        fee.alias("fee"),
        F.col("from_address").alias("sender_address"),
        F.col("to_address").alias("receiver_address"),
        moved.alias("total_transferred_value"),
        (moved + fee).alias("total_input_value"),
        (moved + fee).alias("sent_value"),
        moved.alias("received_value"),
        network.alias("network_name"),
    ]


def eth_transfers(raw: DataFrame, with_positions: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """One transfer per raw Ethereum row with value > 0 (token and contract calls move no ether).

    NULL receivers and NULL gas prices stay (the latter give a NULL fee); repeated rows stay and share an id.  ``keep`` names
    raw columns to carry along.
    """
    network = F.lit(schemas.NETWORK_ETHEREUM)
    out = raw.where(F.col("value") > 0).select(*eth_columns(raw, network), *keep)
    if with_positions:
        out = out.withColumns({"input_position": F.lit(0), "output_position": F.lit(0)})
    return out


def btc_transfers(raw: DataFrame, with_positions: bool = False) -> DataFrame:
    """One transfer per (input, output) pair of each raw Bitcoin row whose input_value - fee > 0.

    The filter runs before the fan-out, and only the address and value of inputs and outputs are unpacked, so
    the scan never reads scripts or witnesses.  A transaction with m inputs and k outputs gives m * k rows with
    the transaction's fee and totals repeated on each; coinbase rows (no inputs) give none.
    """
    network = F.lit(schemas.NETWORK_BITCOIN)
    kept = raw.where((F.col("input_value") - F.col("fee")) > 0).select(
        "hash",
        "index",
        "block_timestamp",
        "block_number",
        "fee",
        "input_value",
        F.arrays_zip(F.col("inputs.address"), F.col("inputs.value")).alias("ins"),
        F.arrays_zip(F.col("outputs.address"), F.col("outputs.value")).alias("outs"),
    )
    senders = kept.select("*", F.posexplode("ins").alias("input_position", "inp")).drop("ins")
    pairs = senders.select("*", F.posexplode("outs").alias("output_position", "outp")).drop("outs")
    out = pairs.select(
        transfer_id(network, F.col("hash"), F.col("input_position"), F.col("output_position")).alias(
            "transaction_id"
        ),
        "block_timestamp",
        "block_number",
        F.col("hash").alias("transaction_hash"),
        F.col("index").alias("transaction_index"),
        "fee",
        F.col("inp").getField("address").alias("sender_address"),
        F.col("outp").getField("address").alias("receiver_address"),
        (F.col("input_value") - F.col("fee")).alias("total_transferred_value"),
        F.col("input_value").alias("total_input_value"),
        F.col("inp").getField("value").alias("sent_value"),
        F.col("outp").getField("value").alias("received_value"),
        network.alias("network_name"),
        "input_position",
        "output_position",
    )
    return out if with_positions else out.drop(*POSITION_COLUMNS)


def transfer_ids(transfers_with_positions: DataFrame) -> DataFrame:
    """One row per distinct (network, transaction hash, input position, output position) with its id."""
    return transfers_with_positions.select(
        "network_name",
        "transaction_hash",
        F.col("input_position").cast("int"),
        F.col("output_position").cast("int"),
        "transaction_id",
    ).dropDuplicates(["network_name", "transaction_hash", "input_position", "output_position"])


def labelled_transfers(parsed: DataFrame) -> DataFrame:
    """Ethereum transfer arithmetic on parsed labelled rows, without the value filter, plus a scam label.

    label is true when either side is flagged 1, false when both are 0, and NULL otherwise (e.g. 0 and NULL).
    """
    network = F.lit(schemas.NETWORK_ETHEREUM)
    scam_from, scam_to = F.col("from_scam"), F.col("to_scam")
    label = (
        F.when((scam_from == 1) | (scam_to == 1), F.lit(True))
        .when((scam_from == 0) & (scam_to == 0), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )
    return parsed.select(*eth_columns(parsed, network), label.alias("label"))


def drop_incomplete(frame: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Rows with no NULL (and no NaN in double columns) among ``subset``, default all columns; repeats stay."""
    return frame.dropna(how="any", subset=subset)


def select_networks(selector: str) -> tuple[str, ...]:
    """Networks named by a selector 'btc', 'eth' or 'all' (any letter case); anything else is an error."""
    choice = selector.strip().lower() if isinstance(selector, str) else None
    options = {
        "btc": (schemas.NETWORK_BITCOIN,),
        "eth": (schemas.NETWORK_ETHEREUM,),
        "all": (schemas.NETWORK_BITCOIN, schemas.NETWORK_ETHEREUM),
    }
    if choice not in options:
        raise ValueError(f"network selector must be btc, eth or all, not {selector!r}")
    return options[choice]
