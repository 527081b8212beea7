"""Schemas and column lists of every dataset the library reads or writes.

Column names are the data contract between the stages, so they are spelled out once here and generated where
they follow a rule (statistic x measure x direction).
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "STRING": T.StringType(),
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "DOUBLE": T.DoubleType(),
    "FLOAT": T.FloatType(),
    "BOOLEAN": T.BooleanType(),
    "TIMESTAMP": T.TimestampType(),
}


def struct(columns: list[tuple[str, object]]) -> T.StructType:
    """A StructType from (name, type) pairs; a type is a name in _TYPES or a DataType."""
    return T.StructType([T.StructField(n, _TYPES[t] if isinstance(t, str) else t) for n, t in columns])


def flat(ddl: str) -> T.StructType:
    """A StructType from a flat 'name TYPE, ...' list of scalar columns."""
    return struct([tuple(part.strip().split(" ")) for part in ddl.split(",")])

NETWORK_ETHEREUM = "ethereum"
NETWORK_BITCOIN = "bitcoin"
NETWORKS = (NETWORK_BITCOIN, NETWORK_ETHEREUM)

# Raw Ethereum export, current generation (22 columns in the export's order).
ETH_RAW_DDL = (
    "gas BIGINT, hash STRING, input STRING, nonce BIGINT, value DOUBLE, block_number BIGINT, block_hash STRING, "
    "transaction_index BIGINT, from_address STRING, to_address STRING, gas_price BIGINT, "
    "receipt_cumulative_gas_used BIGINT, receipt_gas_used BIGINT, receipt_contract_address STRING, "
    "receipt_status BIGINT, receipt_effective_gas_price BIGINT, transaction_type BIGINT, max_fee_per_gas BIGINT, "
    "max_priority_fee_per_gas BIGINT, block_timestamp TIMESTAMP, date STRING, last_modified TIMESTAMP"
)
ETH_RAW_SCHEMA = flat(ETH_RAW_DDL)
# The older export lacks the fee-market columns and carries receipt_root; reading both yields the union.
ETH_MERGED_SCHEMA = flat(ETH_RAW_DDL + ", receipt_root STRING")

BTC_INPUT_SCHEMA = struct(
    [
        ("index", "BIGINT"),
        ("spent_transaction_hash", "STRING"),
        ("spent_output_index", "BIGINT"),
        ("script_asm", "STRING"),
        ("script_hex", "STRING"),
        ("sequence", "BIGINT"),
        ("required_signatures", "BIGINT"),
        ("type", "STRING"),
        ("address", "STRING"),
        ("value", "DOUBLE"),
        ("txinwitness", T.ArrayType(T.StringType())),
    ]
)
BTC_OUTPUT_SCHEMA = flat(
    "index BIGINT, script_asm STRING, script_hex STRING, required_signatures BIGINT, type STRING, "
    "address STRING, value DOUBLE"
)
BTC_RAW_SCHEMA = T.StructType(
    flat(
        "index BIGINT, hash STRING, size BIGINT, virtual_size BIGINT, version BIGINT, lock_time BIGINT, "
        "block_hash STRING, block_number BIGINT, block_timestamp TIMESTAMP, input_count BIGINT, "
        "output_count BIGINT, input_value DOUBLE, output_value DOUBLE, is_coinbase BOOLEAN, fee DOUBLE, "
        "last_modified TIMESTAMP, date STRING"
    ).fields
    + [
        T.StructField("inputs", T.ArrayType(BTC_INPUT_SCHEMA)),
        T.StructField("outputs", T.ArrayType(BTC_OUTPUT_SCHEMA)),
    ]
)

# Scam-labelled Ethereum export: 18 text cells whose order binds them to these names and types.
LABELLED_COLUMNS = [
    ("hash", "string"),
    ("nonce", "bigint"),
    ("transaction_index", "bigint"),
    ("from_address", "string"),
    ("to_address", "string"),
    ("value", "double"),
    ("gas", "bigint"),
    ("gas_price", "bigint"),
    ("input", "string"),
    ("receipt_cumulative_gas_used", "bigint"),
    ("receipt_gas_used", "bigint"),
    ("block_timestamp", "timestamp"),
    ("block_number", "bigint"),
    ("block_hash", "string"),
    ("from_scam", "bigint"),
    ("to_scam", "bigint"),
    ("from_category", "string"),
    ("to_category", "string"),
]
LABELLED_TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n, _ in LABELLED_COLUMNS])

# Transfers: one row per Ethereum transaction or per Bitcoin (input, output) pair.
TRANSFER_DDL = (
    "transaction_id STRING, block_timestamp TIMESTAMP, block_number BIGINT, transaction_hash STRING, "
    "transaction_index BIGINT, fee DOUBLE, sender_address STRING, receiver_address STRING, "
    "total_transferred_value DOUBLE, total_input_value DOUBLE, sent_value DOUBLE, received_value DOUBLE, "
    "network_name STRING"
)
TRANSFER_SCHEMA = flat(TRANSFER_DDL)
TRANSFER_COLUMNS = TRANSFER_SCHEMA.fieldNames()
TRANSFER_NUMERIC = [
    "block_number",
    "transaction_index",
    "fee",
    "total_transferred_value",
    "total_input_value",
    "sent_value",
    "received_value",
]
TRANSFER_AMOUNTS = ["fee", "total_transferred_value", "total_input_value", "sent_value", "received_value"]
TRANSFER_IDENTIFIERS = ["transaction_id", "transaction_hash", "sender_address", "receiver_address"]


# Wallet profile columns, generated from statistic x measure x direction.
STATISTICS = ["avg", "sum", "min", "max", "median", "mode", "stddev"]
# (measure suffix, direction) in profile order: own amount out, own amount in, total out, total in.
MEASURES = [
    ("sent_value", "out"),
    ("received_value", "in"),
    ("total_value_for_sender", "out"),
    ("total_value_for_receiver", "in"),
]
SPEEDS = ["speed_count", "speed_value", "acceleration_count", "acceleration_value"]
FEE_COLUMNS = ["avg_fee_paid", "total_fee_paid", "min_fee_paid", "max_fee_paid"]
ACTIVITY_COLUMNS = ["activity_duration", "first_transaction_timestamp", "last_transaction_timestamp"]
DEGREE_COLUMNS = ["unique_out_degree", "unique_in_degree"]


def statistic_columns(direction: str | None = None) -> list[str]:
    """The 28 statistic columns in profile order, optionally only one direction's 14."""
    return [f"{s}_{m}" for s in STATISTICS for m, d in MEASURES if direction in (None, d)]


def direction_columns(direction: str) -> list[str]:
    """A direction's 21 profile columns as the enrichment joins name them."""
    word = "outgoing" if direction == "out" else "incoming"
    verb = "sent" if direction == "out" else "received"
    return (
        statistic_columns(direction)
        + [f"num_{verb}_transactions", f"avg_time_between_{verb}_transactions"]
        + [f"avg_{word}_{m}" for m in SPEEDS]
        + [f"unique_{direction}_degree"]
    )


PROFILE_COLUMNS = (
    ["address", "network_name"]
    + statistic_columns()
    + ["num_sent_transactions", "num_received_transactions"]
    + ["avg_time_between_sent_transactions", "avg_time_between_received_transactions"]
    + [f"avg_{w}_{m}" for m in SPEEDS for w in ("outgoing", "incoming")]
    + FEE_COLUMNS
    + ACTIVITY_COLUMNS
    + DEGREE_COLUMNS
)
PROFILE_BIGINT = {"num_sent_transactions", "num_received_transactions", "activity_duration", *DEGREE_COLUMNS}
PROFILE_TIMESTAMPS = ["first_transaction_timestamp", "last_transaction_timestamp"]
PROFILE_NUMERIC = [c for c in PROFILE_COLUMNS[2:] if c not in PROFILE_TIMESTAMPS]


def _profile_type(name: str) -> str:
    if name in ("address", "network_name"):
        return "STRING"
    if name in PROFILE_BIGINT:
        return "BIGINT"
    if name in PROFILE_TIMESTAMPS:
        return "TIMESTAMP"
    return "DOUBLE"


PROFILE_DDL = ", ".join(f"{c} {_profile_type(c)}" for c in PROFILE_COLUMNS)
PROFILE_SCHEMA = flat(PROFILE_DDL)

# Enriched transfers and the model-ready feature matrix.
PROFILE_MEASURES = PROFILE_COLUMNS[2 : PROFILE_COLUMNS.index("activity_duration")]
SENDER_ACTIVITY = [f"{c}_for_sender" for c in ACTIVITY_COLUMNS]
RECEIVER_ACTIVITY = [f"{c}_for_receiver" for c in ACTIVITY_COLUMNS]
ENRICHED_COLUMNS = TRANSFER_COLUMNS + PROFILE_MEASURES + SENDER_ACTIVITY + RECEIVER_ACTIVITY + DEGREE_COLUMNS
FEATURE_COLUMNS = [c for c in ENRICHED_COLUMNS if c not in TRANSFER_IDENTIFIERS]
FEATURE_DDL = ", ".join(f"{c} {'BOOLEAN' if c == 'network_name' else 'FLOAT'}" for c in FEATURE_COLUMNS)
FEATURE_SCHEMA = flat(FEATURE_DDL)

# Live feeds: the latest-block Ethereum feed and the unconfirmed-transactions Bitcoin feed.
_ACCESS_LIST = T.ArrayType(struct([("address", "STRING"), ("storageKeys", T.ArrayType(T.StringType()))]))
ETH_FEED_TX_SCHEMA = struct(
    [("accessList", _ACCESS_LIST)]
    + [
        (name, "STRING")
        for name in [
            "blockHash", "blockNumber", "chainId", "from", "gas", "gasPrice", "hash", "input", "maxFeePerGas",
            "maxPriorityFeePerGas", "nonce", "r", "s", "to", "transactionIndex", "type", "v", "value", "yParity",
        ]
    ]
)
ETH_FEED_ROW_SCHEMA = struct(list(zip(ETH_FEED_TX_SCHEMA.fieldNames(), [f.dataType for f in ETH_FEED_TX_SCHEMA]))
                             + [("timestamp", "STRING")])
ETH_FEED_BODY_SCHEMA = struct(
    [
        (
            "result",
            struct(
                [
                    ("hash", "STRING"),
                    ("number", "STRING"),
                    ("timestamp", "STRING"),
                    ("transactions", T.ArrayType(ETH_FEED_TX_SCHEMA)),
                ]
            ),
        )
    ]
)

_OUTPOINTS = T.ArrayType(flat("tx_index BIGINT, n BIGINT"))
_PREV_OUT = struct(
    [
        ("type", "BIGINT"),
        ("spent", "BOOLEAN"),
        ("value", "BIGINT"),
        ("spending_outpoints", _OUTPOINTS),
        ("n", "BIGINT"),
        ("tx_index", "BIGINT"),
        ("script", "STRING"),
        ("addr", "STRING"),
    ]
)
_FEED_INPUT = struct(
    [("sequence", "BIGINT"), ("witness", "STRING"), ("script", "STRING"), ("index", "BIGINT"), ("prev_out", _PREV_OUT)]
)
_FEED_OUTPUT = struct(
    [
        ("type", "BIGINT"),
        ("spent", "BOOLEAN"),
        ("value", "BIGINT"),
        ("spending_outpoints", _OUTPOINTS),
        ("n", "BIGINT"),
        ("out_tx_index", "BIGINT"),
        ("script", "STRING"),
        ("addr", "STRING"),
    ]
)
BTC_FEED_TX_SCHEMA = T.StructType(
    flat(
        "hash STRING, ver BIGINT, vin_sz BIGINT, vout_sz BIGINT, size BIGINT, weight BIGINT, fee BIGINT, "
        "relayed_by STRING, lock_time BIGINT, tx_index BIGINT, double_spend BOOLEAN, time BIGINT, "
        "block_index BIGINT, block_height BIGINT"
    ).fields
    + [T.StructField("inputs", T.ArrayType(_FEED_INPUT)), T.StructField("out", T.ArrayType(_FEED_OUTPUT))]
)
