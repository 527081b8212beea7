"""Cross-check SQL (DuckDB dialect) for the table, sink, encoding, scaling and enrichment queries."""

from __future__ import annotations

from ledgerlens import schemas
from ledgerlens.operators.features import RECEIVER_COLUMNS, SENDER_COLUMNS
from ledgerlens.operators.transfers_sql import TRANSFERS_CTES
from ledgerlens.operators.wallets_sql import WALLET_PROFILES

KEPT_BITCOIN = f"{TRANSFERS_CTES} SELECT * FROM kept WHERE network_name = 'bitcoin'"
KEPT_ETHEREUM = f"{TRANSFERS_CTES} SELECT * FROM kept WHERE network_name = 'ethereum'"
COMPLETE_ETHEREUM = f"{TRANSFERS_CTES} SELECT * FROM complete_t WHERE network_name = 'ethereum'"
APPENDED_TWICE_ETHEREUM = f"""{TRANSFERS_CTES}
SELECT * FROM complete_t WHERE network_name = 'ethereum'
UNION ALL SELECT * FROM complete_t WHERE network_name = 'ethereum'
UNION ALL SELECT * FROM complete_t WHERE network_name = 'bitcoin'"""
ETHEREUM_PROFILES = f"SELECT * FROM ({WALLET_PROFILES}) WHERE network_name = 'ethereum'"

LATEST_PER_NETWORK = f"""{TRANSFERS_CTES}
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY network_name ORDER BY block_timestamp DESC, transaction_id) AS rn
  FROM kept
) WHERE rn <= 25000"""

EPOCH_SECONDS = f"{TRANSFERS_CTES} SELECT transaction_id, floor(epoch(block_timestamp))::BIGINT AS block_timestamp FROM kept"

ENCODE_FEATURES = f"""{TRANSFERS_CTES}
SELECT block_timestamp, block_number, transaction_index, fee, total_transferred_value, total_input_value,
       sent_value, received_value, coalesce(network_name <> 'ethereum', TRUE) AS network_name
FROM kept"""

FREQUENCY_INDEX = f"""{TRANSFERS_CTES}
SELECT sender_address, (row_number() OVER (ORDER BY count(*) DESC, sender_address) - 1)::DOUBLE AS sender_index
FROM kept WHERE sender_address IS NOT NULL GROUP BY sender_address"""

ORDINAL_ENCODE = f"""{TRANSFERS_CTES}
SELECT receiver_address, (dense_rank() OVER (ORDER BY receiver_address) - 1)::BIGINT AS receiver_code
FROM (SELECT DISTINCT receiver_address FROM kept WHERE receiver_address IS NOT NULL)"""

# Exact quartiles: the value at 1-based rank ceil(p * m) among a column's m non-NULL values.
_LONG_NUMERIC = " UNION ALL ".join(
    f"SELECT network_name, '{c}' AS column_name, {c}::DOUBLE AS v FROM kept WHERE {c} IS NOT NULL"
    for c in schemas.TRANSFER_NUMERIC
)
_LONG_WITH_SECONDS = _LONG_NUMERIC + (
    " UNION ALL SELECT network_name, 'block_timestamp', floor(epoch(block_timestamp))::DOUBLE FROM kept"
)


def _quartiles(long_sql: str, group: str) -> str:
    return f"""ranked AS (
  SELECT {group} AS network_name, column_name, v,
         row_number() OVER (PARTITION BY {group}, column_name ORDER BY v) AS r,
         count(*) OVER (PARTITION BY {group}, column_name) AS m
  FROM ({long_sql})
), fit AS (
  SELECT network_name, column_name,
         max(v) FILTER (WHERE r = greatest(ceil(0.25 * m), 1)) AS q25,
         max(v) FILTER (WHERE r = greatest(ceil(0.75 * m), 1)) AS q75
  FROM ranked GROUP BY ALL
)"""


ROBUST_SCALER_FIT = f"""{TRANSFERS_CTES}, {_quartiles(_LONG_WITH_SECONDS, "network_name")}
SELECT network_name, column_name, q25, q75, CASE WHEN q75 <> q25 THEN 1.0 / (q75 - q25) ELSE 0.0 END AS scale
FROM fit"""

_SCALED = ", ".join(
    f"({c}::DOUBLE * (SELECT scale FROM scales WHERE column_name = '{c}'))::FLOAT AS {c}" for c in schemas.TRANSFER_NUMERIC
)
ROBUST_SCALE_EXACT = f"""{TRANSFERS_CTES}, {_quartiles(_LONG_NUMERIC, "'all'")}, scales AS (
  SELECT column_name, CASE WHEN q75 <> q25 THEN 1.0 / (q75 - q25) ELSE 0.0 END AS scale FROM fit
)
SELECT transaction_id, {_SCALED} FROM kept"""


def _enrich(address: str, columns: list[str], suffix: str) -> str:
    picked = ", ".join(f"p.{c}" for c in columns)
    activity = ", ".join(f"p.{c} AS {c}_{suffix}" for c in schemas.ACTIVITY_COLUMNS)
    transfer = ", ".join(f"t.{c}" for c in schemas.TRANSFER_COLUMNS)
    return f"""WITH profiles AS ({WALLET_PROFILES}), {TRANSFERS_CTES.removeprefix("WITH ")}
SELECT {transfer}, {picked}, {activity}
FROM kept t LEFT JOIN profiles p ON p.network_name = t.network_name AND p.address = t.{address}"""


ENRICH_SENDER = _enrich("sender_address", SENDER_COLUMNS, "for_sender")
ENRICH_RECEIVER = _enrich("receiver_address", RECEIVER_COLUMNS, "for_receiver")
