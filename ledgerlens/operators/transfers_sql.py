"""Cross-check SQL (DuckDB dialect) stating what the transfer queries return, over views named like the raw
tables.  Tests run it next to the Spark jobs and compare results."""

from __future__ import annotations

from ledgerlens import schemas

_ETH_COLUMNS = "gas, hash, value, block_number, transaction_index, from_address, to_address, gas_price, block_timestamp, date"

# Raw Ethereum rows of both export generations.
ETH_RAW_CTE = f"""eth_raw AS (
  SELECT {_ETH_COLUMNS} FROM eth_transactions
  UNION ALL
  SELECT {_ETH_COLUMNS} FROM eth_transactions_v1
)"""


def _eth_select(source: str, where: str) -> str:
    return f"""SELECT
    sha256('ethereum|' || hash || '|0|0') AS transaction_id,
    timezone('UTC', block_timestamp) AS block_timestamp,
    block_number,
    hash AS transaction_hash,
    transaction_index,
    gas * (gas_price / 1e18) AS fee,
    from_address AS sender_address,
    to_address AS receiver_address,
    value / 1e18 AS total_transferred_value,
    value / 1e18 + gas * (gas_price / 1e18) AS total_input_value,
    value / 1e18 + gas * (gas_price / 1e18) AS sent_value,
    value / 1e18 AS received_value,
    'ethereum' AS network_name
  FROM {source} {where}"""


# Ethereum transfers: one per raw row with value > 0.
ETH_TRANSFERS_CTE = f"""eth_t AS (
  {_eth_select("eth_raw", "WHERE value > 0")}
)"""

# Bitcoin transfers: one per (input, output) pair of rows with input_value - fee > 0, positions 0-based.
BTC_TRANSFERS_CTE = """btc_kept AS (
  SELECT * FROM btc_transactions WHERE input_value - fee > 0
), btc_in AS (
  SELECT btc_kept.*, generate_subscripts(inputs, 1) AS i FROM btc_kept
), btc_pair AS (
  SELECT btc_in.*, generate_subscripts(outputs, 1) AS o FROM btc_in
), btc_tp AS (
  SELECT
    sha256('bitcoin|' || hash || '|' || (i - 1) || '|' || (o - 1)) AS transaction_id,
    timezone('UTC', block_timestamp) AS block_timestamp,
    block_number,
    hash AS transaction_hash,
    "index" AS transaction_index,
    fee,
    inputs[i].address AS sender_address,
    outputs[o].address AS receiver_address,
    input_value - fee AS total_transferred_value,
    input_value AS total_input_value,
    inputs[i].value AS sent_value,
    outputs[o].value AS received_value,
    'bitcoin' AS network_name,
    i - 1 AS input_position,
    o - 1 AS output_position
  FROM btc_pair
), btc_t AS (
  SELECT * EXCLUDE (input_position, output_position) FROM btc_tp
)"""

_NOT_NULL = " AND ".join(f"{c} IS NOT NULL" for c in schemas.TRANSFER_COLUMNS)
_NOT_NAN = " AND ".join(f"NOT isnan({c})" for c in schemas.TRANSFER_AMOUNTS + [])

# Complete transfers of both networks (no NULL, no NaN), repeats kept; then one per transaction_id.
COMPLETE_TRANSFERS_CTE = f"""all_t AS (
  SELECT * FROM eth_t UNION ALL SELECT * FROM btc_t
), complete_t AS (
  SELECT * FROM all_t WHERE {_NOT_NULL} AND {_NOT_NAN}
), kept AS (
  SELECT DISTINCT ON (transaction_id) * FROM complete_t
)"""

TRANSFERS_CTES = f"WITH {ETH_RAW_CTE}, {ETH_TRANSFERS_CTE}, {BTC_TRANSFERS_CTE}, {COMPLETE_TRANSFERS_CTE}"

ETH_TRANSFERS = f"{TRANSFERS_CTES} SELECT * FROM eth_t"
BTC_TRANSFERS = f"{TRANSFERS_CTES} SELECT * FROM btc_t"
DROP_INCOMPLETE = f"{TRANSFERS_CTES} SELECT * FROM complete_t"
KEPT_TRANSFERS = f"{TRANSFERS_CTES} SELECT * FROM kept"
TRANSFER_IDS = f"""{TRANSFERS_CTES}
SELECT DISTINCT network_name, transaction_hash, 0::INTEGER AS input_position, 0::INTEGER AS output_position, transaction_id
FROM eth_t
UNION
SELECT DISTINCT network_name, transaction_hash, input_position::INTEGER, output_position::INTEGER, transaction_id
FROM btc_tp"""

SCAN_DATE_RANGE = """SELECT * REPLACE (timezone('UTC', block_timestamp) AS block_timestamp,
                          timezone('UTC', last_modified) AS last_modified)
FROM eth_transactions
WHERE strptime(date, '%Y-%m-%d')::DATE BETWEEN DATE '2024-11-01' AND DATE '2024-11-30'"""

SCAN_MERGED_SCHEMA = """SELECT * REPLACE (timezone('UTC', block_timestamp) AS block_timestamp,
                          timezone('UTC', last_modified) AS last_modified)
FROM (SELECT * FROM eth_transactions UNION ALL BY NAME SELECT * FROM eth_transactions_v1)"""

# Labelled export: text cells to typed columns; a cell that does not parse is NULL.
_INT = "CASE WHEN regexp_full_match({c}, '-?[0-9]+') THEN TRY_CAST({c} AS BIGINT) END"
_DBL = "CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST({c} AS DOUBLE) END"
_TS = "TRY_STRPTIME({c}, '%Y-%m-%d %H:%M:%S')"


def _labelled_cell(name: str, kind: str) -> str:
    c = f"NULLIF({name}, '')"
    template = {"bigint": _INT, "double": _DBL, "timestamp": _TS}.get(kind, "{c}")
    return f"{template.format(c=c)} AS {name}"


SCAN_LABELLED_CSV = "SELECT " + ",\n  ".join(_labelled_cell(n, k) for n, k in schemas.LABELLED_COLUMNS) + (
    "\nFROM eth_scam_labelled"
)

LABELLED_TRANSFERS = f"""WITH parsed AS ({SCAN_LABELLED_CSV})
SELECT
    sha256('ethereum|' || hash || '|0|0') AS transaction_id,
    block_timestamp,
    block_number,
    hash AS transaction_hash,
    transaction_index,
    gas * (gas_price / 1e18) AS fee,
    from_address AS sender_address,
    to_address AS receiver_address,
    value / 1e18 AS total_transferred_value,
    value / 1e18 + gas * (gas_price / 1e18) AS total_input_value,
    value / 1e18 + gas * (gas_price / 1e18) AS sent_value,
    value / 1e18 AS received_value,
    'ethereum' AS network_name,
    CASE WHEN from_scam = 1 OR to_scam = 1 THEN TRUE
         WHEN from_scam = 0 AND to_scam = 0 THEN FALSE END AS label
FROM parsed"""

_AMOUNTS_PRESENT = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in schemas.TRANSFER_AMOUNTS)
INGEST_LABELLED_TRANSFERS = f"SELECT * FROM ({LABELLED_TRANSFERS}) WHERE {_AMOUNTS_PRESENT}"
