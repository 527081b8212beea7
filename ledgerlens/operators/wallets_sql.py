"""Cross-check SQL (DuckDB dialect) stating what the wallet queries return.

Built on ``transfers_sql``: ``kept`` is the ingested transfer table and ``labelled_kept`` the complete labelled
transfers.  Mean gaps, speeds and spans are written the plain way (row order, lag) where the Spark jobs use the
telescoped form, so the two check each other.
"""

from __future__ import annotations

from ledgerlens import schemas
from ledgerlens.operators.transfers_sql import INGEST_LABELLED_TRANSFERS, TRANSFERS_CTES


def _legs_ctes(source: str) -> str:
    return f"""legs_raw AS (
  SELECT network_name, sender_address AS address, 'out' AS direction, transaction_hash,
         sent_value AS own, total_transferred_value AS total, fee, block_timestamp AS ts
  FROM {source} WHERE sender_address IS NOT NULL
  UNION ALL
  SELECT network_name, receiver_address, 'in', transaction_hash,
         received_value, total_transferred_value, fee, block_timestamp
  FROM {source} WHERE receiver_address IS NOT NULL
), legs AS (
  SELECT * FROM legs_raw WHERE network_name <> 'bitcoin'
  UNION ALL
  SELECT network_name, address, direction, transaction_hash, avg(own), min(total), min(fee), min(ts)
  FROM legs_raw WHERE network_name = 'bitcoin'
  GROUP BY network_name, address, direction, transaction_hash
), measure_rows AS (
  SELECT network_name, address, direction, 'own' AS measure, own AS v FROM legs
  UNION ALL
  SELECT network_name, address, direction, 'total', total FROM legs
), mode_rank AS (
  SELECT network_name, address, direction, measure, v,
         row_number() OVER (PARTITION BY network_name, address, direction, measure
                            ORDER BY count(*) DESC, v ASC) AS rn
  FROM measure_rows WHERE v IS NOT NULL
  GROUP BY network_name, address, direction, measure, v
), modes AS (
  SELECT network_name, address, direction,
         max(v) FILTER (WHERE measure = 'own') AS mode_own,
         max(v) FILTER (WHERE measure = 'total') AS mode_total
  FROM mode_rank WHERE rn = 1 GROUP BY ALL
), dir AS (
  SELECT network_name, address, direction,
         avg(own) AS avg_own, sum(own) AS sum_own, min(own) AS min_own, max(own) AS max_own,
         median(own) AS median_own, stddev_samp(own) AS stddev_own,
         avg(total) AS avg_total, sum(total) AS sum_total, min(total) AS min_total, max(total) AS max_total,
         median(total) AS median_total, stddev_samp(total) AS stddev_total,
         count(*) AS n, count(ts) AS m,
         (floor(epoch(max(ts))) - floor(epoch(min(ts))))::DOUBLE AS span,
         avg(fee) AS avg_fee, sum(fee) AS sum_fee, min(fee) AS min_fee, max(fee) AS max_fee
  FROM legs GROUP BY ALL
), dirm AS (
  SELECT dir.*, modes.mode_own, modes.mode_total FROM dir
  LEFT JOIN modes USING (network_name, address, direction)
), wallets AS (
  SELECT DISTINCT network_name, address FROM legs
), span_all AS (
  SELECT network_name, address, min(ts) AS first_ts, max(ts) AS last_ts FROM legs GROUP BY ALL
)"""


_STAT_SOURCE = {"avg": "avg", "sum": "sum", "min": "min", "max": "max", "median": "median", "mode": "mode", "stddev": "stddev"}


def _two_sided_select() -> str:
    cols = ["w.address", "w.network_name"]
    for stat in schemas.STATISTICS:
        for suffix, alias, measure in (
            ("sent_value", "o", "own"),
            ("received_value", "i", "own"),
            ("total_value_for_sender", "o", "total"),
            ("total_value_for_receiver", "i", "total"),
        ):
            cols.append(f"{alias}.{_STAT_SOURCE[stat]}_{measure} AS {stat}_{suffix}")
    cols += ["o.n AS num_sent_transactions", "i.n AS num_received_transactions"]
    cols += [
        "CASE WHEN o.m > 1 THEN o.span / (o.m - 1) END AS avg_time_between_sent_transactions",
        "CASE WHEN i.m > 1 THEN i.span / (i.m - 1) END AS avg_time_between_received_transactions",
    ]
    for metric, expr in (
        ("speed_count", "CASE WHEN {a}.span > 0 THEN {a}.n / {a}.span ELSE 0 END"),
        ("speed_value", "CASE WHEN {a}.span > 0 THEN {a}.sum_own / {a}.span ELSE 0 END"),
        ("acceleration_count", "CASE WHEN {a}.span > 0 THEN {a}.n / {a}.span / {a}.span ELSE 0 END"),
        ("acceleration_value", "CASE WHEN {a}.span > 0 THEN {a}.sum_own / {a}.span / {a}.span ELSE 0 END"),
    ):
        for word, alias in (("outgoing", "o"), ("incoming", "i")):
            cols.append(f"CASE WHEN {alias}.n IS NOT NULL THEN {expr.format(a=alias)} END AS avg_{word}_{metric}")
    cols += [
        "o.avg_fee AS avg_fee_paid",
        "o.sum_fee AS total_fee_paid",
        "o.min_fee AS min_fee_paid",
        "o.max_fee AS max_fee_paid",
        "(floor(epoch(s.last_ts)) - floor(epoch(s.first_ts)))::BIGINT AS activity_duration",
        "s.first_ts AS first_transaction_timestamp",
        "s.last_ts AS last_transaction_timestamp",
        "CASE WHEN o.m > 1 THEN o.span::BIGINT END AS sum_time_between_sent_transactions",
        "CASE WHEN i.m > 1 THEN i.span::BIGINT END AS sum_time_between_received_transactions",
    ]
    return (
        "SELECT " + ",\n  ".join(cols) + """
FROM wallets w
LEFT JOIN dirm o ON o.network_name = w.network_name AND o.address = w.address AND o.direction = 'out'
LEFT JOIN dirm i ON i.network_name = w.network_name AND i.address = w.address AND i.direction = 'in'
LEFT JOIN span_all s ON s.network_name = w.network_name AND s.address = w.address"""
    )


def _degree_ctes(source: str) -> str:
    return f"""edges AS (
  SELECT network_name, sender_address AS address, 'out' AS direction, receiver_address AS cp FROM {source}
  WHERE sender_address IS NOT NULL
  UNION ALL
  SELECT network_name, receiver_address, 'in', sender_address FROM {source} WHERE receiver_address IS NOT NULL
), degrees AS (
  SELECT network_name, address,
         count(DISTINCT cp) FILTER (WHERE direction = 'out') AS unique_out_degree,
         count(DISTINCT cp) FILTER (WHERE direction = 'in') AS unique_in_degree
  FROM edges GROUP BY ALL
)"""


def _profile_select(two_sided: str) -> str:
    filled = []
    for c in schemas.PROFILE_COLUMNS:
        if c in ("address", "network_name") or c in schemas.PROFILE_TIMESTAMPS:
            filled.append(f"t.{c}")
        elif c in schemas.DEGREE_COLUMNS:
            filled.append(f"coalesce(d.{c}, 0)::BIGINT AS {c}")
        elif c in schemas.PROFILE_BIGINT:
            filled.append(f"coalesce(t.{c}, 0)::BIGINT AS {c}")
        else:
            filled.append(f"coalesce(t.{c}, 0)::DOUBLE AS {c}")
    return (
        "SELECT " + ", ".join(filled) + f" FROM ({two_sided}) t "
        "LEFT JOIN degrees d ON d.network_name = t.network_name AND d.address = t.address"
    )


WALLET_CTES = f"{TRANSFERS_CTES}, {_legs_ctes('kept')}, {_degree_ctes('kept')}"
WALLET_STATISTICS = f"{WALLET_CTES} {_two_sided_select()}"
WALLET_PROFILES = f"{WALLET_CTES} {_profile_select(_two_sided_select())}"
LABELLED_WALLET_PROFILES = (
    f"WITH labelled_kept AS ({INGEST_LABELLED_TRANSFERS}), {_legs_ctes('labelled_kept')}, "
    f"{_degree_ctes('labelled_kept')} {_profile_select(_two_sided_select())}"
)

_SENT = ", ".join(f"{s}_sent_value, {s}_total_value_for_sender" for s in schemas.STATISTICS)
_RECEIVED = ", ".join(f"{s}_received_value, {s}_total_value_for_receiver" for s in schemas.STATISTICS)
WALLET_SENT_STATS = (
    f"SELECT network_name, address, {_SENT}, num_sent_transactions FROM ({WALLET_STATISTICS}) "
    "WHERE num_sent_transactions > 0"
)
WALLET_RECEIVED_STATS = (
    f"SELECT network_name, address, {_RECEIVED}, num_received_transactions FROM ({WALLET_STATISTICS}) "
    "WHERE num_received_transactions > 0"
)
WALLET_FEE_STATS = (
    f"SELECT network_name, address, {', '.join(schemas.FEE_COLUMNS)} FROM ({WALLET_STATISTICS}) "
    "WHERE num_sent_transactions > 0"
)
_VELOCITY = ", ".join(f"avg_{w}_{m}" for m in schemas.SPEEDS for w in ("outgoing", "incoming"))
WALLET_VELOCITY = f"SELECT network_name, address, {_VELOCITY} FROM ({WALLET_STATISTICS})"
WALLET_ACTIVITY_SPAN = (
    "SELECT network_name, address, first_transaction_timestamp, last_transaction_timestamp, activity_duration "
    f"FROM ({WALLET_STATISTICS})"
)
WALLET_GAP_STATS = (
    "SELECT network_name, address, avg_time_between_sent_transactions, sum_time_between_sent_transactions, "
    "avg_time_between_received_transactions, sum_time_between_received_transactions "
    f"FROM ({WALLET_STATISTICS})"
)
_TWO_SIDED = ", ".join(schemas.PROFILE_COLUMNS[: -len(schemas.DEGREE_COLUMNS)])
WALLET_TWO_SIDED = f"SELECT {_TWO_SIDED} FROM ({WALLET_STATISTICS})"
WALLET_DEGREES = f"""{WALLET_CTES}
SELECT w.network_name, w.address, coalesce(d.unique_out_degree, 0)::BIGINT AS unique_out_degree,
       coalesce(d.unique_in_degree, 0)::BIGINT AS unique_in_degree
FROM wallets w LEFT JOIN degrees d USING (network_name, address)"""

BTC_LEGS = f"""{WALLET_CTES}
SELECT CASE WHEN direction = 'out' THEN address END AS sender_address,
       CASE WHEN direction = 'in' THEN address END AS receiver_address,
       transaction_hash,
       CASE WHEN direction = 'out' THEN own END AS sent_value,
       CASE WHEN direction = 'in' THEN own END AS received_value,
       total AS total_transferred_value, fee, ts AS block_timestamp
FROM legs WHERE network_name = 'bitcoin'"""

# Gaps the plain way: lag over each wallet's transfers ordered by time, then id.
TRANSFER_GAPS = f"""{TRANSFERS_CTES}
SELECT transaction_id,
  (floor(epoch(block_timestamp)) - floor(epoch(lag(block_timestamp) OVER (
      PARTITION BY network_name, sender_address ORDER BY block_timestamp, transaction_id))))::BIGINT
      AS sender_gap_seconds,
  (floor(epoch(block_timestamp)) - floor(epoch(lag(block_timestamp) OVER (
      PARTITION BY network_name, receiver_address ORDER BY block_timestamp, transaction_id))))::BIGINT
      AS receiver_gap_seconds
FROM kept"""

DAILY_ACTIVITY = f"""{TRANSFERS_CTES}, dated AS (
  SELECT *, CAST(block_timestamp AS DATE) AS day FROM kept
), once AS (
  SELECT DISTINCT ON (network_name, day, transaction_hash) network_name, day, total_transferred_value, fee FROM dated
), seen AS (
  SELECT DISTINCT network_name, day, unnest([sender_address, receiver_address]) AS address FROM dated
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY network_name, address ORDER BY day) AS nth FROM seen
)
SELECT m.*, w.active_wallets, w.new_wallets
FROM (SELECT network_name, day, count(*) AS transactions, sum(total_transferred_value) AS moved_value, sum(fee) AS total_fee
      FROM once GROUP BY network_name, day) m
JOIN (SELECT network_name, day, count(*) AS active_wallets, count(*) FILTER (nth = 1) AS new_wallets
      FROM ranked GROUP BY network_name, day) w USING (network_name, day)"""
