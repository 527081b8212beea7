"""Spark jobs against independent DuckDB statements of the same results."""

import pytest

from ledgerlens import jobs
from ledgerlens.operators import transfers_sql as TS
from ledgerlens.operators import wallets_sql as WS
from tests.oracle import assert_same_rows, run_sql

CASES = [
    ("eth_transfers", TS.ETH_TRANSFERS, None),
    ("btc_transfers", TS.BTC_TRANSFERS, None),
    ("transfer_ids", TS.TRANSFER_IDS, None),
    ("drop_incomplete", TS.DROP_INCOMPLETE, None),
    ("scan_date_range", TS.SCAN_DATE_RANGE, None),
    ("scan_merged_schema", TS.SCAN_MERGED_SCHEMA, None),
    ("scan_labelled_csv", TS.SCAN_LABELLED_CSV, None),
    ("labelled_transfers", TS.LABELLED_TRANSFERS, None),
    ("ingest_labelled_transfers", TS.INGEST_LABELLED_TRANSFERS, None),
    ("btc_legs", WS.BTC_LEGS, None),
    ("wallet_sent_stats", WS.WALLET_SENT_STATS, ["network_name", "address"]),
    ("wallet_received_stats", WS.WALLET_RECEIVED_STATS, ["network_name", "address"]),
    ("wallet_fee_stats", WS.WALLET_FEE_STATS, ["network_name", "address"]),
    ("wallet_velocity", WS.WALLET_VELOCITY, ["network_name", "address"]),
    ("wallet_activity_span", WS.WALLET_ACTIVITY_SPAN, ["network_name", "address"]),
    ("wallet_gap_stats", WS.WALLET_GAP_STATS, ["network_name", "address"]),
    ("wallet_degrees", WS.WALLET_DEGREES, ["network_name", "address"]),
    ("wallet_two_sided", WS.WALLET_TWO_SIDED, ["network_name", "address"]),
    ("wallet_profiles", WS.WALLET_PROFILES, ["network_name", "address"]),
    ("labelled_wallet_profiles", WS.LABELLED_WALLET_PROFILES, ["network_name", "address"]),
    ("report_daily_activity", WS.DAILY_ACTIVITY, ["network_name", "day"]),
    ("transfer_gaps", WS.TRANSFER_GAPS, ["transaction_id"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_check_sql(spark, oracle_dir, name, sql, key):
    result = getattr(jobs, name)(spark, oracle_dir)
    assert_same_rows(result, run_sql(oracle_dir, sql), key=key)
