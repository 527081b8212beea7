"""Stage-table, sink, encoding, scaling and enrichment jobs against cross-check SQL."""

import pytest

from ledgerlens import jobs
from ledgerlens.operators import features_sql as FS
from ledgerlens.operators import transfers_sql as TS
from ledgerlens.operators import wallets_sql as WS
from tests.oracle import assert_same_rows, run_sql

CASES = [
    ("ingest_transfers", TS.KEPT_TRANSFERS, ["transaction_id"]),
    ("export_transfer_sets", TS.DROP_INCOMPLETE, None),
    ("refresh_wallet_profiles", WS.WALLET_PROFILES, ["network_name", "address"]),
    ("stream_eth_transfers", FS.KEPT_ETHEREUM, ["transaction_id"]),
    ("stream_btc_transfers", FS.KEPT_BITCOIN, ["transaction_id"]),
    ("robust_scale_exact", FS.ROBUST_SCALE_EXACT, ["transaction_id"]),
    ("robust_scaler_fit", FS.ROBUST_SCALER_FIT, ["network_name", "column_name"]),
    ("frequency_index", FS.FREQUENCY_INDEX, ["sender_address"]),
    ("ordinal_encode", FS.ORDINAL_ENCODE, ["receiver_address"]),
    ("scan_network_table", FS.KEPT_BITCOIN, ["transaction_id"]),
    ("sink_overwrite", FS.COMPLETE_ETHEREUM, None),
    ("sink_append", FS.APPENDED_TWICE_ETHEREUM, None),
    ("sink_full_refresh", FS.ETHEREUM_PROFILES, ["network_name", "address"]),
    ("sink_insert_new", FS.KEPT_ETHEREUM, ["transaction_id"]),
    ("epoch_seconds", FS.EPOCH_SECONDS, ["transaction_id"]),
    ("encode_features", FS.ENCODE_FEATURES, None),
    ("enrich_sender", FS.ENRICH_SENDER, ["transaction_id"]),
    ("enrich_receiver", FS.ENRICH_RECEIVER, ["transaction_id"]),
    ("latest_per_network", FS.LATEST_PER_NETWORK, ["transaction_id"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_check_sql(spark, oracle_dir, name, sql, key):
    result = getattr(jobs, name)(spark, oracle_dir)
    assert_same_rows(result, run_sql(oracle_dir, sql), key=key)
