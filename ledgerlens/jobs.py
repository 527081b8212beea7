"""Ready-to-run jobs over a folder of raw tables, one per query, each ``job(spark, data_dir) -> DataFrame``.

``data_dir`` holds the raw exports as ``<table>.parquet``: eth_transactions and eth_transactions_v1 (the two
Ethereum export generations), btc_transactions, eth_scam_labelled (the labelled export's text cells),
btc_mempool_polls and eth_block_polls (landed feed responses).  Jobs that write put their folders and tables under
the session's shared checkpoint folder (see ``workspace``).
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schemas, workspace
from ledgerlens.operators import activity, encoding, evaluation, history, lof, networks, pca, sampling, scaling, scam_model
from ledgerlens.operators import features as FX
from ledgerlens.operators import transfers as T
from ledgerlens.operators import wallets as W
from ledgerlens.plans import audit, detection, ingest, profiles, workflow
from ledgerlens.sources import labelled, raw, tables
from ledgerlens.streaming import alerts, feeds, incremental


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def exports(data_dir: str) -> ingest.RawExports:
    return ingest.RawExports(
        eth=[table_path(data_dir, "eth_transactions"), table_path(data_dir, "eth_transactions_v1")],
        btc=[table_path(data_dir, "btc_transactions")],
    )


def kept(spark: SparkSession, data_dir: str, networks=schemas.NETWORKS) -> DataFrame:
    """The transfers an ingest of all dates keeps: complete rows, one per transaction_id."""
    return ingest.kept_transfers(spark, exports(data_dir), networks)


def complete(spark: SparkSession, data_dir: str, networks=schemas.NETWORKS) -> DataFrame:
    """Complete transfer rows of the chosen networks, repeats kept."""
    return ingest.complete_transfers(spark, exports(data_dir), networks)


def fresh_database(spark: SparkSession, prefix: str) -> tuple[str, str]:
    """A new database name and its folder under the shared root, so reruns never collide."""
    name = f"{prefix}_{uuid.uuid4().hex[:10]}"
    root = workspace.fresh_folder(spark, prefix)
    tables.create_database(spark, name, f"{root}/{name}.db")
    return name, root


def date_span(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """First and last export date over all raw exports (one aggregate row)."""
    eth = raw.read_eth(spark, exports(data_dir).eth).select("date")
    btc = raw.read_btc(spark, exports(data_dir).btc).select("date")
    day = F.to_date("date", "yyyy-M-d")
    row = eth.unionByName(btc).agg(F.min(day).alias("a"), F.max(day).alias("b")).first()
    return row["a"].isoformat(), row["b"].isoformat()


# ---- scans -------------------------------------------------------------------------------------------------


def scan_date_range(spark: SparkSession, data_dir: str, start: str = "2024-11-1", end: str = "2024-11-30") -> DataFrame:
    return raw.scan_date_range(spark, table_path(data_dir, "eth_transactions"), start, end)


def scan_merged_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw.scan_merged_schema(spark, exports(data_dir).eth)


def scan_labelled_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled.parse_labelled(spark.read.parquet(table_path(data_dir, "eth_scam_labelled")))


# ---- transfers ---------------------------------------------------------------------------------------------


def eth_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.eth_transfers(raw.read_eth(spark, exports(data_dir).eth))


def btc_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.btc_transfers(raw.read_btc(spark, exports(data_dir).btc))


def transfer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    eth = T.eth_transfers(raw.read_eth(spark, exports(data_dir).eth), with_positions=True)
    btc = T.btc_transfers(raw.read_btc(spark, exports(data_dir).btc), with_positions=True)
    return T.transfer_ids(eth.unionByName(btc))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete(spark, data_dir)


def labelled_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.labelled_transfers(scan_labelled_csv(spark, data_dir))


def complete_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled transfers whose five amounts are all present (an unparsable gas or price drops the row)."""
    return T.drop_incomplete(labelled_transfers(spark, data_dir), subset=schemas.TRANSFER_AMOUNTS)


def ingest_labelled_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    out = workspace.fresh_folder(spark, "labelled-transfers")
    tables.overwrite_parquet(complete_labelled(spark, data_dir), out, skip_empty=False)
    return spark.read.parquet(out)


def ingest_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    database, root = fresh_database(spark, "ingest")
    start, end = date_span(spark, data_dir)
    table = f"{database}.{tables.TRANSFERS_TABLE}"
    return ingest.ingest_transfers(
        spark, exports(data_dir), table, f"{root}/{tables.TRANSFERS_TABLE}", start, end, "all"
    )


def export_transfer_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.export_transfer_sets(spark, exports(data_dir), workspace.fresh_folder(spark, "transfer-sets"))


def audit_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What becomes of every raw row, by network and day; incomplete rows go to a quarantine folder."""
    return audit.audit_ingest(spark, exports(data_dir), workspace.fresh_folder(spark, "quarantine"))


# ---- wallets -----------------------------------------------------------------------------------------------


def btc_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.btc_legs(kept(spark, data_dir, (schemas.NETWORK_BITCOIN,)))


def _stats(spark: SparkSession, data_dir: str, median: str | None = None) -> DataFrame:
    return W.wallet_statistics(kept(spark, data_dir), median)


def _kept_once(spark: SparkSession, data_dir: str, networks=schemas.NETWORKS) -> DataFrame:
    """The kept transfers stored in the shared folder, for jobs that read them several times."""
    return workspace.stored(kept(spark, data_dir, networks), "kept-transfers")


def wallet_sent_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = [c for s in schemas.STATISTICS for c in (f"{s}_sent_value", f"{s}_total_value_for_sender")]
    return _stats(spark, data_dir, "exact").where(F.col("num_sent_transactions") > 0).select(
        "network_name", "address", *cols, "num_sent_transactions"
    )


def wallet_received_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = [c for s in schemas.STATISTICS for c in (f"{s}_received_value", f"{s}_total_value_for_receiver")]
    return _stats(spark, data_dir, "exact").where(F.col("num_received_transactions") > 0).select(
        "network_name", "address", *cols, "num_received_transactions"
    )


def wallet_fee_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stats(spark, data_dir).where(F.col("num_sent_transactions") > 0).select(
        "network_name", "address", *schemas.FEE_COLUMNS
    )


def wallet_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = [f"avg_{w}_{m}" for m in schemas.SPEEDS for w in ("outgoing", "incoming")]
    return _stats(spark, data_dir).select("network_name", "address", *cols)


def wallet_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stats(spark, data_dir).select(
        "network_name", "address", "first_transaction_timestamp", "last_transaction_timestamp", "activity_duration"
    )


def wallet_gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stats(spark, data_dir).select(
        "network_name",
        "address",
        "avg_time_between_sent_transactions",
        "sum_time_between_sent_transactions",
        "avg_time_between_received_transactions",
        "sum_time_between_received_transactions",
    )


def wallet_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.wallet_degrees(kept(spark, data_dir))


def wallet_two_sided(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.wallet_two_sided(kept(spark, data_dir))


def transfer_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.transfer_gaps(kept(spark, data_dir))


def wallet_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles of every wallet over the kept transfers, without writing a table."""
    return W.wallet_profiles(_kept_once(spark, data_dir))


def wallet_profiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.wallet_profiles(_kept_once(spark, data_dir), median="approx")


def cluster_btc_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bitcoin addresses grouped by common owner."""
    return networks.common_owners(raw.read_btc(spark, exports(data_dir).btc))


def report_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, money, fees and wallets of each network's day."""
    return activity.daily_activity(_kept_once(spark, data_dir))


def trace_scam_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many transfers every wallet reached by scam money lies from the nearest scam wallet."""
    return networks.scam_trail(scan_labelled_csv(spark, data_dir))


def classify_scam_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """A scam probability for every labelled and every Ethereum wallet; the fitted model is saved in the shared folder."""
    eth = W.wallet_profiles(_kept_once(spark, data_dir, (schemas.NETWORK_ETHEREUM,)))
    labels = scam_model.scam_labels(scan_labelled_csv(spark, data_dir))
    return scam_model.classify_wallets(labelled_wallet_profiles(spark, data_dir), labels, eth, workspace.fresh_folder(spark, "scam-model"))


def labelled_wallet_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    out = workspace.fresh_folder(spark, "labelled-profiles")
    transfers = workspace.stored(complete_labelled(spark, data_dir), "labelled-transfers")
    tables.overwrite_parquet(W.wallet_profiles(transfers), out, skip_empty=False)
    return spark.read.parquet(out)


def refresh_wallet_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    database, root = fresh_database(spark, "profiles")
    transfers_table = f"{database}.{tables.TRANSFERS_TABLE}"
    start, end = date_span(spark, data_dir)
    ingest.ingest_transfers(
        spark, exports(data_dir), transfers_table, f"{root}/{tables.TRANSFERS_TABLE}", start, end, "all"
    )
    return profiles.refresh_wallet_profiles(
        spark, transfers_table, f"{database}.{tables.PROFILES_TABLE}", f"{root}/{tables.PROFILES_TABLE}"
    )


# ---- features ----------------------------------------------------------------------------------------------



def epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    return FX.epoch_seconds(kept(spark, data_dir))


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FX.encode_features(kept(spark, data_dir))


def enrich_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    transfers = _kept_once(spark, data_dir)
    return FX.enrich_sender(transfers, _profiles_once(spark, transfers))


def enrich_receiver(spark: SparkSession, data_dir: str) -> DataFrame:
    transfers = _kept_once(spark, data_dir)
    return FX.enrich_receiver(transfers, _profiles_once(spark, transfers))


def transfer_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known about each transfer's wallets before it happened."""
    return history.history_features(_kept_once(spark, data_dir))


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = kept(spark, data_dir).select("transaction_id", *schemas.TRANSFER_NUMERIC)
    return scaling.robust_scale(frame, schemas.TRANSFER_NUMERIC, by=None, exact=False)


def robust_scale_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = kept(spark, data_dir).select("transaction_id", *schemas.TRANSFER_NUMERIC)
    return scaling.robust_scale(frame, schemas.TRANSFER_NUMERIC, by=None, exact=True)


def robust_scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    seconds = scaling.with_epoch_seconds(kept(spark, data_dir), ["block_timestamp"])
    return scaling.fit_robust_scaler(seconds, FX.TRANSFER_SCALED[1:] + ["block_timestamp"], "network_name", exact=True)


def scale_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = FX.epoch_seconds(kept(spark, data_dir))
    return scaling.robust_scale(frame, ["block_timestamp"], by=None)


def scale_per_network(spark: SparkSession, data_dir: str) -> DataFrame:
    return FX.scale_transfers(kept(spark, data_dir)).select(
        "transaction_id", "network_name", *FX.TRANSFER_SCALED
    )


def scale_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return FX.scale_profiles(_profiles_once(spark, _kept_once(spark, data_dir))).select(*schemas.PROFILE_COLUMNS)


def frequency_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return encoding.frequency_index(kept(spark, data_dir), "sender_address", "sender_index")


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return encoding.ordinal_codes(kept(spark, data_dir), "receiver_address", "receiver_code")


def _profiles_once(spark: SparkSession, transfers: DataFrame) -> DataFrame:
    """Profiles stored in the shared folder, since both enrichment joins read them.

    Read back, they carry no partitioning of their own, so each join shuffles both sides and a wallet with very many
    transfers is split by adaptive execution.
    """
    return workspace.stored(W.wallet_profiles(transfers), "wallet-profiles")


def features_with_id(spark: SparkSession, data_dir: str, networks=schemas.NETWORKS) -> DataFrame:
    """Feature rows of the chosen networks' kept transfers with transaction_id first.

    Everything is scaled and profiled per network, so a network's rows are the same whichever others are chosen.
    """
    transfers = _kept_once(spark, data_dir, networks)
    return FX.feature_matrix(transfers, _profiles_once(spark, transfers), keep=["transaction_id"])


def build_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return features_with_id(spark, data_dir).drop("transaction_id")


def labelled_features_with_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled feature rows (own profiles, own quartiles) with transaction_id first and label last."""
    transfers = workspace.stored(complete_labelled(spark, data_dir), "labelled-transfers")
    out = FX.feature_matrix(transfers, _profiles_once(spark, transfers), keep=["transaction_id", "label"])
    return out.select("transaction_id", *schemas.FEATURE_COLUMNS, "label")


def build_labelled_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_features_with_id(spark, data_dir).drop("transaction_id")


# ---- exploration -------------------------------------------------------------------------------------------


def training_sample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return sampling.keyed_sample(kept(spark, data_dir), 0.05, seed)


def latest_per_network(spark: SparkSession, data_dir: str) -> DataFrame:
    return reduce(DataFrame.unionByName, [sampling.newest(kept(spark, data_dir, (network,))) for network in schemas.NETWORKS])


def _pca(spark: SparkSession, data_dir: str):
    workspace.ensure_checkpoint_dir(spark)
    newest = workspace.stored(latest_per_network(spark, data_dir), "newest-transfers")
    inputs = pca.pca_inputs(newest).checkpoint()
    return inputs, pca.fit_pca(inputs)


def compare_networks_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs, model = _pca(spark, data_dir)
    return pca.project(inputs, model)


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    _, model = _pca(spark, data_dir)
    return pca.loadings(spark, model)


# ---- detection ---------------------------------------------------------------------------------------------


def _labelled_model(spark: SparkSession, data_dir: str):
    rows = labelled_features_with_id(spark, data_dir)
    return rows, lof.fit_lof(spark, rows, detection.NEIGHBOURS, detection.CONTAMINATION)


def lof_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    _, model = _labelled_model(spark, data_dir)
    return lof.fit_summary(model)


def lof_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    _, model = _labelled_model(spark, data_dir)
    return lof.score_lof(spark, features_with_id(spark, data_dir, (schemas.NETWORK_ETHEREUM,)), model, distinct_ids=True)


def explain_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each Ethereum transfer that ``lof_predict`` flags, how much every feature sets it apart from its neighbours."""
    _, model = _labelled_model(spark, data_dir)
    return lof.explain_outliers(spark, features_with_id(spark, data_dir, (schemas.NETWORK_ETHEREUM,)), model, distinct_ids=True)


def _labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, model = _labelled_model(spark, data_dir)
    return detection.predictions(lof.fit_summary(model), rows)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.confusion_matrix(spark, _labelled_predictions(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.classification_report(_labelled_predictions(spark, data_dir))


def evaluate_lof_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    report, confusion = detection.evaluate_detector(
        spark, features_with_id(spark, data_dir), labelled_features_with_id(spark, data_dir)
    )
    detection.print_confusion(confusion)
    return report


def flag_anomalous_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return detection.flag_anomalies(
        spark, features_with_id(spark, data_dir), workspace.fresh_folder(spark, "anomaly-scores"), distinct_ids=True
    )


# ---- feeds and streams -------------------------------------------------------------------------------------


def eth_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.eth_feed_rows(spark.read.parquet(table_path(data_dir, "eth_block_polls")))


def btc_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.btc_feed_rows(spark.read.parquet(table_path(data_dir, "btc_mempool_polls")))


POLL_SCHEMA = "poll_id bigint, fetched_at timestamp, body string"


def _feed_to_parquet(spark: SparkSession, polls: str, to_rows, row_schema) -> DataFrame:
    root = workspace.fresh_folder(spark, "feed")
    feeds.stream_feed_to_parquet(spark, polls, POLL_SCHEMA, to_rows, f"{root}/rows", f"{root}/checkpoint")
    return spark.read.schema(row_schema).parquet(f"{root}/rows")


def eth_feed_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    polls = f"{data_dir.rstrip('/')}/eth_block_polls*.parquet"
    return _feed_to_parquet(spark, polls, feeds.eth_feed_rows, schemas.ETH_FEED_ROW_SCHEMA)


def btc_feed_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    polls = f"{data_dir.rstrip('/')}/btc_mempool_polls*.parquet"
    return _feed_to_parquet(spark, polls, feeds.btc_feed_rows, schemas.BTC_FEED_TX_SCHEMA)


def feed_codec_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.codec_sizes(
        spark,
        {"bitcoin": btc_feed_rows(spark, data_dir), "ethereum": eth_feed_rows(spark, data_dir)},
        workspace.fresh_folder(spark, "codec-sizes"),
    )


def _stream_into_new_table(spark: SparkSession, glob: str, raw_schema, to_transfers) -> DataFrame:
    database, root = fresh_database(spark, "stream")
    table = f"{database}.{tables.TRANSFERS_TABLE}"
    tables.create_table(spark, table, schemas.TRANSFER_SCHEMA, f"{root}/{tables.TRANSFERS_TABLE}")
    return incremental.stream_transfers(spark, glob, raw_schema, to_transfers, table, f"{root}/checkpoint")


def stream_eth_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    glob = f"{data_dir.rstrip('/')}/eth_transactions*.parquet"
    return _stream_into_new_table(spark, glob, schemas.ETH_MERGED_SCHEMA, T.eth_transfers)


def stream_btc_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    glob = f"{data_dir.rstrip('/')}/btc_transactions*.parquet"
    return _stream_into_new_table(spark, glob, schemas.BTC_RAW_SCHEMA, T.btc_transfers)


def stream_feed_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transfers table, kept current from the live latest-block feed."""
    return _stream_into_new_table(spark, f"{data_dir.rstrip('/')}/eth_block_polls*.parquet", POLL_SCHEMA, feeds.feed_transfers)


def stream_transfer_alerts(spark: SparkSession, data_dir: str, threshold: float = alerts.THRESHOLD) -> DataFrame:
    """Every transfer of the live feed, compared with what its sender sent according to the historical exports."""
    database, root = fresh_database(spark, "alerts")
    table = f"{database}.transfer_alerts"
    tables.create_table(spark, table, alerts.ALERT_SCHEMA, f"{root}/transfer_alerts", partition_by=None)
    usual = workspace.stored(alerts.usual_amounts(kept(spark, data_dir, (schemas.NETWORK_ETHEREUM,))), "usual-amounts")
    compare = lambda polls: alerts.compare_with_usual(feeds.feed_transfers(polls), usual, threshold)
    return incremental.stream_new_rows(spark, f"{data_dir.rstrip('/')}/eth_block_polls*.parquet", POLL_SCHEMA, compare, table, f"{root}/checkpoint")


# ---- stage tables and sinks --------------------------------------------------------------------------------


def create_stage_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    database, root = fresh_database(spark, "stage")
    tables.create_stage_tables(spark, database, root)
    return tables.create_stage_tables(spark, database, root)


def _ingested_table(spark: SparkSession, data_dir: str, prefix: str) -> tuple[str, str]:
    database, root = fresh_database(spark, prefix)
    start, end = date_span(spark, data_dir)
    table = f"{database}.{tables.TRANSFERS_TABLE}"
    ingest.ingest_transfers(spark, exports(data_dir), table, f"{root}/{tables.TRANSFERS_TABLE}", start, end, "all")
    return table, root


def scan_network_table(spark: SparkSession, data_dir: str, network_name: str = "bitcoin") -> DataFrame:
    table, _ = _ingested_table(spark, data_dir, "scan")
    return tables.scan_network_table(spark, table, network_name)


def sink_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = workspace.fresh_folder(spark, "sink-overwrite")
    eth = complete(spark, data_dir, (schemas.NETWORK_ETHEREUM,))
    tables.overwrite_parquet(complete(spark, data_dir, (schemas.NETWORK_BITCOIN,)), folder)
    tables.overwrite_parquet(eth, folder)
    tables.overwrite_parquet(eth.limit(0), folder)
    return spark.read.schema(schemas.TRANSFER_SCHEMA).parquet(folder)


def sink_append(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = workspace.fresh_folder(spark, "sink-append")
    eth = complete(spark, data_dir, (schemas.NETWORK_ETHEREUM,))
    for frame in (eth, complete(spark, data_dir, (schemas.NETWORK_BITCOIN,)), eth):
        tables.append_parquet(frame, folder)
    return spark.read.schema(schemas.TRANSFER_SCHEMA).parquet(folder)


def sink_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    database, root = fresh_database(spark, "refresh")
    table = f"{database}.{tables.PROFILES_TABLE}"
    tables.create_table(spark, table, schemas.PROFILE_SCHEMA, f"{root}/{tables.PROFILES_TABLE}")
    workspace.ensure_checkpoint_dir(spark)
    every = W.wallet_profiles(_kept_once(spark, data_dir)).checkpoint()
    tables.replace_contents(spark, table, every.where(F.col("network_name") == schemas.NETWORK_BITCOIN))
    tables.replace_contents(spark, table, every.where(F.col("network_name") == schemas.NETWORK_ETHEREUM))
    return spark.table(table).select(*schemas.PROFILE_COLUMNS)


def sink_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    database, root = fresh_database(spark, "insert")
    table = f"{database}.{tables.TRANSFERS_TABLE}"
    tables.create_table(spark, table, schemas.TRANSFER_SCHEMA, f"{root}/{tables.TRANSFERS_TABLE}")
    source = complete(spark, data_dir, (schemas.NETWORK_ETHEREUM,))
    early = source.where(F.col("block_timestamp") < F.lit("2024-11-15 00:00:00").cast("timestamp_ltz"))
    tables.insert_new(spark, table, early)
    tables.insert_new(spark, table, source)
    return spark.table(table)


def run_stage_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    database, root = fresh_database(spark, "workflow")
    start, end = date_span(spark, data_dir)
    return workflow.run_stage_workflow(spark, exports(data_dir), database, root, start, end)


def lof_fit_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlier factor of every feature row with approximate (LSH) neighbours, for tables too big for exact search."""
    return lof.fit_lof_approx(spark, features_with_id(spark, data_dir))
