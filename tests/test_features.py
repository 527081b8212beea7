"""Scaled and enriched features: values against NumPy, types, and the join of a wallet that holds most transfers."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs, schemas, workspace
from ledgerlens.operators import features, wallets

SMALL_TASKS = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.maxPartitionBytes": "64k",
    "spark.sql.files.openCostInBytes": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def small_tasks(spark):
    before = {k: spark.conf.get(k, None) for k in SMALL_TASKS}
    for key, value in SMALL_TASKS.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_a_hot_wallet_is_spread_over_tasks(spark, data_dir, small_tasks):
    hot = F.when(F.pmod(F.xxhash64("transaction_id"), F.lit(3)) > 0, F.lit("hot"))
    kept = jobs.kept(spark, data_dir).where("network_name = 'ethereum'")
    transfers = workspace.stored(kept.withColumn("sender_address", F.coalesce(hot, "sender_address")).repartition(16), "hot-wallet")
    profiles = workspace.stored(wallets.wallet_profiles(transfers), "hot-profiles")
    enriched = features.enrich_sender(transfers, profiles)
    rows = enriched.withColumn("task", F.spark_partition_id()).toPandas()
    assert rows[rows.sender_address == "hot"].task.nunique() > 1
    assert sorted(rows.transaction_id) == sorted(r[0] for r in transfers.select("transaction_id").collect())
    known = {r.address: r.avg_sent_value for r in profiles.select("address", "avg_sent_value").collect()}
    assert np.allclose(rows.avg_sent_value.astype(float), rows.sender_address.map(known).astype(float), equal_nan=True)


def robust(values):
    """Divided by the distance of the quartiles, not centred."""
    low, high = np.quantile(values, [0.25, 0.75], method="inverted_cdf")
    return values / (high - low)


def test_timestamps_scale_over_all_transfers(spark, data_dir):
    seconds = jobs.kept(spark, data_dir).select("transaction_id", F.unix_seconds("block_timestamp").alias("s")).toPandas().set_index("transaction_id").s
    scaled = jobs.scale_timestamps(spark, data_dir).toPandas().set_index("transaction_id").block_timestamp
    assert np.allclose(scaled.astype(float), robust(seconds.astype(float))[scaled.index], rtol=1e-5)


def test_transfers_scale_within_their_network(spark, data_dir):
    columns = ["transaction_id", "network_name", "block_number", "fee"]
    plain = jobs.kept(spark, data_dir).select(*columns).toPandas().set_index("transaction_id")
    scaled = jobs.scale_per_network(spark, data_dir).select(*columns).toPandas().set_index("transaction_id")
    assert len(scaled) == len(plain) and set(plain.network_name) == {"bitcoin", "ethereum"}
    for _, group in plain.groupby("network_name"):
        for column in ("block_number", "fee"):
            assert np.allclose(scaled.loc[group.index, column].astype(float), robust(group[column].astype(float)), rtol=1e-5)


def test_feature_matrix_has_a_row_per_transfer_and_its_types(spark, data_dir):
    matrix = jobs.build_feature_matrix(spark, data_dir)
    types = dict(matrix.dtypes)
    assert len(types) == 61 and types.pop("network_name") == "boolean" and set(types.values()) == {"float"}
    assert matrix.count() == jobs.kept(spark, data_dir).count()


def scaled_by_hand(table, columns):
    """Each column times 1 / (upper - lower quartile) of its network, 0 where these are equal."""
    table = table.astype(dict.fromkeys(columns, float))
    for column in columns:
        for _, rows in table.groupby("network_name").groups.items():
            values = table.loc[rows, column]
            low, high = np.quantile(values.dropna(), [0.25, 0.75], method="inverted_cdf")
            table.loc[rows, column] = values * (1 / (high - low) if high != low else 0)
    return table


def with_seconds(frame, columns):
    return frame.withColumns({c: F.unix_seconds(c).cast("double") for c in columns}).toPandas()


@pytest.mark.parametrize("labelled", [False, True])
def test_feature_values_equal_a_join_by_hand(spark, data_dir, labelled):
    transfers = workspace.stored(jobs.complete_labelled(spark, data_dir) if labelled else jobs.kept(spark, data_dir), "given-transfers")
    profiles = workspace.stored(wallets.wallet_profiles(transfers), "given-profiles")
    rows = scaled_by_hand(with_seconds(transfers, ["block_timestamp"]), features.TRANSFER_SCALED)
    known = scaled_by_hand(with_seconds(profiles, schemas.PROFILE_TIMESTAMPS), features.PROFILE_SCALED).set_index(["network_name", "address"])
    found = features.feature_matrix(transfers, profiles, ["transaction_id", "label"] if labelled else ["transaction_id"], exact=True).toPandas()
    assert len(found) == len(rows)
    rows, found = (t.drop_duplicates("transaction_id").set_index("transaction_id").sort_index() for t in (rows, found))
    assert (found.network_name == (rows.network_name != "ethereum")).all()
    if labelled:
        assert found.label.equals(rows.label)
    sides = [("sender_address", features.SENDER_COLUMNS, "_for_sender"), ("receiver_address", features.RECEIVER_COLUMNS, "_for_receiver")]
    expected = {c: rows[c] for c in features.TRANSFER_SCALED}
    for address, columns, suffix in sides:
        profile = known.reindex(list(zip(rows.network_name, rows[address])))
        expected |= {c: profile[c] for c in columns} | {c + suffix: profile[c] for c in schemas.ACTIVITY_COLUMNS}
    assert set(expected) == set(schemas.FEATURE_COLUMNS) - {"network_name"}
    for column, values in expected.items():
        assert np.allclose(found[column].astype(float), values.astype(float), rtol=1e-5, equal_nan=True), column


def test_profiles_scale_within_their_network(spark, data_dir):
    profiles = workspace.stored(jobs.wallet_profiles(spark, data_dir), "given-profiles")
    expected = scaled_by_hand(with_seconds(profiles, schemas.PROFILE_TIMESTAMPS), features.PROFILE_SCALED).set_index(["network_name", "address"])
    found = features.scale_profiles(profiles, exact=True).toPandas().set_index(["network_name", "address"]).loc[expected.index]
    for column in features.PROFILE_SCALED:
        assert np.allclose(found[column].astype(float), expected[column].astype(float), rtol=1e-5), column
    assert jobs.scale_profiles(spark, data_dir).count() == len(expected)
