"""Laws the jobs must keep whatever the data layout: partition independence, idempotence, hot keys."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens import jobs, schemas
from ledgerlens.functions import order_stats
from ledgerlens.operators import wallets
from ledgerlens.plans import ingest


def skewed_frame(spark):
    rng = np.random.default_rng(7)
    hot = [("hot", float(v)) for v in rng.integers(0, 500, 6000)]  # one key holds most rows
    cold = [(f"k{i % 40}", float(v)) for i, v in enumerate(rng.normal(0, 10, 800).round(1))]
    return spark.createDataFrame(hot + cold, "k string, v double").repartition(5)


def test_distributed_median_and_quantiles_match_pandas(spark):
    frame = skewed_frame(spark)
    pdf = frame.toPandas()
    med = {r["k"]: r["m"] for r in order_stats.interpolated_quantile(frame, ["k"], "v", 0.5, "m", partitions=16).collect()}
    q = {r["k"]: (r["a"], r["b"]) for r in order_stats.discrete_quantiles(frame, ["k"], "v", {"a": 0.25, "b": 0.75}, 16).collect()}
    for key, g in pdf.groupby("k"):
        vals = np.sort(g["v"].to_numpy())
        assert med[key] == pytest.approx(np.median(vals))
        m = len(vals)
        assert q[key] == (vals[int(np.ceil(0.25 * m)) - 1], vals[int(np.ceil(0.75 * m)) - 1])


def test_lowest_mode_breaks_ties_low(spark):
    frame = spark.createDataFrame([("a", 3.0), ("a", 1.0), ("a", 3.0), ("a", 1.0), ("b", 9.0)], "k string, v double")
    got = {r["k"]: r["m"] for r in order_stats.lowest_mode(frame, ["k"], "v", "m").collect()}
    assert got == {"a": 1.0, "b": 9.0}


def test_distributed_lag_matches_window_lag(spark):
    rng = np.random.default_rng(1)
    rows = [("hot" if i % 3 else f"k{i % 11}", int(t), f"id{i:05d}") for i, t in enumerate(rng.integers(0, 50, 3000))]
    frame = spark.createDataFrame(rows, "k string, t long, id string").repartition(7)
    got = order_stats.previous_in_order(frame, ["k"], ["t", "id"], "t", "p").select("id", "p")
    expected = frame.select("id", F.lag("t").over(Window.partitionBy("k").orderBy("t", "id")).alias("p"))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_global_positions_are_dense_and_ordered(spark):
    frame = spark.createDataFrame([(f"s{i:04d}",) for i in range(997)], "s string").repartition(9)
    got = order_stats.global_positions(frame, ["s"]).toPandas().sort_values("s")
    assert got["_pos"].tolist() == list(range(997))


def test_profiles_do_not_depend_on_partitioning(spark, data_dir):
    kept = jobs.kept(spark, data_dir)
    one = wallets.wallet_profiles(kept).toPandas().sort_values(["network_name", "address"]).reset_index(drop=True)
    other = wallets.wallet_profiles(kept.repartition(11, "transaction_hash")).toPandas()
    other = other.sort_values(["network_name", "address"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(one, other, check_exact=False, rtol=1e-12)


def test_degree_totals_agree_per_network(spark, data_dir):
    deg = jobs.wallet_degrees(spark, data_dir).groupBy("network_name").agg(
        F.sum("unique_out_degree").alias("o"), F.sum("unique_in_degree").alias("i")
    )
    assert all(r["o"] == r["i"] for r in deg.collect())


def test_ingest_rerun_and_invalid_arguments(spark, data_dir, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS ingest_test")
    table = "ingest_test.transfers"
    ex = jobs.exports(data_dir)
    with pytest.raises(ValueError):
        ingest.ingest_transfers(spark, ex, table, str(tmp_path / "t"), "2024-11-30", "2024-11-01", "all")
    with pytest.raises(ValueError):
        ingest.ingest_transfers(spark, ex, table, str(tmp_path / "t"), "2024-11-1", "2024-11-30", "doge")
    assert not spark.catalog.tableExists(table)  # nothing created before validation
    first = ingest.ingest_transfers(spark, ex, table, str(tmp_path / "t"), "2024-11-1", "2024-11-9", "ALL").count()
    again = ingest.ingest_transfers(spark, ex, table, str(tmp_path / "t"), "2024-11-1", "2024-11-9", "all").count()
    wider = ingest.ingest_transfers(spark, ex, table, str(tmp_path / "t"), "2024-11-5", "2024-11-30", "all").count()
    assert first == again and wider > first
    assert spark.table(table).select("transaction_id").distinct().count() == wider


def test_wide_transaction_and_hot_wallet(spark):
    """A 300-input x 400-output transaction fans out to 120,000 rows and collapses back to per-address legs."""
    import datetime as dt

    inputs = [dict.fromkeys(schemas.BTC_INPUT_SCHEMA.fieldNames()) | {"address": "HOT" if i % 2 else f"in{i}", "value": 1.0}
              for i in range(300)]
    outputs = [dict.fromkeys(schemas.BTC_OUTPUT_SCHEMA.fieldNames()) | {"address": f"out{o}", "value": 0.5}
               for o in range(400)]
    cell = dict.fromkeys(schemas.BTC_RAW_SCHEMA.fieldNames()) | {
        "hash": "wide", "index": 0, "block_number": 1, "block_timestamp": dt.datetime(2024, 12, 1),
        "input_value": 300.0, "fee": 100.0, "date": "2024-12-01", "inputs": inputs, "outputs": outputs,
    }
    frame = spark.createDataFrame([tuple(cell[c] for c in schemas.BTC_RAW_SCHEMA.fieldNames())], schemas.BTC_RAW_SCHEMA)
    from ledgerlens.operators import transfers

    fanned = transfers.btc_transfers(frame)
    assert fanned.count() == 120000
    prof = {r["address"]: r for r in wallets.wallet_profiles(fanned).collect()}
    assert prof["HOT"]["num_sent_transactions"] == 1 and prof["HOT"]["unique_out_degree"] == 400
    assert prof["out7"]["unique_in_degree"] == 151 and prof["out7"]["num_received_transactions"] == 1


def test_approximate_medians_stay_within_rank_tolerance(spark, data_dir):
    kept = jobs.kept(spark, data_dir)
    exact = wallets.wallet_profiles(kept).toPandas().set_index(["network_name", "address"]).sort_index()
    approx = wallets.wallet_profiles(kept, median="approx").toPandas().set_index(["network_name", "address"]).sort_index()
    others = [c for c in exact.columns if not c.startswith("median_")]
    pd.testing.assert_frame_equal(exact[others], approx[others], check_exact=False, rtol=1e-12)
    legs = wallets.wallet_legs(kept).toPandas()
    for (network, address, direction), g in legs.groupby(["network_name", "address", "direction"]):
        suffix = "sent_value" if direction == "out" else "received_value"
        values = np.sort(g["own"].to_numpy())
        got = approx.loc[(network, address), f"median_{suffix}"]
        n = len(values)
        position = (n - 1) / 2
        ranks = np.nonzero(values == got)[0]
        assert len(ranks) > 0, (address, got)
        assert np.min(np.abs(ranks - position)) <= max(1, 0.001 * n)
