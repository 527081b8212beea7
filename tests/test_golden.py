"""Small hand-built inputs with known answers.  Addresses, hashes and labels here are made up for the tests."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.operators import encoding, scaling, transfers, wallets
from ledgerlens.sources import raw

T0 = dt.datetime(2024, 12, 6, tzinfo=dt.timezone.utc)
GAS_PRICE = 125_000_000_000_000_000  # 0.125 ether, so every amount is exact in binary


def eth_raw(spark, rows):
    full = []
    for h, t, frm, to, value, gas in rows:
        cell = dict.fromkeys(schemas.ETH_RAW_SCHEMA.fieldNames())
        cell.update(hash=h, block_timestamp=T0 + dt.timedelta(seconds=t), from_address=frm, to_address=to,
                    value=value, gas=gas, gas_price=GAS_PRICE, block_number=1, transaction_index=0,
                    date="2024-12-06")
        full.append(tuple(cell[c] for c in schemas.ETH_RAW_SCHEMA.fieldNames()))
    return spark.createDataFrame(full, schemas.ETH_RAW_SCHEMA)


ETH_CASE = [
    ("e1", 0, "A", "B", 1e18, 2),
    ("e2", 10, "A", "B", 1e18, 2),
    ("e3", 40, "A", "C", 4e18, 4),
    ("e4", 100, "B", "A", 2e18, 8),
    ("e5", 110, "A", "B", 0.0, 2),
    ("e6", 120, "A", None, 1e18, 2),
]


def test_case_ethereum_transfers_and_profiles(spark):
    t = transfers.drop_incomplete(transfers.eth_transfers(eth_raw(spark, ETH_CASE)))
    rows = {r["transaction_hash"]: r for r in t.collect()}
    assert sorted(rows) == ["e1", "e2", "e3", "e4"]
    assert (rows["e1"]["fee"], rows["e1"]["sent_value"], rows["e1"]["received_value"]) == (0.25, 1.25, 1.0)
    assert (rows["e3"]["fee"], rows["e3"]["sent_value"]) == (0.5, 4.5)
    p = {r["address"]: r for r in wallets.wallet_profiles(t).collect()}
    a = p["A"]
    assert a["num_sent_transactions"] == 3 and a["sum_sent_value"] == 7.0
    assert a["median_sent_value"] == 1.25 and a["mode_sent_value"] == 1.25
    assert a["stddev_sent_value"] == pytest.approx(1.876388, abs=1e-6)
    assert a["avg_time_between_sent_transactions"] == 20.0
    assert a["avg_outgoing_speed_count"] == pytest.approx(0.075)
    assert a["avg_outgoing_speed_value"] == pytest.approx(0.175)
    assert a["avg_outgoing_acceleration_count"] == pytest.approx(0.001875)
    assert a["avg_outgoing_acceleration_value"] == pytest.approx(0.004375)
    assert a["total_fee_paid"] == 1.0 and a["max_fee_paid"] == 0.5
    assert a["num_received_transactions"] == 1 and a["stddev_received_value"] == 0.0
    assert a["avg_time_between_received_transactions"] == 0.0 and a["avg_incoming_speed_count"] == 0.0
    assert a["activity_duration"] == 100 and a["unique_out_degree"] == 2 and a["unique_in_degree"] == 1
    c = p["C"]
    assert c["num_sent_transactions"] == 0 and c["total_fee_paid"] == 0.0 and c["avg_sent_value"] == 0.0


def test_case_receiver_gets_receivers_fees(spark):
    from ledgerlens.operators import features

    t = transfers.drop_incomplete(transfers.eth_transfers(eth_raw(spark, ETH_CASE)))
    enriched = features.enrich_receiver(t, wallets.wallet_profiles(t))
    e1 = enriched.where(F.col("transaction_hash") == "e1").first()
    assert e1["max_fee_paid"] == 1.0  # B's own largest fee, not the sender A's


def btc_raw(spark, rows):
    out = []
    for h, t, ins, outs, input_value, fee in rows:
        cell = dict.fromkeys(schemas.BTC_RAW_SCHEMA.fieldNames())
        cell.update(
            hash=h, index=0, block_number=1, block_timestamp=T0 + dt.timedelta(seconds=t), input_value=input_value,
            fee=fee, date="2024-12-06",
            inputs=None if ins is None else [dict.fromkeys(schemas.BTC_INPUT_SCHEMA.fieldNames()) | {"address": a, "value": v} for a, v in ins],
            outputs=[dict.fromkeys(schemas.BTC_OUTPUT_SCHEMA.fieldNames()) | {"address": a, "value": v} for a, v in outs],
        )
        out.append(tuple(cell[c] for c in schemas.BTC_RAW_SCHEMA.fieldNames()))
    return spark.createDataFrame(out, schemas.BTC_RAW_SCHEMA)


BTC_CASE = [
    ("b1", 0, [("X", 1.0), ("X", 3.0), ("Y", 2.0)], [("P", 4.0), ("Q", 1.5)], 6.0, 0.5),
    ("b2", 600, [("X", 8.0)], [("P", 7.75), (None, 0.0)], 8.0, 0.25),
    ("b3", 600, None, [("M", 3.125)], 0.0, 0.0),
]


def test_case_bitcoin_fan_out_and_collapse(spark):
    fanned = transfers.btc_transfers(btc_raw(spark, BTC_CASE))
    b1 = fanned.where(F.col("transaction_hash") == "b1").collect()
    assert len(b1) == 6 and len({r["transaction_id"] for r in b1}) == 6
    assert {r["total_transferred_value"] for r in b1} == {5.5}
    assert fanned.where(F.col("transaction_hash") == "b2").count() == 2
    assert fanned.where(F.col("transaction_hash") == "b3").count() == 0
    kept = transfers.drop_incomplete(fanned)
    p = {r["address"]: r for r in wallets.wallet_profiles(kept).collect()}
    x = p["X"]
    assert x["num_sent_transactions"] == 2 and x["sum_sent_value"] == 10.0
    assert x["median_sent_value"] == 5.0 and x["mode_sent_value"] == 2.0
    assert x["avg_time_between_sent_transactions"] == 600.0
    assert x["total_fee_paid"] == 0.75 and x["unique_out_degree"] == 2
    assert p["Y"]["total_fee_paid"] == 0.5
    assert p["P"]["sum_received_value"] == 11.75 and p["P"]["unique_in_degree"] == 2
    assert "M" not in p


@pytest.mark.parametrize(
    "values,expected",
    [([1, 2, 3, 4, 100], [0.5, 1, 1.5, 2, 50]), ([1, 2, 3, 4], [0.5, 1, 1.5, 2]), ([0, 0, 0, 0, 9], [0, 0, 0, 0, 0])],
)
@pytest.mark.parametrize("exact", [True, False])
def test_case_robust_scaling(spark, values, expected, exact):
    frame = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "i int, x double")
    out = scaling.robust_scale(frame, ["x"], by=None, exact=exact).orderBy("i").collect()
    assert [r["x"] for r in out] == pytest.approx(expected)


def lof_frame(spark, points):
    return spark.createDataFrame([(f"t{i:02d}", float(p)) for i, p in enumerate(points)], "transaction_id string, x double")


def brute_force_lof(points, k):
    n = len(points)
    d = np.sqrt(((points[:, None, :] - points[None, :, :]) ** 2).sum(-1))
    np.fill_diagonal(d, np.inf)
    order = np.argsort(d, axis=1, kind="stable")[:, :k]
    kdist = d[np.arange(n), order[:, -1]]
    reach = np.maximum(kdist[order], d[np.arange(n)[:, None], order])
    lrd = 1 / (reach.mean(1) + 1e-10)
    return kdist, lrd, lrd[order].mean(1) / lrd


def test_case_encoders(spark):
    frame = spark.createDataFrame([(s,) for s in "c b c a b c d".split()], "s string")
    freq = {r["s"]: r["i"] for r in encoding.frequency_index(frame, "s", "i").collect()}
    assert freq == {"c": 0.0, "b": 1.0, "a": 2.0, "d": 3.0}
    codes = {r["s"]: r["c"] for r in encoding.ordinal_codes(frame, "s", "c").collect()}
    assert codes == {"a": 0, "b": 1, "c": 2, "d": 3}


def test_case_date_range_reads_only_folders_in_range(spark, tmp_path):
    days = ["2024-10-31", "2024-11-01", "2024-11-09", "2024-11-10", "2024-11-30", "2024-12-01"]
    base = eth_raw(spark, [(f"e{i}", i, "A", "B", 1e18, 2) for i in range(len(days))])
    dated = base.drop("date").withColumn("date", F.element_at(F.array(*[F.lit(d) for d in days]), (F.col("block_timestamp").cast("long") % 6 + 1).cast("int")))
    path = str(tmp_path / "eth")
    dated.write.partitionBy("date").parquet(path)
    got = raw.scan_date_range(spark, path, "2024-11-1", "2024-11-30")
    assert sorted(r["date"] for r in got.collect()) == days[1:5]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan
    with pytest.raises(ValueError):
        raw.scan_date_range(spark, path, "2024-11-30", "2024-11-1")
    with pytest.raises(ValueError):
        raw.scan_date_range(spark, path, "2024-13-45x", "2024-11-30")
    empty = raw.scan_date_range(spark, path, "2023-01-01", "2023-01-02")
    assert empty.count() == 0 and empty.schema == schemas.ETH_RAW_SCHEMA
