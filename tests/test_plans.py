"""Physical-plan properties that keep the jobs fast at scale."""

import pytest

from ledgerlens import jobs
from ledgerlens.operators import transfers, wallets
from ledgerlens.sources import raw


def executed(df) -> str:
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def test_bitcoin_fan_out_reads_only_address_and_value(spark, data_dir):
    plan = executed(transfers.btc_transfers(raw.read_btc(spark, f"{data_dir}/btc_transactions.parquet")))
    assert "script_asm" not in plan and "txinwitness" not in plan and "script_hex" not in plan
    assert "inputs:array<struct<address:string,value:double>>" in plan


def test_profiles_and_features_stay_in_the_jvm(spark, data_dir):
    for df in (wallets.wallet_profiles(jobs.kept(spark, data_dir)), jobs.build_feature_matrix(spark, data_dir)):
        plan = executed(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_value_filter_reaches_the_ethereum_scan(spark, data_dir):
    plan = executed(jobs.eth_transfers(spark, data_dir))
    assert "PushedFilters: [IsNotNull(value), GreaterThan(value,0.0)]" in plan


@pytest.mark.parametrize("job", [jobs.wallet_fee_stats, jobs.wallet_velocity, jobs.wallet_activity_span, jobs.wallet_gap_stats])
def test_plain_wallet_statistics_compute_no_median(spark, data_dir, job):
    """Medians need their own jobs, which would start as soon as they are planned."""
    spark.sparkContext.setJobGroup(job.__name__, "")
    try:
        assert "Aggregate" in executed(job(spark, data_dir))
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup(job.__name__)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_profiles_read_each_export_once(spark, data_dir):
    plan = executed(jobs.wallet_profiles(spark, data_dir))
    assert "btc_transactions.parquet" not in plan and "eth_transactions.parquet" not in plan


def test_newest_transfers_read_only_their_network(spark, data_dir):
    plan = executed(jobs.latest_per_network(spark, data_dir))
    assert plan.count("btc_transactions.parquet") == 1


def test_date_range_reaches_plain_files(spark, data_dir):
    frame = jobs.scan_date_range(spark, data_dir, "2024-11-9", "2024-11-10")
    assert "GreaterThanOrEqual(date,2024-11-09), LessThanOrEqual(date,2024-11-9)" in executed(frame)
    assert {r.date for r in frame.select("date").distinct().collect()} == {"2024-11-09", "2024-11-10"}
