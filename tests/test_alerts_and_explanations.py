"""Explanations of outliers and alerts on live transfers, against plain calculations over small made-up rows."""

import os
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs, schemas
from ledgerlens.sources import tables
from ledgerlens.streaming import alerts, feeds, incremental


def test_alerts_of_made_up_wallets(spark):
    usual = spark.createDataFrame([("varied", 2.0, 1.0), ("equal", 5.0, None)], "sender_address string, usual_value double, spread double")
    live = [("1", "varied", 5.0), ("2", "varied", 5.5), ("3", "varied", 0.0), ("4", "equal", 500.0), ("5", "new", 500.0), ("6", "VARIED", 500.0)]
    transfers = spark.createDataFrame(live, "transaction_id string, sender_address string, sent_value double").withColumn("transaction_hash", F.lit("h")).withColumn("block_timestamp", F.current_timestamp())
    found = {r.transaction_id: (r.usual_value, r.deviation, r.is_unusual) for r in alerts.compare_with_usual(transfers, usual).collect()}
    assert found == {"1": (2.0, 3.0, False), "2": (2.0, 3.5, True), "3": (2.0, -2.0, False), "4": (5.0, None, False), "5": (None, None, False), "6": (None, None, False)}


def test_alert_job_equals_a_plain_comparison(spark, oracle_dir):
    sent = defaultdict(list)
    for r in jobs.kept(spark, oracle_dir, (schemas.NETWORK_ETHEREUM,)).select("sender_address", "sent_value").collect():
        sent[r.sender_address].append(r.sent_value)
    live = feeds.feed_transfers(spark.read.parquet(os.path.join(oracle_dir, "eth_block_polls.parquet"))).collect()
    found = {r.transaction_id: r for r in jobs.stream_transfer_alerts(spark, oracle_dir).collect()}
    assert found.keys() == {r.transaction_id for r in live} and found
    for r in live:
        past, alert = sent.get(r.sender_address), found[r.transaction_id]
        assert alert.sent_value == r.sent_value and alert.block_timestamp == r.block_timestamp
        assert alert.usual_value == (pytest.approx(statistics.fmean(past)) if past else None)
        deviation = (r.sent_value - statistics.fmean(past)) / statistics.stdev(past) if past and len(set(past)) > 1 else None
        assert alert.deviation == (None if deviation is None else pytest.approx(deviation, rel=1e-6, abs=1e-6))
        assert alert.is_unusual == (deviation is not None and deviation > 3)


def test_alerts_survive_a_restart(spark, data_dir):
    """The polls land in two files; the stream is started anew for each, and once more without news."""
    polls = spark.read.parquet(os.path.join(data_dir, "eth_block_polls.parquet"))
    database, root = jobs.fresh_database(spark, "alerts")
    tables.create_table(spark, f"{database}.found", alerts.ALERT_SCHEMA, f"{root}/found", partition_by=None)
    usual = spark.createDataFrame([], "sender_address string, usual_value double, spread double")
    middle = polls.agg(F.median("poll_id")).first()[0]
    for part in ("poll_id <= {0}", "poll_id > {0}", None):
        if part:
            polls.where(part.format(middle)).coalesce(1).write.mode("append").parquet(f"{root}/landed")
        to_alerts = lambda batch: alerts.compare_with_usual(feeds.feed_transfers(batch), usual)
        result = incremental.stream_new_rows(spark, f"{root}/landed", jobs.POLL_SCHEMA, to_alerts, f"{database}.found", f"{root}/checkpoint", 1)
    expected = feeds.feed_transfers(polls).select("transaction_id", "sent_value")
    assert sorted(result.select("transaction_id", "sent_value").collect()) == sorted(expected.collect())
