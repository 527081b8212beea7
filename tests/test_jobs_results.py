"""Results of the jobs that run several stages, against direct computations."""

import json

import numpy as np

from ledgerlens import jobs


def test_stage_workflow_reports_the_rows_of_each_table(spark, data_dir):
    found = {(r.stage, r.network_name): r["rows"] for r in jobs.run_stage_workflow(spark, data_dir).collect()}
    kept = jobs.kept(spark, data_dir).select("network_name", "sender_address", "receiver_address").toPandas()
    expected = {}
    for network, rows in kept.groupby("network_name"):
        expected["transfers", network] = expected["features", network] = len(rows)
        expected["profiles", network] = len({*rows.sender_address, *rows.receiver_address})
    assert found == expected


def test_feed_sizes_per_codec(spark, data_dir):
    report = {(r.network, r.codec): r for r in jobs.feed_codec_sizes(spark, data_dir).collect()}
    assert set(report) == {(n, c) for n in ("bitcoin", "ethereum") for c in ("snappy", "gzip", "zstd")}
    for network, rows in (("bitcoin", jobs.btc_feed_rows(spark, data_dir)), ("ethereum", jobs.eth_feed_rows(spark, data_dir))):
        texts = rows.toJSON().collect()
        assert all(json.loads(t) for t in texts[:5])
        for codec in ("snappy", "gzip", "zstd"):
            row = report[network, codec]
            assert (row["rows"], row.json_bytes) == (len(texts), sum(len(t.encode()) for t in texts))
            assert 0 < row.parquet_bytes < row.json_bytes
        assert report[network, "zstd"].parquet_bytes < report[network, "snappy"].parquet_bytes
