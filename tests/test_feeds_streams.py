"""Feed parsing and streaming sinks.  The feed bodies below are made up for the tests."""

import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlens import schemas, workspace
from ledgerlens.operators import transfers
from ledgerlens.sources import raw, tables
from ledgerlens.streaming import feeds, incremental


def block(number, txs, ts="0x672445df"):
    return json.dumps({"jsonrpc": "2.0", "id": 1, "result": {"hash": f"0xb{number}", "number": hex(number),
                                                            "timestamp": ts, "transactions": txs}})


def tx(i, **extra):
    base = {"blockHash": "0xb", "from": f"0xf{i}", "gas": "0x5208", "hash": f"0xh{i}", "nonce": hex(i),
            "to": f"0xt{i}", "value": "0x1bc16d674ec800000000", "type": "0x0", "input": "0x"}
    base.update(extra)
    return base


def test_case_eth_feed_rows(spark):
    bodies = [
        block(1, [tx(1), tx(2, accessList=[{"address": "0xa", "storageKeys": ["0x1", "0x2"]}], maxFeePerGas="0x9")]),
        block(2, []),
        json.dumps({"jsonrpc": "2.0", "id": 1, "error": {"code": -32000, "message": "busy"}}),
        json.dumps({"jsonrpc": "2.0", "id": 1, "result": None}),
        block(3, [tx(3)])[:40],
    ]
    polls = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "poll_id long, body string")
    rows = feeds.eth_feed_rows(polls).collect()
    assert len(rows) == 2 and {r["timestamp"] for r in rows} == {"0x672445df"}
    assert {r["value"] for r in rows} == {"0x1bc16d674ec800000000"}  # beyond 64 bits, kept as text
    second = [r for r in rows if r["hash"] == "0xh2"][0]
    assert second["accessList"][0]["storageKeys"] == ["0x1", "0x2"] and second["yParity"] is None
    assert feeds.eth_feed_rows(polls).columns == schemas.ETH_FEED_ROW_SCHEMA.fieldNames()


def test_btc_feed_rows_are_lenient(spark):
    good = {"txs": [{"hash": "a1", "fee": 10, "inputs": [], "out": [{"value": 5, "addr": None}]}, {"hash": "a2"}]}
    bodies = [json.dumps(good), json.dumps({"txs": []}), json.dumps({"error": "x"}), json.dumps(good)[:25]]
    polls = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "poll_id long, body string")
    rows = feeds.btc_feed_rows(polls).collect()
    assert sorted(r["hash"] for r in rows) == ["a1", "a2"]


def land_polls(folder, first_poll, blocks, per_block):
    rows = []
    for b in range(blocks):
        txs = [tx(first_poll * 1000 + b * per_block + i) for i in range(per_block)]
        rows.append({"poll_id": first_poll + b, "fetched_at": None, "body": block(first_poll + b, txs)})
    table = pa.table({"poll_id": pa.array([r["poll_id"] for r in rows], pa.int64()),
                      "fetched_at": pa.array([None] * len(rows), pa.timestamp("us", tz="UTC")),
                      "body": pa.array([r["body"] for r in rows], pa.string())})
    pq.write_table(table, os.path.join(folder, f"polls-{first_poll}.parquet"))


def test_case_feed_stream_survives_restart_and_caps_files(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "rows", "ckpt"))
    os.makedirs(landing)
    land_polls(landing, 0, 40, 150)
    poll_schema = "poll_id bigint, fetched_at timestamp, body string"
    feeds.stream_feed_to_parquet(spark, landing, poll_schema, feeds.eth_feed_rows, out, ckpt, max_files_per_trigger=1)
    land_polls(landing, 100, 40, 150)  # lands while the job is stopped
    feeds.stream_feed_to_parquet(spark, landing, poll_schema, feeds.eth_feed_rows, out, ckpt, max_files_per_trigger=1)
    feeds.stream_feed_to_parquet(spark, landing, poll_schema, feeds.eth_feed_rows, out, ckpt, max_files_per_trigger=1)
    result = spark.read.parquet(out)
    assert result.count() == 12000 and result.select("hash").distinct().count() == 12000
    per_file = result.groupBy(F.input_file_name()).count().collect()
    assert max(r["count"] for r in per_file) <= 5000


def test_stream_ingest_equals_batch_ingest_across_restart(spark, data_dir, tmp_path):
    src = raw.read_eth(spark, [f"{data_dir}/eth_transactions.parquet", f"{data_dir}/eth_transactions_v1.parquet"])
    landing = str(tmp_path / "landing")
    src.repartition(6).write.parquet(landing)
    files = sorted(f for f in os.listdir(landing) if f.endswith(".parquet"))
    hidden = str(tmp_path / "later")
    os.makedirs(hidden)
    for f in files[3:]:
        os.rename(os.path.join(landing, f), os.path.join(hidden, f))
    spark.sql("CREATE DATABASE IF NOT EXISTS stream_test")
    table = "stream_test.transfers"
    tables.create_table(spark, table, schemas.TRANSFER_SCHEMA, str(tmp_path / "table"))
    ckpt = str(tmp_path / "ckpt")
    incremental.stream_transfers(spark, landing, schemas.ETH_MERGED_SCHEMA, transfers.eth_transfers, table, ckpt)
    for f in files[3:]:
        os.rename(os.path.join(hidden, f), os.path.join(landing, f))
    got = incremental.stream_transfers(spark, landing, schemas.ETH_MERGED_SCHEMA, transfers.eth_transfers, table, ckpt)
    expected = transfers.drop_incomplete(transfers.eth_transfers(src)).dropDuplicates(["transaction_id"])
    assert got.count() == expected.count() == got.select("transaction_id").distinct().count()
    assert got.select(*schemas.TRANSFER_COLUMNS).exceptAll(expected).count() == 0


def test_stream_skips_known_ids_exported_with_another_time(spark, data_dir, tmp_path):
    landing, table = str(tmp_path / "landing"), "stream_again.transfers"
    first = workspace.stored(raw.read_eth(spark, [f"{data_dir}/eth_transactions.parquet"]).limit(50), "some-transactions")
    spark.sql("CREATE DATABASE IF NOT EXISTS stream_again")
    tables.create_table(spark, table, schemas.TRANSFER_SCHEMA, str(tmp_path / "table"))
    counts = []
    for days in (0, 4_000):
        later = F.col("block_timestamp") + F.make_dt_interval(F.lit(days))
        first.withColumn("block_timestamp", later.cast(first.schema["block_timestamp"].dataType)).write.mode("append").parquet(landing)
        counts.append(incremental.stream_transfers(spark, landing, schemas.ETH_MERGED_SCHEMA, transfers.eth_transfers, table, str(tmp_path / "ckpt")).count())
    assert counts[0] == counts[1] > 0
