"""The ingest audit and the live feed's transfers, over given tables and small made-up responses."""

import json
import os
import random

import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs, schemas, workspace
from ledgerlens.functions.columns import hex_bigint, hex_double
from ledgerlens.operators import transfers as T
from ledgerlens.plans import audit
from ledgerlens.sources import raw, tables
from ledgerlens.streaming import feeds, incremental


def test_hex_numbers_of_any_length(spark):
    rng = random.Random(1)
    odd_half = (1 << 53) + 1  # lies halfway between two doubles
    numbers = [0, 1, 15, 2**53 + 1, 2**63 - 1, 2**63, 2**64, odd_half << 60, (odd_half << 80) + 1, (odd_half << 190) + 1, 2**256 - 1]
    numbers += [rng.getrandbits(rng.randint(1, 256)) for _ in range(500)]
    read = lambda texts: spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", hex_bigint(F.col("t")), hex_double(F.col("t"))).orderBy("i").collect()
    for number, row in zip(numbers, read([hex(n) for n in numbers])):
        assert tuple(row)[1:] == (number if number < 2**63 else None, float(number))
    assert {tuple(r)[1:] for r in read([None, "", "0x", "12", "0xg", "0x1\n", "1e5"])} == {(None, None)}
    assert tuple(read(["0x00Ff"])[0])[1:] == (255, 255.0)


def response(*transactions, timestamp="0x65f00000"):
    """A made-up latest-block response."""
    blank = {"from": "0xa", "to": "0xb", "gas": "0x5208", "gasPrice": "0x3b9aca00", "value": "0xde0b6b3a7640000", "blockNumber": "0x10", "transactionIndex": "0x0"}
    return json.dumps({"jsonrpc": "2.0", "id": 1, "result": {"timestamp": timestamp, "transactions": [blank | t for t in transactions]}})


BODIES = [
    response({"hash": "0x1", "to": None}, {"hash": "0x2"}, {"hash": "0x2", "value": "0x1"}),
    response({"hash": "0x1", "value": "0x1bc16d674ec80000"}, {"hash": "0x2", "value": "0x5"}, {"hash": "0x3", "value": "0x0"}),
    '{"error": {"code": -1}}',
    response({"hash": "0x4", "gasPrice": "fast"}, {"hash": "0x1", "value": "0x7"}, {"hash": "0x5", "value": "0x" + "f" * 40}),
    response({"hash": "0x6"}, timestamp="0x" + "f" * 15),
    response({"hash": "0x1"})[:-9],
]


@pytest.mark.parametrize("files_per_batch", [1, 2, 100])
def test_first_complete_transfer_stays_for_any_batch_size(spark, tmp_path, files_per_batch):
    for i, body in enumerate(BODIES):
        frame = spark.createDataFrame([(i, None, body)], jobs.POLL_SCHEMA)
        frame.coalesce(1).write.mode("append").parquet(str(tmp_path / "polls"))
    database, root = jobs.fresh_database(spark, "live")
    table = f"{database}.{tables.TRANSFERS_TABLE}"
    tables.create_table(spark, table, schemas.TRANSFER_SCHEMA, root)
    for _ in range(2):  # the second run restarts from the checkpoint
        incremental.stream_transfers(spark, str(tmp_path / "polls"), jobs.POLL_SCHEMA, feeds.feed_transfers, table, str(tmp_path / "progress"), files_per_batch)
    found = {r.transaction_hash: r for r in spark.table(table).collect()}
    assert {k: r.received_value for k, r in found.items()} == {"0x1": 2.0, "0x2": 1.0, "0x5": float(2**160 - 1) / 1e18}
    assert found["0x2"].fee == 21000 * (10**9 / 1e18) and found["0x2"].block_number == 16
    exported = spark.createDataFrame([(21000, "0x2", 1e18, 16, 0, "0xa", "0xb", 10**9)], "gas long, hash string, value double, block_number long, transaction_index long, from_address string, to_address string, gas_price long")
    same = T.eth_transfers(exported.withColumn("block_timestamp", F.current_timestamp())).first()
    assert same.transaction_id == found["0x2"].transaction_id and same.sent_value == found["0x2"].sent_value


def test_stream_job_equals_one_batch(spark, oracle_dir):
    streamed = jobs.stream_feed_transfers(spark, oracle_dir)
    at_once = feeds.feed_transfers(spark.read.parquet(os.path.join(oracle_dir, "eth_block_polls.parquet")))
    assert sorted(streamed.select(*at_once.columns).collect()) == sorted(at_once.collect())
    assert streamed.count() > 0


def fates_by_making_all_transfers(rows, transfers):
    """(date -> counts) from the transfers that each raw row, numbered by `row`, really gives."""
    complete = transfers.dropna(subset=[c for c in transfers.columns if c != "row"])
    given, whole = transfers.groupBy("row").agg(F.count("*").alias("given")), complete.groupBy("row").agg(F.count("*").alias("whole"))
    joined = rows.select("row", "date").join(given, "row", "left").join(whole, "row", "left").fillna(0, ["given", "whole"])
    ids = complete.join(rows.select("row", "date"), "row").groupBy("date").agg(F.count_distinct("transaction_id").alias("ids"))
    days = joined.groupBy("date").agg(
        F.count("*").alias("rows"), F.count_if(F.col("given") == 0).alias("none"), F.count_if((F.col("given") > 0) & (F.col("whole") == 0)).alias("broken"),
        F.count_if(F.col("whole") > 0).alias("kept"), F.sum("whole").alias("whole")).join(ids, "date", "left").fillna(0)
    return {r.date: (r.rows, r.none, r.broken, r.kept, r.whole, r.whole - r.ids) for r in days.collect()}


def test_audit_equals_a_count_of_all_transfers(spark, oracle_dir):
    exports, quarantine = jobs.exports(oracle_dir), workspace.fresh_folder(spark, "test-quarantine")
    found = {"ethereum": {}, "bitcoin": {}}
    for r in audit.audit_ingest(spark, exports, quarantine).collect():
        found[r.network_name][r.date] = tuple(r)[2:]
        assert r.raw_rows == r.no_value_rows + r.incomplete_rows + r.kept_rows
    eth = workspace.stored(raw.read_eth(spark, exports.eth).withColumn("row", F.monotonically_increasing_id()), "numbered")
    assert found["ethereum"] == fates_by_making_all_transfers(eth, T.eth_transfers(eth, keep=["row"]))
    btc = workspace.stored(raw.read_btc(spark, exports.btc).withColumn("row", F.monotonically_increasing_id()), "numbered")
    rows_of = lambda r: T.btc_transfers(btc.where(F.col("row") == r.row)).withColumn("row", F.lit(r.row))
    some = btc.where("size(inputs) * size(outputs) < 9").orderBy("fee", "row").limit(12).collect()
    kept = {r.row: r.fate for r in audit.judge_btc(btc).select("row", "fate").collect()}
    for r in some:
        made = rows_of(r)
        expected = audit.NO_VALUE if made.isEmpty() else audit.INCOMPLETE if made.dropna().isEmpty() else audit.KEPT
        assert kept[r.row] == expected
    assert sum(v[4] for v in found["bitcoin"].values()) == T.btc_transfers(btc).dropna().count()
    assert sum(v[4] - v[5] for v in found["bitcoin"].values()) == T.btc_transfers(btc).dropna().select("transaction_id").distinct().count()


def test_quarantined_rows_are_unchanged_and_replaced(spark, oracle_dir):
    exports, quarantine = jobs.exports(oracle_dir), workspace.fresh_folder(spark, "test-quarantine")
    for _ in range(2):
        report = audit.audit_ingest(spark, exports, quarantine)
    rows = raw.read_eth(spark, exports.eth)
    aside = spark.read.parquet(f"{quarantine}/ethereum")
    assert aside.schema.fieldNames() == rows.schema.fieldNames()
    assert aside.exceptAll(rows).isEmpty()
    assert aside.count() == report.where("network_name = 'ethereum'").agg(F.sum("incomplete_rows")).first()[0] > 0


def test_audit_judges_made_up_bitcoin_rows(spark):
    side = lambda *pairs: [(a, v) for a, v in pairs]
    good = side(("a", 1.0), ("b", 2.0))
    rows = [
        ("kept", 3.0, 0.1, good, side(("c", 1.0), (None, 0.0))), ("kept", 3.0, 0.1, good, side(("c", None), ("d", 0.5))),
        ("no address", 3.0, 0.1, side((None, 3.0)), good), ("coinbase", 0.0, 0.0, None, good), ("no fee", 3.0, None, good, good), ("no outputs", 3.0, 0.1, good, []),
    ]
    half = "array<struct<address string, value double>>"
    frame = spark.createDataFrame([(h, "2024-01-01", 1, v, f, i, o, 5) for h, v, f, i, o in rows], f"hash string, date string, index long, input_value double, fee double, inputs {half}, outputs {half}, block_number long")
    judged = audit.judge_btc(frame.withColumn("block_timestamp", F.current_timestamp()).withColumn("network_name", F.lit("bitcoin")))
    assert [r.fate for r in judged.select("fate").collect()] == ["kept", "kept", "incomplete", "no_value", "no_value", "no_value"]
    assert tuple(audit.report_fates(judged).first())[2:] == (6, 3, 1, 2, 4, 0)
