"""Wallet ownership, money trails and history features against plain searches over small made-up transactions."""

import math
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs, schemas
from ledgerlens.operators import history, networks
from ledgerlens.sources import raw

BTC = "inputs array<struct<address string>>, outputs array<struct<address string>>"


def owners_by_union(transactions):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for spent, paid in transactions:
        known = [a for a in spent or [] if a is not None]
        for a in known:
            low, high = sorted((find(known[0]), find(a)))
            parent[high] = low
        for a in paid or []:
            if a is not None:
                find(a)
    owner = {a: find(a) for a in list(parent)}
    sizes = Counter(owner.values())
    return {a: (o, sizes[o]) for a, o in owner.items()}


def common_owners(spark, transactions):
    row = lambda side: None if side is None else [(a,) for a in side]
    btc = spark.createDataFrame([(row(spent), row(paid)) for spent, paid in transactions], BTC)
    return {r.address: (r.owner_id, r.owner_size) for r in networks.common_owners(btc).collect()}


def test_owners_equal_union_find(spark):
    rng = random.Random(5)
    chain = [([f"c{i:04d}", f"c{i + 1:04d}"], [f"c{rng.randrange(1000):04d}"]) for i in range(1000)]
    rng.shuffle(chain)
    others = [([rng.choice("abcdefghijAÄ") + str(rng.randrange(40)) for _ in range(rng.randint(1, 3))], [f"out{rng.randrange(30)}", None]) for _ in range(80)]
    odd = [(None, ["coinbase"]), ([], None), ([None, "solo"], []), ([None], [None]), (["same", "same"], ["same"])]
    transactions = chain + others + others[:10] + odd
    found = common_owners(spark, transactions)
    assert found == owners_by_union(transactions)
    assert found["c0500"] == ("c0000", 1001)


def test_owners_of_the_smallest_example(spark):
    assert common_owners(spark, [(["b", "c"], ["e"]), (["a", "b"], []), (["d"], [])]) == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 1), "e": ("e", 1)}


def hops_by_search(flows, starts):
    following = defaultdict(set)
    for a, b in flows:
        following[a].add(b)
    found, front, step = {}, set(starts), 0
    while front:
        found |= dict.fromkeys(front, step)
        front, step = {y for x in front for y in following[x] if y is not None} - set(found), step + 1
    return found


def test_hops_equal_a_plain_search(spark):
    rng = random.Random(6)
    flows = [(f"w{rng.randrange(80)}", f"w{rng.randrange(80)}") for _ in range(90)] + [("w1", "w1"), ("w1", None), ("w2", "w3"), ("w3", "w2")]
    flows += [(f"chain{i}", f"chain{i + 1}") for i in range(25)]
    starts = ["w1", "w7", "w7", "chain0", "unseen"]
    result = networks.fewest_hops(spark.createDataFrame(flows, "sender string, receiver string"), spark.createDataFrame([(s,) for s in [*starts, None]], "address string"))
    found = {r.address: r.hops for r in result.collect()}
    assert found == hops_by_search(flows, starts)
    assert found["chain25"] == 25 and result.count() == len(found)


def test_scam_trail_reads_flags_and_values(spark):
    rows = [("s", "a", 1, 0, 0.0), ("s", "a", 0, None, 2.0), ("a", "b", None, None, 1.0), ("s", "b", 0, 0, 1.0), ("b", "c", 0, 0, 1.0), ("d", "a", 0, 0, 5.0), ("x", "t", 0, 1, None), ("c", None, 0, 1, 1.0)]
    labelled = spark.createDataFrame(rows, "from_address string, to_address string, from_scam long, to_scam long, value double")
    assert {r.address: r.hops for r in networks.scam_trail(labelled).collect()} == {"s": 0, "t": 0, "a": 1, "b": 1, "c": 2}


def history_by_search(rows):
    """For each transfer the figures its wallets had before its second, from a scan of all transactions."""
    own = defaultdict(lambda: defaultdict(list))
    for r in rows:
        own["sent", r.network_name, r.sender_address][r.transaction_hash].append((r.second, r.sent_value))
        own["received", r.network_name, r.receiver_address][r.transaction_hash].append((r.second, r.received_value))
        own["between", r.network_name, r.sender_address, r.receiver_address][r.transaction_hash].append((r.second, 0.0))
    past = {k: [(min(s for s, _ in x), math.fsum(v for _, v in x) / len(x)) for x in by_hash.values()] for k, by_hash in own.items()}

    def figures(key, second):
        earlier = [(s, v) for s, v in past[key] if s < second]
        return (len(earlier), math.fsum(v for _, v in earlier) / len(earlier), second - max(s for s, _ in earlier)) if earlier else (0, None, None)

    return {r.transaction_id: (
        *figures(("sent", r.network_name, r.sender_address), r.second), *figures(("received", r.network_name, r.receiver_address), r.second),
        figures(("between", r.network_name, r.sender_address, r.receiver_address), r.second)[0]) for r in rows}


@pytest.fixture(scope="module")
def transfers(spark):
    """Made-up transfers in which one wallet sends most, many share a second, and Bitcoin transactions have several rows."""
    rng, rows = random.Random(7), []
    for i in range(600):
        sender, second = rng.choice(["hot"] * 6 + ["a", "b", "c"]), 1_700_000_000 + rng.randrange(150)
        for k in range(rng.randint(1, 3) if i % 2 else 1):
            rows.append((f"{i}-{k}", ("bitcoin" if i % 2 else "ethereum"), f"h{i}", sender if k < 2 else "co", rng.choice("abcd"), rng.random() * 9, rng.random(), second))
    frame = spark.createDataFrame(rows, "transaction_id string, network_name string, transaction_hash string, sender_address string, receiver_address string, sent_value double, received_value double, second long")
    return frame.withColumn("block_timestamp", F.timestamp_millis(F.col("second") * 1000 + 999)).repartition(6)


def test_history_equals_a_plain_search(transfers):
    found = {r.transaction_id: tuple(r)[2:] for r in history.history_features(transfers.drop("second")).collect()}
    expected = history_by_search(transfers.collect())
    assert found.keys() == expected.keys()
    for key, figures in expected.items():
        assert found[key] == pytest.approx(figures, nan_ok=False), key


def test_later_transfers_change_no_history(transfers):
    early = transfers.where("second < 1700000070")
    before = {r.transaction_id: tuple(r) for r in history.history_features(early).collect()}
    after = {r.transaction_id: tuple(r) for r in history.history_features(transfers).collect()}
    assert len(before) > 50
    for key, row in before.items():
        assert after[key] == pytest.approx(row)


def test_wallet_jobs_read_whole_tables(spark, oracle_dir):
    owners = jobs.cluster_btc_wallets(spark, oracle_dir).collect()
    rows = raw.read_btc(spark, os.path.join(oracle_dir, "btc_transactions.parquet")).select("inputs.address", "outputs.address").collect()
    assert {r.address: (r.owner_id, r.owner_size) for r in owners} == owners_by_union([tuple(r) for r in rows])
    parsed = jobs.scan_labelled_csv(spark, oracle_dir).collect()
    scams = {a for r in parsed for a, flag in ((r.from_address, r.from_scam), (r.to_address, r.to_scam)) if flag == 1 and a is not None}
    flows = [(r.from_address, r.to_address) for r in parsed if (r.value or 0) > 0]
    assert {r.address: r.hops for r in jobs.trace_scam_funds(spark, oracle_dir).collect()} == hops_by_search(flows, scams)
    features = jobs.transfer_history_features(spark, oracle_dir)
    kept = jobs.kept(spark, oracle_dir, schemas.NETWORKS).withColumn("second", F.unix_seconds("block_timestamp")).collect()
    expected = history_by_search(kept)
    assert {r.transaction_id: r.sender_prior_count for r in features.collect()} == {k: v[0] for k, v in expected.items()}
