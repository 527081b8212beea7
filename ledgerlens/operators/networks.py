"""Wallets as a graph: who owns addresses together, and where money from known wallets has gone.

Both searches run as joins over stored tables, one short step after another, so no task or driver holds the graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import workspace


def _towards_least(pairs: DataFrame) -> DataFrame:
    """For rows (u, v), the rows (v, least neighbour of u); the least neighbours are stored first, so a hot u can be split."""
    least = workspace.stored(pairs.groupBy("u").agg(F.min("v").alias("least")), "least-neighbours")
    return pairs.join(least, "u").select("u", "v", F.least("u", "least").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b): the least node reachable from it.

    Large-star and small-star steps alternate: each links the neighbours of a node to the least of them.  Long chains shrink
    by half or more each time.  Direction, repeats and links of a node with itself do not matter; rows with a null end are
    ignored.
    """
    ends = links.filter("a is not null and b is not null and a <> b")
    edges = workspace.stored(ends.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before = None
    while True:
        mark = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if mark == before:
            break
        before = mark
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _towards_least(both).filter("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        lower = workspace.stored(large.distinct(), "large-star")
        small = _towards_least(lower)
        small = small.filter("v <> least").select(F.col("v").alias("u"), F.col("least").alias("v")).unionByName(small.select("u", F.col("least").alias("v")))
        edges = workspace.stored(small.distinct(), "small-star")
    nodes = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.unionByName(nodes.select(F.col("component").alias("node"), "component")).distinct()


def common_owners(btc: DataFrame) -> DataFrame:
    """(address, owner_id, owner_size) for every address in an input or output of raw Bitcoin transactions.

    Whoever spends several inputs in one transaction holds the keys to all of them, so their addresses have one owner, as
    have addresses linked by a chain of such transactions.  owner_id is the owner's least address in code point order.
    Outputs link nothing; NULL addresses are left out.
    """
    spent = F.filter("inputs.address", lambda a: a.isNotNull())
    links = btc.select(spent.alias("spent")).where(F.size("spent") > 1).select(F.array_min("spent").alias("a"), F.explode("spent").alias("b"))
    owners = workspace.stored(connected_components(links), "owners")
    seen = F.array_union(F.coalesce("inputs.address", F.array()), F.coalesce("outputs.address", F.array()))
    addresses = btc.select(F.explode(seen).alias("address")).where("address is not null").distinct()
    owned = addresses.join(owners.withColumnRenamed("node", "address"), "address", "left")
    owned = workspace.stored(owned.select("address", F.coalesce("component", "address").alias("owner_id")), "owned-addresses")
    sizes = owned.groupBy("owner_id").agg(F.count("*").alias("owner_size"))
    return owned.join(sizes, "owner_id").select("address", "owner_id", "owner_size")


def fewest_hops(flows: DataFrame, starts: DataFrame) -> DataFrame:
    """(address, hops) for every address reachable from the starts along flows (sender, receiver): the fewest steps to it.

    Starts have 0.  Each step joins the flows with the addresses found in the step before only, and keeps what is new.
    NULL addresses are left out; cycles, repeats and flows to oneself change nothing.
    """
    spark = flows.sparkSession
    edges = workspace.stored(flows.select("sender", "receiver").where("sender is not null and receiver <> sender").distinct(), "flows")
    root, hops = workspace.fresh_folder(spark, "reached"), 0
    newest = starts.select("address").where("address is not null").distinct()
    while True:
        newest.write.parquet(f"{root}/hops={hops}")
        reached = spark.read.schema("address string, hops bigint").parquet(root)
        latest = reached.where(F.col("hops") == hops).select(F.col("address").alias("sender"))
        if latest.isEmpty():
            return reached
        following = edges.join(latest, "sender").select(F.col("receiver").alias("address")).distinct()
        newest, hops = following.join(reached, "address", "left_anti"), hops + 1


def scam_trail(labelled: DataFrame) -> DataFrame:
    """(address, hops): how many transfers each wallet lies from the nearest known scam wallet, from parsed labelled rows.

    A wallet is a scam wallet if any row flags its side.  Money flows from sender to receiver in each row with a positive
    value, whenever it happened.  Wallets that no such money reaches are absent.
    """
    sides = F.explode(F.array(F.when(F.col("from_scam") == 1, F.col("from_address")), F.when(F.col("to_scam") == 1, F.col("to_address")))).alias("address")
    flows = labelled.where(F.col("value") > 0).select(F.col("from_address").alias("sender"), F.col("to_address").alias("receiver"))
    return fewest_hops(flows, labelled.select(sides))
