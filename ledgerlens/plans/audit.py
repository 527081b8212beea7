"""Account for what an ingest does with every raw row, and set aside the rows it cannot use.

A raw row counts once: it has no value (no transfer comes of it), it is incomplete (it gives transfers, but none without a
missing value), or it is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.operators import transfers as T
from ledgerlens.plans.ingest import RawExports
from ledgerlens.sources import raw, tables

NO_VALUE, INCOMPLETE, KEPT = "no_value", "incomplete", "kept"
NO_POSITIONS = "array<int>"


def _present(value: Column, number: bool) -> Column:
    return value.isNotNull() & ~F.isnan(value) if number else value.isNotNull()


def judge_eth(rows: DataFrame) -> DataFrame:
    """The raw Ethereum rows with `fate`, and `ins` and `outs`: position 0 each if the row's one transfer is complete."""
    transfer = F.struct(*T.eth_columns(rows, F.lit(schemas.NETWORK_ETHEREUM)))
    doubles = {f.name for f in schemas.TRANSFER_SCHEMA if f.dataType.typeName() == "double"}
    complete = F.lit(True)
    for name in schemas.TRANSFER_COLUMNS:
        complete &= _present(transfer.getField(name), name in doubles)
    positions = F.when(complete, F.array(F.lit(0))).otherwise(F.array().cast(NO_POSITIONS))
    return _judged(rows.withColumns({"ins": positions, "outs": positions}), F.col("value") > 0)


def judge_btc(rows: DataFrame) -> DataFrame:
    """The raw Bitcoin rows with `fate`, and `ins` and `outs`: the positions of complete inputs and outputs.

    Every pair of them is a complete transfer, if the transaction's own values are present; else there are none.
    """
    complete = F.lit(True)
    for name in ("hash", "index", "block_timestamp", "block_number", "fee", "input_value"):
        complete &= _present(F.col(name), name in ("fee", "input_value"))

    def positions(side: str) -> Column:
        # Only address and value are named, so that the scan reads neither scripts nor witnesses.
        valued = F.transform(f"{side}.value", lambda v, i: F.when(_present(v, True), i))
        sound = F.filter(F.zip_with(f"{side}.address", valued, lambda a, i: F.when(a.isNotNull(), i)), lambda i: i.isNotNull())
        return F.when(complete & F.col(f"{side}.address").isNotNull(), sound).otherwise(F.array().cast(NO_POSITIONS))

    moves = (F.col("input_value") - F.col("fee") > 0) & (F.size("inputs.address") > 0) & (F.size("outputs.address") > 0)
    return _judged(rows.withColumns({"ins": positions("inputs"), "outs": positions("outputs")}), moves)


def _judged(rows: DataFrame, gives_transfers: Column) -> DataFrame:
    usable = (F.size("ins") > 0) & (F.size("outs") > 0)
    return rows.withColumn("fate", F.when(~F.coalesce(gives_transfers, F.lit(False)), NO_VALUE).when(usable, KEPT).otherwise(INCOMPLETE))


def report_fates(judged: DataFrame) -> DataFrame:
    """Per network_name and date: raw rows by fate, complete transfers, and how many of these repeat another's id.

    Rows are first gathered per transaction.  Its transfers are pairs of positions, so they are counted without being made;
    only if its rows differ are the pairs listed to find the distinct ones.
    """
    pairs = F.size("ins").cast("bigint") * F.size("outs")
    kept = F.col("fate") == KEPT
    per_hash = judged.groupBy("network_name", "date", "hash").agg(
        F.count("*").alias("raw_rows"), *[F.count_if(F.col("fate") == fate).alias(f"{fate}_rows") for fate in (NO_VALUE, INCOMPLETE, KEPT)],
        F.sum(F.when(kept, pairs).otherwise(0)).alias("complete_transfers"), F.collect_set(F.when(kept, F.struct("ins", "outs"))).alias("shapes"),
    )
    listed = F.flatten(F.transform("shapes", lambda s: F.flatten(F.transform(s["ins"], lambda i: F.transform(s["outs"], lambda o: F.struct(i.alias("i"), o.alias("o")))))))
    one = F.get("shapes", F.lit(0))
    distinct = F.when(F.size("shapes") == 0, 0).when(F.size("shapes") == 1, F.size(one["ins"]).cast("bigint") * F.size(one["outs"])).otherwise(F.size(F.array_distinct(listed)))
    counts = ["raw_rows", "no_value_rows", "incomplete_rows", "kept_rows", "complete_transfers"]
    return per_hash.groupBy("network_name", "date").agg(*[F.sum(c).alias(c) for c in counts], (F.sum("complete_transfers") - F.sum(distinct)).alias("repeated_transfers"))


def audit_ingest(spark: SparkSession, exports: RawExports, quarantine: str) -> DataFrame:
    """The report over all raw rows; incomplete ones are also written, unchanged, to a folder per network under `quarantine`.

    A rerun replaces these folders.
    """
    needed = ["network_name", "date", "hash", "fate", "ins", "outs"]
    reports = []
    for network, judged, columns in (
        (schemas.NETWORK_ETHEREUM, judge_eth(raw.read_eth(spark, exports.eth)), schemas.ETH_MERGED_SCHEMA.fieldNames()),
        (schemas.NETWORK_BITCOIN, judge_btc(raw.read_btc(spark, exports.btc)), schemas.BTC_RAW_SCHEMA.fieldNames()),
    ):
        tables.overwrite_parquet(judged.where(F.col("fate") == INCOMPLETE).select(*columns), f"{quarantine.rstrip('/')}/{network}", skip_empty=False)
        reports.append(judged.withColumn("network_name", F.lit(network)).select(*needed))
    return report_fates(reports[0].unionByName(reports[1]))
