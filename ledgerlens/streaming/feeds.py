"""Landed live-feed responses -> typed rows, in batch or as a stream.

Each landed response is one JSON text.  Parsing is lenient: error responses, NULL results, empty blocks and bodies
cut off mid-JSON give no rows.  Quantities stay the exact strings the feed sent (hex, possibly beyond 64 bits).
The same functions work on batch and streaming frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens import schemas, workspace
from ledgerlens.functions.columns import hex_bigint, hex_double
from ledgerlens.operators.transfers import drop_incomplete, eth_transfers

LAST_SECOND = 253_402_300_800  # the year 10000, where timestamps end
JSON_OPTIONS = {"mode": "PERMISSIVE"}
MAX_ROWS_PER_FILE = 5000
BTC_FEED_AS_SENT = T.StructType([T.StructField("txs", T.ArrayType(T.StructType([
    T.StructField("fee", T.StringType()) if f.name == "fee" else f for f in schemas.BTC_FEED_TX_SCHEMA.fields
])))])


def _feed_transactions(polls: DataFrame, *keep: str) -> DataFrame:
    """Each transaction of each latest-block response with its position, the block's timestamp text and the columns to keep."""
    parsed = polls.select(*keep, F.from_json("body", schemas.ETH_FEED_BODY_SCHEMA, JSON_OPTIONS).alias("b"))
    rows = parsed.where(F.col("b.result").isNotNull()).select(*keep, F.col("b.result.timestamp").alias("timestamp"), F.posexplode("b.result.transactions").alias("position", "tx"))
    return rows.select(*keep, "position", *[F.col("tx").getField(c).alias(c) for c in schemas.ETH_FEED_TX_SCHEMA.fieldNames()], "timestamp")


def eth_feed_rows(polls: DataFrame) -> DataFrame:
    """One row per transaction of each latest-block response, with the block's timestamp text in ``timestamp``."""
    return _feed_transactions(polls).drop("position")


def feed_transfers(polls: DataFrame) -> DataFrame:
    """Complete transfers of latest-block responses, one per transaction_id, by the same rules and ids as from the export.

    Quantities are hex texts of any length; one that cannot be read leaves the transfer incomplete, and so out.  If responses
    disagree about a transaction, the first complete transfer by poll_id and position stays.
    """
    seconds = hex_bigint(F.col("timestamp"))
    raw = _feed_transactions(polls, "poll_id").select(
        "poll_id", "position", "hash", F.col("from").alias("from_address"), F.col("to").alias("to_address"),
        hex_double(F.col("value")).alias("value"), hex_double(F.col("gas")).alias("gas"), hex_double(F.col("gasPrice")).alias("gas_price"),
        hex_bigint(F.col("blockNumber")).alias("block_number"), hex_bigint(F.col("transactionIndex")).alias("transaction_index"),
        F.when(seconds < LAST_SECOND, F.timestamp_seconds(seconds)).alias("block_timestamp"),
    )
    complete = drop_incomplete(eth_transfers(raw, keep=["poll_id", "position"]))
    first = F.min_by(F.struct(*schemas.TRANSFER_COLUMNS), F.struct("poll_id", "position")).alias("first")
    return complete.groupBy(F.col("transaction_id").alias("id")).agg(first).select("first.*")


def btc_feed_rows(polls: DataFrame) -> DataFrame:
    """One row per unconfirmed transaction of each mempool response; amounts in satoshi.

    The feed sends some fees as strings, so the fee is read as text and then cast."""
    parsed = polls.select(F.from_json("body", BTC_FEED_AS_SENT, JSON_OPTIONS).alias("b"))
    rows = parsed.where(F.col("b.txs").isNotNull()).select(F.explode("b.txs").alias("tx"))
    return rows.select("tx.*").withColumn("fee", F.col("fee").try_cast("bigint"))


def stream_feed_to_parquet(
    spark: SparkSession,
    polls_path: str,
    poll_schema,
    to_rows,
    out_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Run the feed stream until every landed file is consumed (availableNow), writing parquet files of at most
    5,000 rows.  The checkpoint makes a stop and restart neither lose nor repeat rows."""
    reader = spark.readStream.schema(poll_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = to_rows(reader.parquet(polls_path))
    query = (
        rows.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
        .option("compression", "zstd")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def codec_sizes(spark: SparkSession, feeds: dict[str, DataFrame], root: str, codecs=("snappy", "gzip", "zstd")) -> DataFrame:
    """Write each feed's rows once per codec and report rows, stored parquet bytes and JSON bytes.

    Stored bytes are summed from the written files' lengths (file contents are not read); JSON bytes are the UTF-8
    length of each row serialised as one JSON object.
    """
    results = []
    for network, parsed in feeds.items():
        rows = workspace.stored(parsed, "feed-rows")  # parsed once, written once per codec
        serialised = rows.select(F.octet_length(F.to_json(F.struct(*rows.columns))).alias("n"))
        json_bytes = serialised.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("b")).first()["b"]
        for codec in codecs:
            folder = f"{root.rstrip('/')}/{network}/{codec}"
            rows.write.mode("errorifexists").option("compression", codec).parquet(folder)
            written = spark.read.parquet(folder).count()
            stored = (
                spark.read.format("binaryFile")
                .option("pathGlobFilter", "*.parquet")
                .load(folder)
                .agg(F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("b"))
                .first()["b"]
            )
            results.append((network, codec, written, stored, json_bytes))
    schema = "network string, codec string, rows bigint, parquet_bytes bigint, json_bytes bigint"
    return spark.createDataFrame(results, schema)
