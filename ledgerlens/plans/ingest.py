"""Ingest: raw exports of a date range and network selection -> the transfers table.

Arguments are validated before anything is read.  Transfers are derived per network, rows with a NULL or NaN
in any column are dropped, and only transaction ids the table lacks are inserted, so rerunning a range or
ingesting overlapping ranges adds nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import schemas
from ledgerlens.operators import transfers as T
from ledgerlens.sources import raw, tables


@dataclass(frozen=True)
class RawExports:
    """Where the raw exports live: Ethereum files of either generation and Bitcoin files."""

    eth: Sequence[str]
    btc: Sequence[str]


def derive_transfers(
    spark: SparkSession,
    exports: RawExports,
    networks: Sequence[str] = schemas.NETWORKS,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """13-column transfers of the chosen networks, optionally limited to an inclusive date range; no drops."""
    window = raw.date_range(start, end) if start is not None or end is not None else None
    parts = []
    if schemas.NETWORK_ETHEREUM in networks:
        eth = raw.read_eth(spark, exports.eth)
        parts.append(T.eth_transfers(eth.where(raw.in_date_range(*window)) if window else eth))
    if schemas.NETWORK_BITCOIN in networks:
        btc = raw.read_btc(spark, exports.btc)
        parts.append(T.btc_transfers(btc.where(raw.in_date_range(*window)) if window else btc))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def complete_transfers(spark: SparkSession, exports: RawExports, networks=schemas.NETWORKS, start=None, end=None):
    """Transfers without NULL or NaN in any column; repeats kept."""
    return T.drop_incomplete(derive_transfers(spark, exports, networks, start, end))


def kept_transfers(spark: SparkSession, exports: RawExports, networks=schemas.NETWORKS, start=None, end=None):
    """What the transfers table holds after ingesting the range: one row per distinct complete transfer id."""
    return complete_transfers(spark, exports, networks, start, end).dropDuplicates(["transaction_id"])


def ingest_transfers(
    spark: SparkSession,
    exports: RawExports,
    table: str,
    table_root: str,
    start: str,
    end: str,
    selector: str,
) -> DataFrame:
    """Insert the range's new transfers into ``table`` (created if absent) and return the table.

    Raises before reading anything when the dates or the selector are invalid.
    """
    raw.date_range(start, end)
    networks = T.select_networks(selector)
    tables.create_table(spark, table, schemas.TRANSFER_SCHEMA, table_root)
    fresh = complete_transfers(spark, exports, networks, start, end)
    tables.insert_new(spark, table, fresh)
    return spark.table(table)


def export_transfer_sets(
    spark: SparkSession,
    exports: RawExports,
    out_root: str,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Write eth, btc and all (their union) transfer folders for a range as zstd parquet; return all.

    Nothing is deduplicated.  Each folder is replaced, except that a network without rows leaves its folder's
    earlier contents in place.  The all folder is the union of what was written to the other two; if that is nothing,
    it keeps its earlier contents too and the result is empty.
    """
    if start is not None or end is not None:
        raw.date_range(start, end)
    root = out_root.rstrip("/")
    written = []
    for name, network in (("eth", schemas.NETWORK_ETHEREUM), ("btc", schemas.NETWORK_BITCOIN)):
        if tables.overwrite_parquet(complete_transfers(spark, exports, (network,), start, end), f"{root}/{name}"):
            written.append(f"{root}/{name}")
    if not written:
        return spark.createDataFrame([], schemas.TRANSFER_SCHEMA)
    # The union is read back from this run's folders instead of deriving both networks again.
    union = spark.read.schema(schemas.TRANSFER_SCHEMA).parquet(*written)
    tables.overwrite_parquet(union, f"{root}/all", skip_empty=False)
    return spark.read.schema(schemas.TRANSFER_SCHEMA).parquet(f"{root}/all")
