"""Stage tables and the ways jobs write them.

Stage tables are catalog tables over zstd parquet, partitioned by ``network_name``.  A table's data lives in a
versioned folder; a full refresh or a compaction writes a complete new version first and only then points the
table at it (``ALTER TABLE ... SET LOCATION``), so readers see either the old or the new contents and a failed
job leaves the table as it was.  Earlier versions are left in place for a retention job to remove.
"""

from __future__ import annotations

import uuid
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens import schemas, workspace

TRANSFERS_TABLE = "cleaned_transactions"
PROFILES_TABLE = "wallets_aggregations"
FEATURES_TABLE = "features"
STAGE_SCHEMAS = {
    TRANSFERS_TABLE: schemas.TRANSFER_SCHEMA,
    PROFILES_TABLE: schemas.PROFILE_SCHEMA,
    FEATURES_TABLE: schemas.FEATURE_SCHEMA,
}
PARTITION_COLUMN = "network_name"
COMPRESSION = "zstd"
COMPACT_FILE_BYTES = 256 << 20
COMPACT_FILE_ROWS = 1 << 20  # well compressed rows take many times their file's bytes on the way to it
PARTITIONS_IN_CATALOG = "spark.sql.hive.manageFilesourcePartitions"


def _column_ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _version_folder(table_root: str) -> str:
    return f"{table_root.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """CREATE DATABASE IF NOT EXISTS, optionally at a given shared location."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def create_table(
    spark: SparkSession,
    table: str,
    schema: T.StructType,
    table_root: str,
    partition_by: str | None = PARTITION_COLUMN,
) -> None:
    """CREATE TABLE IF NOT EXISTS over zstd parquet; an existing table and its rows are left untouched."""
    if spark.catalog.tableExists(table):
        return
    parts = f" PARTITIONED BY (`{partition_by}`)" if partition_by else ""
    # Partitions are discovered from the table's folder rather than registered one by one in the catalog, so
    # pointing the table at a new version folder swaps every partition at once.
    previous = spark.conf.get(PARTITIONS_IN_CATALOG, None)
    spark.conf.set(PARTITIONS_IN_CATALOG, "false")
    try:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({_column_ddl(schema)}) USING parquet "
            f"OPTIONS ('compression' '{COMPRESSION}'){parts} LOCATION '{_version_folder(table_root)}'"
        )
    finally:
        if previous is None:
            spark.conf.unset(PARTITIONS_IN_CATALOG)
        else:
            spark.conf.set(PARTITIONS_IN_CATALOG, previous)


def create_stage_tables(spark: SparkSession, database: str, root: str) -> DataFrame:
    """Create the database and the transfers, wallet profile and feature tables if absent.

    Returns the catalog's description: one row per column with its 1-based position, type and whether it is
    a partition column.  Running it again changes nothing.
    """
    create_database(spark, database, f"{root.rstrip('/')}/{database}.db")
    for name, schema in STAGE_SCHEMAS.items():
        create_table(spark, f"{database}.{name}", schema, f"{root.rstrip('/')}/{name}")
    return describe_tables(spark, [f"{database}.{name}" for name in STAGE_SCHEMAS])


def describe_tables(spark: SparkSession, tables: list[str]) -> DataFrame:
    """Catalog metadata of tables as a DataFrame (table_name, column_name, position, data_type, is_partition)."""
    rows = []
    for table in tables:
        short = table.split(".")[-1]
        for position, column in enumerate(spark.catalog.listColumns(table), start=1):
            rows.append((short, column.name, position, column.dataType, bool(column.isPartition)))
    schema = "table_name string, column_name string, position int, data_type string, is_partition boolean"
    return spark.createDataFrame(rows, schema)


def table_location(spark: SparkSession, table: str) -> str:
    """The folder a catalog table currently reads from."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"]


def insert_new(spark: SparkSession, table: str, source: DataFrame, key: str = "transaction_id", range_column: str | None = None, small: bool = False) -> None:
    """Append the source rows whose key the table lacks, one row per key; existing rows are never updated.

    The source is deduplicated on the key (map-side combined), then anti-joined with the table's keys.  The
    insert commits as one job, so a stopped run leaves no partial rows and a rerun inserts exactly what is
    still missing.  ``range_column`` names a time that equal keys share: of the table, only the networks and the time
    range of the source rows are then read, which suits small batches into a large table.  ``small`` says that the source is
    small next to the table: it is stored first, so that it can be sent to the table's keys and these need no shuffle.
    """
    existing = spark.table(table)
    columns = existing.columns
    unique = source.dropDuplicates([key])
    if range_column:
        workspace.ensure_checkpoint_dir(spark)
        unique = unique.checkpoint()
        moment = F.unix_micros(range_column)
        low, high, networks = unique.agg(F.min(moment), F.max(moment), F.collect_set(PARTITION_COLUMN)).first()
        if low is not None:
            first, last = F.timestamp_micros(F.lit(low)), F.timestamp_micros(F.lit(high))
            existing = existing.where(F.col(range_column).between(first, last) & F.col(PARTITION_COLUMN).isin(networks))
    keys = existing.select(key)
    if small:
        unique = workspace.stored(unique, "new-rows")
        keys = keys.join(unique.select(key), key, "left_semi")
    fresh = unique.join(keys, key, "left_anti")
    fresh.select(*columns).write.insertInto(table)


def replace_contents(spark: SparkSession, table: str, frame: DataFrame) -> str:
    """Full refresh: write ``frame`` completely to a new version folder, then point the table at it.

    If computing or writing the frame fails, the table still reads its earlier rows.  Returns the new folder.
    """
    current = table_location(spark, table)
    target = _version_folder(current.rsplit("/", 1)[0])
    columns = spark.table(table).columns
    partitions = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    writer = frame.select(*columns).write.mode("errorifexists").option("compression", COMPRESSION)
    if partitions:
        writer = writer.partitionBy(*partitions)
    writer.parquet(target)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{target}'")
    spark.catalog.refreshTable(table)
    return target


def compact(spark: SparkSession, table: str, file_bytes: int = COMPACT_FILE_BYTES, file_rows: int = COMPACT_FILE_ROWS) -> str:
    """Rewrite a table's many small files into fewer ones of about ``file_bytes``, or ``file_rows`` if that is less, per partition.

    Each partition's rows are dealt to as many writers as its present bytes or rows fill files, but never to more than it has
    files now, so compacting again or compacting a few large files adds none.  Every writer is a task of its own.  The copy
    goes to a new folder; the table switches to it only after the write succeeded.
    """
    current = spark.table(table)
    partition = F.xxhash64(F.lit(0), *[c.name for c in spark.catalog.listColumns(table) if c.isPartition]).alias("_partition")
    files = current.groupBy(partition, "_metadata.file_path", "_metadata.file_size").agg(F.count("*").alias("file_rows"))
    filled = F.ceil(F.greatest(F.sum("file_size") / file_bytes, F.sum("file_rows") / file_rows))
    found = files.groupBy("_partition").agg(F.least(F.count("*"), filled).alias("_writers")).collect()  # one row per partition
    starts = [0, *accumulate(r["_writers"] for r in found)]
    writers = spark.createDataFrame([(*r, start) for r, start in zip(found, starts)], "_partition long, _writers long, _start long")
    dealt = current.select("*", partition, F.xxhash64(*current.columns).alias("_row")).join(F.broadcast(writers), "_partition")
    writer = (F.col("_start") + F.pmod("_row", "_writers")).cast("int")
    return replace_contents(spark, table, dealt.repartitionById(max(1, starts[-1]), writer))


def overwrite_parquet(frame: DataFrame, path: str, skip_empty: bool = True) -> bool:
    """Replace a parquet folder with ``frame`` (zstd).  An empty frame leaves the old contents in place.

    Returns whether anything was written.
    """
    if skip_empty and frame.isEmpty():
        return False
    frame.write.mode("overwrite").option("compression", COMPRESSION).parquet(path)
    return True


def append_parquet(frame: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Append ``frame`` to a parquet folder (zstd), keeping everything written before."""
    writer = frame.write.mode("append").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def scan_network_table(spark: SparkSession, table: str, network_name: str) -> DataFrame:
    """One network's rows of a stage table, read by its partition column (only that partition is read)."""
    return spark.table(table).where(F.col(PARTITION_COLUMN) == F.lit(network_name))
