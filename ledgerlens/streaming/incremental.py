"""Incremental ingest: newly landed export files -> the transfers table, exactly once per transfer id.

Export files are read as a file stream.  Each micro-batch is normalised like a batch ingest, deduplicated on
transaction_id and anti-joined with the table, so a batch replayed after a failure inserts nothing twice and late
rows (exported days after their block) are simply inserted when they land.  The checkpoint records which files
were consumed.  A batch takes many files, since each checks its ids against the whole table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlens.operators.transfers import drop_incomplete
from ledgerlens.sources import tables


def stream_transfers(
    spark: SparkSession,
    source_glob: str,
    raw_schema: T.StructType,
    to_transfers: Callable[[DataFrame], DataFrame],
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = 1000,
    range_column: str | None = None,
) -> DataFrame:
    """Consume every landed file (availableNow) into the transfers ``table``; returns the table afterwards.

    ``range_column`` may name a time that equal ids are known to share; only that range of the table is then checked.
    """
    complete = lambda raw: drop_incomplete(to_transfers(raw))
    return stream_new_rows(spark, source_glob, raw_schema, complete, table, checkpoint, max_files_per_trigger, range_column)


def stream_new_rows(
    spark: SparkSession,
    source_glob: str,
    raw_schema: T.StructType,
    to_rows: Callable[[DataFrame], DataFrame],
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = 1000,
    range_column: str | None = None,
) -> DataFrame:
    """Consume every landed file into ``table``, inserting of each batch's rows those whose transaction_id is new."""
    reader = spark.readStream.schema(raw_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(source_glob)

    def insert_batch(batch: DataFrame, batch_id: int) -> None:
        tables.insert_new(batch.sparkSession, table, to_rows(batch), range_column=range_column, small=True)

    query = (
        raw.writeStream.foreachBatch(insert_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    # Batches were written through the stream's own session; drop any file listing this session cached.
    spark.catalog.refreshTable(table)
    return spark.table(table)
