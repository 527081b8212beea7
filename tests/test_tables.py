"""Compaction, empty exports, one network's features and the Bitcoin feed stream."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from ledgerlens import jobs, schemas
from ledgerlens.plans import ingest
from ledgerlens.sources import tables


def files_per_partition(spark, table):
    rows = spark.table(table).groupBy("network_name").agg(F.countDistinct("_metadata.file_path").alias("n")).collect()
    return {r["network_name"]: r["n"] for r in rows}


def test_compaction_never_adds_files(spark, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS compaction_test")
    table = "compaction_test.transfers"
    tables.create_table(spark, table, schemas.TRANSFER_SCHEMA, str(tmp_path / "transfers"))
    blank = {f.name: F.lit(None).cast(f.dataType) for f in schemas.TRANSFER_SCHEMA.fields}
    known = {
        "transaction_id": F.col("id").cast("string"), "block_timestamp": F.lit(datetime(2024, 1, 1)),
        "network_name": F.when(F.col("id") % 10 == 0, "bitcoin").when(F.col("id") % 10 < 9, "ethereum"),
    }
    rows = spark.range(0, 4000, 1, 6).select(*[c.alias(n) for n, c in (blank | known).items()])
    rows.select(*spark.table(table).columns).write.insertInto(table)
    ids = lambda: sorted(r[0] for r in spark.table(table).select("transaction_id").collect())
    before, expected = files_per_partition(spark, table), ids()
    assert set(before.values()) == {6}
    tables.compact(spark, table, file_bytes=1)  # files far above the wanted size
    large = files_per_partition(spark, table)
    assert all(large[p] <= before[p] for p in before) and ids() == expected
    tables.compact(spark, table)
    assert files_per_partition(spark, table) == dict.fromkeys(before, 1) and ids() == expected
    tables.compact(spark, table)
    assert files_per_partition(spark, table) == dict.fromkeys(before, 1) and ids() == expected


def test_compaction_bounds_the_rows_of_a_writer(spark, tmp_path):
    """Rows that compress to almost nothing must not all go through one task."""
    spark.sql("CREATE DATABASE IF NOT EXISTS compaction_test")
    table = "compaction_test.numbers"
    tables.create_table(spark, table, spark.range(1).selectExpr("id", "'x' AS network_name").schema, str(tmp_path / "numbers"))
    spark.range(0, 8000, 1, 12).selectExpr("id", "if(id % 4 = 0, 'bitcoin', 'ethereum') AS network_name").write.insertInto(table)
    tables.compact(spark, table, file_rows=1000)
    sizes = [r["count"] for r in spark.table(table).groupBy("_metadata.file_path").count().collect()]
    assert files_per_partition(spark, table) == {"bitcoin": 2, "ethereum": 6}
    assert sum(sizes) == 8000 and max(sizes) < 1200


def test_export_of_an_empty_range_is_empty(spark, data_dir, tmp_path):
    result = ingest.export_transfer_sets(spark, jobs.exports(data_dir), str(tmp_path / "sets"), "1999-01-01", "1999-01-02")
    assert result.count() == 0 and result.columns == schemas.TRANSFER_COLUMNS


def test_features_of_one_network_equal_its_share_of_all(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    one = jobs.features_with_id(spark, data, (schemas.NETWORK_ETHEREUM,)).toPandas().set_index("transaction_id").sort_index()
    every = jobs.features_with_id(spark, data).where("not network_name").toPandas().set_index("transaction_id").sort_index()
    assert len(one) > 0 and one.equals(every)


def test_bitcoin_feed_stream_equals_its_batch_rows(spark, data_dir):
    key = F.sum(F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38,0)"))
    streamed, batch = jobs.btc_feed_to_parquet(spark, data_dir), jobs.btc_feed_rows(spark, data_dir)
    assert streamed.count() == batch.count() > 0
    assert streamed.columns == batch.columns
    assert streamed.agg(key).first() == batch.agg(key).first()
