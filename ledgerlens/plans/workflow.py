"""The three-stage workflow: ingest -> profile refresh -> feature build, each only after the previous succeeded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.operators import features, wallets
from ledgerlens.plans import ingest, profiles
from ledgerlens.sources import tables


def build_features_table(spark: SparkSession, transfers_table: str, profiles_table: str, features_table: str, root: str) -> DataFrame:
    """Feature rows of every transfer from the stage tables, replacing the features table."""
    tables.create_table(spark, features_table, schemas.FEATURE_SCHEMA, root)
    matrix = features.feature_matrix(spark.table(transfers_table), spark.table(profiles_table))
    tables.replace_contents(spark, features_table, matrix)
    return spark.table(features_table).select(*schemas.FEATURE_COLUMNS)


def run_stage_workflow(spark: SparkSession, exports: ingest.RawExports, database: str, root: str, start: str, end: str) -> DataFrame:
    """Run the stages in order (an exception stops the rest) and report rows per (stage, network_name)."""
    root = root.rstrip("/")
    names = {stage: f"{database}.{table}" for stage, table in (
        ("transfers", tables.TRANSFERS_TABLE), ("profiles", tables.PROFILES_TABLE), ("features", tables.FEATURES_TABLE))}
    ingest.ingest_transfers(spark, exports, names["transfers"], f"{root}/{tables.TRANSFERS_TABLE}", start, end, "all")
    profiles.refresh_wallet_profiles(spark, names["transfers"], names["profiles"], f"{root}/{tables.PROFILES_TABLE}")
    build_features_table(spark, names["transfers"], names["profiles"], names["features"], f"{root}/{tables.FEATURES_TABLE}")
    network = {
        "transfers": F.col("network_name"),
        "profiles": F.col("network_name"),
        "features": F.when(F.col("network_name"), F.lit(schemas.NETWORK_BITCOIN)).otherwise(F.lit(schemas.NETWORK_ETHEREUM)),
    }
    counts = [
        spark.table(names[stage]).groupBy(network[stage].alias("network_name")).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(stage).alias("stage"), "network_name", "rows")
        for stage in ("transfers", "profiles", "features")
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
