"""A scam probability for wallets, learned from the profiles of labelled ones.

A random forest reads the numbers of wallet profiles, never addresses or category texts.  Labelled wallets are dealt into
folds by a hash of their address, and each fold is scored by a forest grown on the others, so no wallet's own label can
reach its score.  Other wallets are scored by a forest grown on all labelled ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import schemas, workspace

FOLDS = 5
TREES = 60
DEPTH = 5
LEAST_IN_LEAF = 10
PARTS = 16  # partitions of the training rows: fixed, since each draws its own samples
SEED = 42


def scam_labels(labelled: DataFrame) -> DataFrame:
    """(address, is_scam) from parsed labelled rows: true if any row flags the wallet's side, else false if any clears it, else
    NULL.  NULL addresses are left out."""
    sides = labelled.select(F.explode(F.array(*[
        F.struct(F.col(f"{side}_address").alias("address"), F.col(f"{side}_scam").alias("flag")) for side in ("from", "to")
    ])).alias("side")).select("side.*").where("address is not null")
    flagged, cleared = F.max(F.coalesce(F.col("flag") == 1, F.lit(False))), F.max(F.coalesce(F.col("flag") == 0, F.lit(False)))
    return sides.groupBy("address").agg(F.when(flagged, True).when(cleared, False).alias("is_scam"))


def profile_vectors(profiles: DataFrame) -> DataFrame:
    """(address, fold, numbers): every profile number of a wallet as one vector."""
    fold = F.pmod(F.xxhash64("address"), F.lit(FOLDS)).cast("int").alias("fold")
    numbers = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in schemas.PROFILE_NUMERIC])
    return profiles.select("address", fold, array_to_vector(numbers).alias("numbers"))


def grow_forest(wallets: DataFrame) -> RandomForestClassificationModel | None:
    """A forest from wallets (address, numbers, is_scam) with both classes weighing the same; None if there is only one class.

    Each tree draws its sample by the place of a row.  Rows are therefore placed by address alone, so the same rows give the same
    forest.
    """
    known = wallets.where("is_scam is not null")
    counts = {r.is_scam: r["count"] for r in known.groupBy("is_scam").count().collect()}
    if len(counts) < 2:
        return None
    weight = F.when(F.col("is_scam"), float(max(1, round(counts[False] / counts[True])))).otherwise(1.0)
    placed = known.repartition(PARTS, "address").sortWithinPartitions("address")
    rows = placed.select("numbers", F.col("is_scam").cast("double").alias("label"), weight.alias("weight"))
    forest = RandomForestClassifier(
        featuresCol="numbers", weightCol="weight", numTrees=TREES, maxDepth=DEPTH, minInstancesPerNode=LEAST_IN_LEAF, featureSubsetStrategy="onethird", seed=SEED
    )
    return forest.fit(rows)


def with_probability(wallets: DataFrame, forest: RandomForestClassificationModel | None) -> DataFrame:
    """The wallets with scam_probability, NULL without a forest."""
    if forest is None:
        return wallets.withColumn("scam_probability", F.lit(None).cast("double"))
    scored = forest.transform(wallets)
    return scored.select(*wallets.columns, vector_to_array("probability")[1].alias("scam_probability"))


def classify_wallets(labelled_profiles: DataFrame, labels: DataFrame, other_profiles: DataFrame, model_path: str) -> DataFrame:
    """(dataset, address, is_scam, scam_probability) for every wallet of both sets of profiles, 'labelled' and 'export'.

    The forest grown on all labelled wallets is saved at ``model_path``, a new folder, for scoring later profiles.  If the labels
    hold one class only, nothing is saved.
    """
    vectors = profile_vectors(labelled_profiles).join(labels, "address", "left")
    known = workspace.stored(vectors, "labelled-wallets")
    forest = grow_forest(known)
    if forest is not None:
        forest.save(model_path)
    folds = [with_probability(known.where(F.col("fold") == i), grow_forest(known.where(F.col("fold") != i))) for i in range(FOLDS)]
    unknown = profile_vectors(other_profiles).withColumn("is_scam", F.lit(None).cast("boolean"))
    result = lambda wallets, name: wallets.select(F.lit(name).alias("dataset"), "address", "is_scam", "scam_probability")
    return result(reduce(DataFrame.unionByName, folds), "labelled").unionByName(result(with_probability(unknown, forest), "export"))
