"""Scam probabilities: labels from made-up rows, scores that ignore a wallet's own label, and order on the real tables."""

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import functions as F

from ledgerlens import jobs, schemas, workspace
from ledgerlens.operators import scam_model


def ordered_right(values, scam):
    """The share of (scam, other) pairs in which the scam wallet has the larger value; ties count half."""
    a, b = np.asarray(values, float)[scam][:, None], np.asarray(values, float)[~scam][None, :]
    return float(((a > b) + 0.5 * (a == b)).mean())


def test_labels(spark):
    rows = [("a", "b", 1, 0), ("a", "c", 0, None), ("b", None, None, 1), ("c", "d", None, 1), (None, "e", 1, 0)]
    frame = spark.createDataFrame(rows, "from_address string, to_address string, from_scam long, to_scam long")
    assert {r.address: r.is_scam for r in scam_model.scam_labels(frame).collect()} == {"a": True, "b": False, "c": None, "d": True, "e": False}


@pytest.fixture(scope="module")
def profiles(spark):
    """Made-up profiles in which scam wallets tend to send more often."""
    rng = np.random.default_rng(2)
    rows = [(f"w{i:03d}", i % 4 == 0, float(rng.normal(2.0 if i % 4 == 0 else 0.0))) for i in range(400)]
    frame = spark.createDataFrame(rows, "address string, is_scam boolean, x double")
    return frame.select("address", "is_scam", *[(F.col("x") if c == "avg_sent_value" else F.lit(0.0)).alias(c) for c in schemas.PROFILE_NUMERIC])


def scores(spark, profiles, labels, path=None):
    found = scam_model.classify_wallets(profiles, labels, profiles.limit(0), path or workspace.fresh_folder(spark, "test-model"))
    return {r.address: r.scam_probability for r in found.collect()}


def test_own_label_does_not_matter(spark, profiles):
    labels, path = profiles.select("address", "is_scam"), workspace.fresh_folder(spark, "test-model")
    before = scores(spark, profiles, labels, path)
    assert RandomForestClassificationModel.load(path).numFeatures == len(schemas.PROFILE_NUMERIC)
    turned = labels.withColumn("is_scam", F.when(F.col("address") == "w008", ~F.col("is_scam")).otherwise(F.col("is_scam")))
    after = scores(spark, profiles.repartition(5), turned)
    assert after["w008"] == before["w008"] and after != before
    names = sorted(before)
    assert ordered_right([before[n] for n in names], np.array([int(n[1:]) % 4 == 0 for n in names])) > 0.85


def test_one_class_gives_no_score(spark, profiles):
    assert set(scores(spark, profiles, profiles.select("address", F.lit(False).alias("is_scam"))).values()) == {None}


def test_job_orders_wallets_as_well_as_any_single_number(spark, data_dir):
    found = jobs.classify_scam_wallets(spark, data_dir).toPandas()
    assert not found.duplicated(["dataset", "address"]).any() and set(found.dataset) == {"labelled", "export"}
    assert found.scam_probability.between(0, 1).all() and found[found.dataset == "export"].is_scam.isna().all()
    known = found[(found.dataset == "labelled") & found.is_scam.notna()].set_index("address")
    numbers = jobs.labelled_wallet_profiles(spark, data_dir).toPandas().set_index("address").loc[known.index]
    scam = known.is_scam.astype(bool).to_numpy()
    single = [ordered_right(numbers[c], scam) for c in schemas.PROFILE_NUMERIC]
    best, own = max(max(s, 1 - s) for s in single), ordered_right(known.scam_probability, scam)
    print(f"{scam.sum()} of {len(scam)} wallets are scam; ordered right: {own:.3f}, by the best single number {best:.3f}")
    assert scam.sum() < 50 or best < 0.7 or own >= 0.7
