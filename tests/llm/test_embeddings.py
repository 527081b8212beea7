"""Operators on embeddings against all pairs, over made-up vectors with odd rows among them."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import embedding_duplicates, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, n long"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    base = rng.standard_normal((300, 24))
    near = base[:40].repeat(3, 0) + 0.08 * rng.standard_normal((120, 24))
    return np.concatenate([base, near, base[:5]]).astype(np.float32)


@pytest.fixture(scope="module")
def embeddings(spark, vectors):
    rows = [(i, v.tolist(), 0, 0) for i, v in enumerate(vectors)]
    odd = [(900, None, 0, 0), (901, [0.0] * 24, 0, 0), (902, [float("nan")] * 24, 0, 0), (903, [None] * 24, 0, 0), (904, [float("inf")] * 24, 0, 0)]
    return spark.createDataFrame(rows + odd, SCHEMA).repartition(4)


def test_links_equal_all_pairs(embeddings, vectors):
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    label = np.arange(len(vectors))
    for _ in range(20):
        label = np.minimum(label, np.where(near, label, len(label)).min(1))
    result = embedding_duplicates.embedding_links(embeddings, 0.9).toPandas().set_index("vec_id").sort_index()
    assert (result.n_links[: len(vectors)].to_numpy() == near.sum(1)).all()
    assert (result.component_id[: len(vectors)].to_numpy() == label).all()
    assert result.loc[900:].n_links.sum() == 0 and result.loc[900:].kept.all() and len(result) == len(vectors) + 5


def test_neighbours_have_high_recall_and_exact_scores(embeddings, vectors):
    result = nearest_neighbours.nearest_neighbours(embeddings, F.col("vec_id") % 10 == 0, 10).toPandas()
    hits = 0
    for query, found in result.sort_values("rank").groupby("query_id"):
        distance = np.sqrt(((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(1))
        distance[query] = np.inf
        hits += len(set(np.argsort(distance, kind="stable")[:10]) & set(found.vec_id))
        assert found["rank"].tolist() == list(range(1, 11))
        assert found.score.to_numpy() == pytest.approx(distance[found.vec_id], abs=1e-12)
    assert result.query_id.nunique() == len(range(0, len(vectors), 10))
    assert hits >= 0.9 * len(result)


def test_few_and_no_vectors(spark, embeddings):
    three = spark.createDataFrame([(i, [1.0, float(i)], 0, 0) for i in range(3)], SCHEMA)
    assert nearest_neighbours.nearest_neighbours(three, F.col("vec_id") == 0, 10).count() == 2
    none = embeddings.filter("vec_id >= 900")
    assert nearest_neighbours.nearest_neighbours(none, F.lit(True), 10).count() == 0
    assert embedding_duplicates.embedding_links(none).count() == 5
    assert embedding_duplicates.embedding_links(none.limit(0)).count() == 0


def test_repeated_rows_count_once(spark, embeddings):
    once = embeddings.filter("vec_id < 420")
    twice = once.unionByName(once.repartition(2))
    search = lambda frame: nearest_neighbours.nearest_neighbours(frame, F.col("vec_id") % 20 == 0, 10).toPandas().sort_values(["query_id", "rank"])
    assert search(twice)[["query_id", "rank", "vec_id"]].to_numpy().tolist() == search(once)[["query_id", "rank", "vec_id"]].to_numpy().tolist()
    links = lambda frame: sorted(tuple(r) for r in embedding_duplicates.embedding_links(frame, 0.9).collect())
    assert links(twice) == links(once)


def test_links_within_and_between_blocks(spark):
    rng = np.random.default_rng(8)
    points = rng.standard_normal((900, 12)).repeat(3, 0) + 0.2 * rng.standard_normal((2700, 12))
    assert len(points) > 2 * embedding_duplicates.BLOCK
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(points)], "vec_id long, embedding array<double>")
    links = {r.vec_id: r.n_links for r in embedding_duplicates.embedding_links(frame, 0.9).collect()}
    assert [links[i] for i in range(len(points))] == ((unit @ unit.T >= 0.9).sum(1) - 1).tolist()
