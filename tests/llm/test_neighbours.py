import numpy as np
import pytest

from tributary.llm.neighbours import (COLLISIONS, GROWTH, HALF_WINDOW, LINES, Projections, embedding_neighbours,
                                      nearest)

SCHEMA = "vec_id long, embedding array<float>, size string, block string"


def brute_force(ids, vectors, queries, k=10):
    result = {}
    for q in queries:
        distance = np.sqrt(((vectors - vectors[ids == q]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((ids, distance)) if ids[i] != q][:k]
        result[q] = [(int(ids[i]), distance[i]) for i in order]
    return result


def by_query(df):
    result = {}
    for r in df.orderBy("query_id", "rank").collect():
        assert r["rank"] == len(result.setdefault(r.query_id, [])) + 1
        result[r.query_id].append((r.vec_id, r.score))
    return result


def recall(found, expected):
    return np.mean([len({i for i, _ in found[q]} & {i for i, _ in e}) / len(e) for q, e in expected.items()])


def test_odd_vectors_and_ties(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 0.0]), (4, None), (5, [None, 1.0]),
            (6, [float("nan"), 1.0]), (7, [float("inf"), 1.0]), (8, [3.0, 0.0]), (9, [1.0, 2.0, 3.0])]
    docs = spark.createDataFrame([(i, v, "x", "y") for i, v in rows], SCHEMA)
    found = by_query(nearest(docs, docs.where("vec_id IN (0, 3, 4, 9)"), k=2))
    assert found == {0: [(1, 0.0), (2, 0.0)]}
    assert by_query(nearest(docs, docs.where("vec_id = 8")))[8] == [(0, 2.0), (1, 2.0), (2, 2.0)]


def widened(block, query, own, k):
    """The candidates by trying every radius in turn, with collisions counted on every line."""
    apart = np.abs((block.vectors - query) @ block.directions)
    distance = np.sqrt(((block.vectors - query) ** 2).sum(axis=1))
    others = ~np.isin(np.arange(len(apart)), own)
    radius = float(np.median(block.spread)) * k / len(apart) / (2 * HALF_WINDOW)
    while True:
        near = apart <= HALF_WINDOW * radius
        found = others & (near.sum(axis=1) >= int(COLLISIONS * LINES))
        if near.all() or (found & (distance <= radius)).sum() >= min(k, others.sum()):
            return np.flatnonzero(found), distance[found]
        radius *= GROWTH


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_search_ends_at_the_first_radius_that_suffices(spread, monkeypatch):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(10, 16)).repeat(60, axis=0) + spread * rng.normal(size=(600, 16))
    block, lookups = Projections(vectors, 10), []
    rank = Projections._rank
    monkeypatch.setattr(Projections, "_rank", lambda self, *a: lookups.append(1) or rank(self, *a))
    # Queries far from all vectors stand between others, so the radius goes up and down.
    queries = [(vectors[i] * (5 if i % 70 == 0 else 1), [i]) for i in range(0, 600, 10)]
    for query, own in queries:
        for found, expected in zip(block.search(query, np.array(own)), widened(block, query, own, 10), strict=True):
            assert np.allclose(found, expected, rtol=1e-12, atol=0)
    # Two lookups a radius, and few radii a query.
    assert len(lookups) < 2 * 8 * len(queries)


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert nearest(empty, empty).count() == 0


def test_recall_on_the_tables(spark, folder):
    for size in ("sf0.001", "sf0.1"):
        path = folder.replace("sf0.001", size)
        rows = spark.read.parquet(f"{path}/embeddings.parquet").select("vec_id", "embedding").collect()
        ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.float64)
        expected = brute_force(ids, vectors, [i for i in ids if i % 100 == 0])
        found = by_query(embedding_neighbours(spark, path))
        assert recall(found, expected) >= 0.95
        true = {(q, i): d for q in expected for i, d in expected[q]}
        assert all(abs(d - true.get((q, i), d)) < 1e-12 for q in found for i, d in found[q])
