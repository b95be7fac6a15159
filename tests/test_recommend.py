"""ALS jobs checked against NumPy on the model's own factors and a planted pattern."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tributary.operators.recommend import (fit_explicit, fit_implicit, keep_known_ids,
                                           load_model, rmse, save_model, split_column,
                                           top_items_for, top_items_per_user, top_users_per_item)


def _planted(spark):
    """Two user groups that each like their own item group (made-up ratings)."""
    rows = []
    for u in range(40):
        group = u % 2
        for i in range(20):
            liked = (i % 2) == group
            if (u + i) % 5 == 0:
                continue  # held out
            rows.append((u, i, 5.0 if liked else 1.0))
    return spark.createDataFrame(rows, "user int, item int, rating float")


def _factors(model):
    users = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    items = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    return users, items


def test_explicit_predictions_and_top_k_match_numpy(spark, scratch):
    ratings = _planted(spark)
    model = fit_explicit(ratings, "user", "item", "rating", rank=4, max_iter=10)
    users, items = _factors(model)
    pairs = spark.createDataFrame([(0, 0), (3, 7), (999, 1)], "user int, item int")
    pred = {(r.user, r.item): r.prediction for r in model.transform(pairs).collect()}
    assert set(pred) == {(0, 0), (3, 7)}  # the unseen user gets no row
    for (u, i), p in pred.items():
        assert abs(p - float(users[u] @ items[i])) < 1e-4
    top = top_items_per_user(model, 3).collect()
    for u in (0, 1, 17):
        scores = sorted(((float(users[u] @ v), i) for i, v in items.items()), reverse=True)[:3]
        got = sorted((r.rank_no, r.item) for r in top if r.user == u)
        assert [i for _, i in got] == [i for _, i in scores]
    by_item = top_users_per_item(model, 2).collect()
    assert {r.rank_no for r in by_item} == {1, 2}


def test_held_out_items_of_own_group_rank_higher(spark):
    model = fit_explicit(_planted(spark), "user", "item", "rating", rank=4, max_iter=10)
    users, items = _factors(model)
    for u in range(0, 40, 7):
        held = [i for i in range(20) if (u + i) % 5 == 0]
        own = [i for i in held if i % 2 == u % 2]
        other = [i for i in held if i % 2 != u % 2]
        if own and other:
            assert min(users[u] @ items[i] for i in own) > max(users[u] @ items[i] for i in other)


def test_implicit_model_prefers_bought_group(spark):
    signals = _planted(spark).where(F.col("rating") > 3).select(
        "user", "item", F.lit(1).alias("purch"))
    model = fit_implicit(signals, "user", "item", "purch", rank=4, max_iter=10)
    recs = top_items_per_user(model, 5).collect()
    for r in recs:
        assert r.item % 2 == r.user % 2


def test_top_items_for_subset_collapses_repeats_and_unknowns(spark):
    model = fit_explicit(_planted(spark), "user", "item", "rating", rank=4, max_iter=5)
    users = spark.createDataFrame([(1,), (1,), (None,), (12345,)], "user int")
    out = top_items_for(model, users, 4).collect()
    assert sorted(r.rank_no for r in out) == [1, 2, 3, 4]
    assert {r.user for r in out} == {1}
    scores = [r.rating for r in sorted(out, key=lambda r: r.rank_no)]
    assert scores == sorted(scores, reverse=True)


def test_save_and_load_give_the_same_scores(spark, scratch):
    model = fit_explicit(_planted(spark), "user", "item", "rating", rank=4, max_iter=5)
    path = save_model(model, f"{scratch}/model-v1")
    again = load_model(path)
    pairs = spark.createDataFrame([(0, 0), (5, 3)], "user int, item int")
    a = sorted((r.user, r.item, r.prediction) for r in model.transform(pairs).collect())
    b = sorted((r.user, r.item, r.prediction) for r in again.transform(pairs).collect())
    assert a == b
    try:
        save_model(model, path)
    except Exception:
        return
    raise AssertionError("saving over an existing model must fail")


def test_rmse_matches_numpy_and_ignores_nan(spark):
    rows = [(1.0, 1.5), (2.0, 1.0), (3.0, float("nan")), (4.0, 4.0)]
    df = spark.createDataFrame(rows, "label double, prediction double")
    want = float(np.sqrt(np.mean([0.25, 1.0, 0.0])))
    assert abs(rmse(df, "label") - want) < 1e-12


def test_known_ids_need_both_user_and_item_in_training(spark):
    train = spark.createDataFrame([(1, 10), (2, 20)], "u int, i int")
    rows = spark.createDataFrame([(1, 20), (1, 30), (3, 10), (2, 10), (2, 10)], "u int, i int")
    got = sorted(tuple(r) for r in keep_known_ids(rows, train, "u", "i").collect())
    assert got == [(1, 20), (2, 10), (2, 10)]


def test_hash_split_is_stable_and_close_to_weights(spark):
    df = spark.range(20000).select(F.col("id"), (F.col("id") % 7).alias("x"))
    split = split_column([F.col("id"), F.col("x")], [0.1, 0.1, 0.8],
                         ["test", "validation", "train"], seed=42)
    a = df.select("id", split.alias("s"))
    b = df.repartition(13).select("id", split.alias("s"))
    assert a.exceptAll(b).count() == 0
    shares = {r.s: r["count"] / 20000 for r in a.groupBy("s").count().collect()}
    assert abs(shares["test"] - 0.1) < 0.01
    assert abs(shares["validation"] - 0.1) < 0.01
    assert abs(shares["train"] - 0.8) < 0.01


def test_ids_beyond_32_bits_stop_training_instead_of_dropping_rows(spark):
    import pytest

    rows = [(1, 1, 1), (2, 2, 1), (2**40, 1, 1)]
    signals = spark.createDataFrame(rows, "user bigint, item bigint, purch int")
    with pytest.raises(Exception):
        fit_implicit(signals, "user", "item", "purch", rank=2, max_iter=1)
