"""Model-backed jobs: top-k shape, served answers and exactly-once serving."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.helpers import scale_dir
from tributary.operators.recommend import load_model, top_items_for
from tributary.plans import purchase_feed, purchases
from tributary.streaming.runner import StreamRun, written_batches


def _check_top_k(rows, key, item, k_max, n_items):
    by_key: dict = {}
    for r in rows:
        by_key.setdefault(r[key], []).append(r)
    k = min(k_max, n_items)
    for recs in by_key.values():
        recs.sort(key=lambda r: r.rank_no)
        assert [r.rank_no for r in recs] == list(range(1, k + 1))
        assert len({r[item] for r in recs}) == k
        scores = [r.rating for r in recs]
        assert all(a >= b for a, b in zip(scores, scores[1:]))
    return by_key


def test_purchase_top_three_for_every_training_customer(spark):
    folder = scale_dir("sf0.001")
    training = purchases.PurchaseTraining(spark, folder)
    rows = purchases.purchase_model_training(spark, folder).collect()
    n_items = training.train.select("StockCode").distinct().count()
    by_key = _check_top_k(rows, "CustomerID", "StockCode", 3, n_items)
    customers = {r.CustomerID for r in training.train.select("CustomerID").distinct().collect()}
    assert set(by_key) == customers


def test_feed_recommendations_come_from_the_model_once_per_batch(spark, scratch):
    folder = scale_dir("sf0.001")
    training = purchases.PurchaseTraining(spark, folder)
    model = training.model(**purchases.IMPLICIT)
    path = f"{scratch}/model"
    model.save(path)
    feed = purchase_feed.publish_feed(spark, folder, f"{scratch}/topic")
    catalogue = purchases.catalogue_of(purchases.retail_lines(spark, folder))
    run = StreamRun(f"{scratch}/job")
    for _ in range(2):  # the second start finds nothing new and must write nothing
        q = purchase_feed.serve_purchase_feed(spark, feed, load_model(path), catalogue, run)
        q.awaitTermination()
    table = written_batches(spark, run.output, purchase_feed.RECOMMENDATION_SCHEMA).collect()
    assert table and {r.batch_id for r in table} == {0}
    users = spark.createDataFrame([(int(c),) for c in {r.customerid for r in table}],
                                  "CustomerID int")
    top = {(r.CustomerID, r.StockCode) for r in top_items_for(model, users, 5).collect()}
    labels = {(r.StockCode, r.Description) for r in catalogue.collect()}
    for r in table:
        assert (int(r.customerid), r.StockCode) in top
        assert (r.StockCode, r.Description) in labels
    assert len(table) == len({tuple(r[:4]) for r in table})


def test_stored_table_has_one_set_per_customer(spark, scratch):
    folder = scale_dir("sf0.001")
    model = purchases.PurchaseTraining(spark, folder).model(**purchases.IMPLICIT)
    catalogue = purchases.catalogue_of(purchases.retail_lines(spark, folder))
    feed, run = f"{scratch}/topic", StreamRun(f"{scratch}/job")
    for _ in range(3):  # every customer comes in every drop
        purchase_feed.purchase_feed_encode(spark, folder).coalesce(1).write.mode("append").parquet(feed)
        purchase_feed.keep_recommendations(spark, feed, model, catalogue, run).awaitTermination()
    table = purchase_feed.recommendation_table(spark, run)
    stored = spark.read.parquet(table.path)
    assert {r.batch_id for r in stored.select("batch_id").distinct().collect()} == {2}
    assert stored.count() == stored.select("customerid", "StockCode", "Description").distinct().count() > 0
    assert stored.groupBy("customerid").agg(F.countDistinct("StockCode").alias("n")).where("n > 5").isEmpty()


def test_model_selection_picks_lowest_error(spark):
    folder = scale_dir("sf0.001")
    rows = purchases.purchase_model_selection(spark, folder).collect()
    assert [(r["rank"], r.max_iter) for r in rows] == list(purchases.SELECTION_GRID)
    assert sum(r.chosen for r in rows) == 1
    best = min(rows, key=lambda r: r.validation_rmse)
    assert next(r for r in rows if r.chosen) == best
    profile = purchases.purchase_residual_profile(spark, folder).first()
    assert profile.n > 0 and profile.min <= profile.mean <= profile.max


def test_split_errors_are_reported_by_name(spark):
    folder = scale_dir("sf0.001")
    training = purchases.PurchaseTraining(spark, folder)
    model = training.model(**purchases.IMPLICIT)
    errors = {name: training.split_rmse(model, name) for name in ("train", "validation", "test")}
    assert errors["validation"] == training.validation_rmse(model)
    assert all(e is not None and e >= 0 for e in errors.values())


def test_jobs_see_changed_tables(spark, scratch):
    source = scale_dir("sf0.001")
    lines = spark.read.parquet(f"{source}/retail_sales.parquet")
    lines.limit(200).write.parquet(f"{scratch}/retail_sales.parquet")
    before = purchases.known_id_filter(spark, scratch).count()
    lines.write.mode("append").parquet(f"{scratch}/retail_sales.parquet")
    assert purchases.known_id_filter(spark, scratch).count() > before
