"""Crime trends, unusual transactions, and what retraining and the purchase model bring."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.helpers import  scale_dir
from tributary.operators.recommend import load_model, top_items_for
from tributary.plans import purchase_feed, purchases, shoppers
from tributary.sources.files import read_table


def test_refreshed_model_serves_new_customers(spark, monkeypatch):
    folder, saved = scale_dir("sf0.01"), []
    save = purchase_feed.save_model
    monkeypatch.setattr(purchase_feed, "save_model", lambda model, path: saved.append(path) or save(model, path))
    found = purchase_feed.purchase_model_refresh(spark, folder).collect()
    again = top_items_for(load_model(saved[0]), spark.createDataFrame([(r.CustomerID,) for r in found], "CustomerID int"), 5)
    assert {tuple(r[:4]) for r in found} == {tuple(r) for r in again.collect()}
    shop = {r[0] for r in purchases.purchase_signals(spark, folder).select("CustomerID").distinct().collect()}
    assert all(r.new_customer == (r.CustomerID not in shop) for r in found)
    assert set(Counter(r.CustomerID for r in found).values()) == {5}


def test_backtest_equals_brute_force(spark):
    folder = scale_dir("sf0.01")
    rows = (purchases.retail_lines(spark, folder).where("Quantity > 0 AND CustomerID IS NOT NULL AND StockCode IS NOT NULL")
            .select("CustomerID", "StockCode", F.to_timestamp("InvoiceDate", "M/d/yyyy H:mm").alias("at")).collect())
    times = sorted(r["at"] for r in rows)
    cut = next(t for i, t in enumerate(times, 1) if i >= 0.8 * len(times))
    before, after = defaultdict(set), defaultdict(set)
    for r in rows:
        (before if r["at"] <= cut else after)[r["CustomerID"]].add(r["StockCode"])
    known = Counter(item for items in before.values() for item in items)
    best = sorted(known, key=lambda item: (-known[item], item))
    wanted = {c: {i for i in items - before[c] if i in known} for c, items in after.items() if c in before}
    found = shoppers.purchase_recommendation_backtest(spark, folder).collect()
    assert {r.CustomerID for r in found} == {c for c, items in wanted.items() if items}
    assert Counter(r.method for r in found) == dict.fromkeys(("model", "bestsellers"), len(found) // 2)
    for r in found:
        assert r.n_wanted == len(wanted[r.CustomerID]) and r.n_hits == len(wanted[r.CustomerID] & set(r["items"]))
        assert len(set(r["items"])) == 5 and not set(r["items"]) & before[r.CustomerID]
        if r.method == "bestsellers":
            assert r["items"] == [item for item in best if item not in before[r.CustomerID]][:5]
