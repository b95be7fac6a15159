"""Approximate answers stay within their bounds; splits keep their shares."""

from __future__ import annotations

import numpy as np

from tests.helpers import duck, scale_dir
from tributary.plans import  purchases, words


def test_daily_distinct_words_within_five_percent(spark):
    folder = scale_dir("sf0.01")
    exact = dict(duck(folder).execute(words._NORMALIZED_WORDS_SQL + """
        SELECT date_trunc('day', arrived_at), count(DISTINCT word) FROM words
        WHERE word <> '' GROUP BY 1""").fetchall())
    approx = {r.day_start: r.distinct_words
              for r in words.approx_distinct_words_daily(spark, folder).collect()}
    assert len(approx) == len(exact)
    for day, n in exact.items():
        assert abs(approx[day.replace(tzinfo=None)] - n) <= 0.05 * n


def _shares(df):
    n = df.count()
    return n, {r.split: r["count"] / n for r in df.groupBy("split").count().collect()}


def test_purchase_split_shares_and_stability(spark):
    folder = scale_dir("sf0.01")
    first = purchases.purchase_split(spark, folder)
    n, shares = _shares(first)
    assert n > 10_000
    for name, weight in zip(purchases.SPLIT_NAMES, purchases.SPLIT_WEIGHTS):
        assert abs(shares[name] - weight) <= 0.01
    again = purchases.purchase_split(spark, folder).repartition(5)
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0


def test_known_id_filter_matches_a_brute_force_filter(spark):
    folder = scale_dir("sf0.01")
    rows = purchases.purchase_split(spark, folder).collect()
    customers = {r.CustomerID for r in rows if r.split == "train"}
    items = {r.StockCode for r in rows if r.split == "train"}
    want = sorted((r.CustomerID, r.StockCode, r.purch) for r in rows
                  if r.split == "validation" and r.CustomerID in customers and r.StockCode in items)
    got = sorted(tuple(r) for r in purchases.known_id_filter(spark, folder).collect())
    assert got == want and len(got) > 0
