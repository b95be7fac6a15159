"""Customer and item reports, sessions and similar movies against SQL and brute force."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from tests.helpers import assert_same, duck, scale_dir
from tributary.operators.relational import profile
from tributary.plans import interactions, purchases, shoppers


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", [
    (shoppers, "items_bought_together"), (shoppers, "customer_value_scores")])
def test_report_equals_expected_sql(spark, module, name, folder_name):
    folder = scale_dir(folder_name)
    assert_same(getattr(module, name)(spark, folder), duck(folder), getattr(module, name.upper() + "_SQL"))


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_new_items_were_never_bought(spark, folder_name):
    folder = scale_dir(folder_name)
    found = defaultdict(list)
    for r in shoppers.purchase_recommendations_excluding_bought(spark, folder).orderBy("rank_no").collect():
        found[r["CustomerID"]].append(r)
    bought, train, items = defaultdict(set), set(), set()
    for r in purchases.purchase_split(spark, folder).collect():
        bought[r["CustomerID"]].add(r["StockCode"])
        if r["split"] == "train":
            train.add(r["CustomerID"])
            items.add(r["StockCode"])
    assert set(found) == {c for c in train if items - bought[c]}
    for customer, rows in found.items():
        new = [r["StockCode"] for r in rows]
        assert len(set(new)) == len(new) == min(5, len(items - bought[customer]))
        assert not bought[customer] & set(new) and set(new) <= items
        assert [r["rank_no"] for r in rows] == list(range(1, len(rows) + 1))
        ratings = [r["rating"] for r in rows]
        assert ratings == sorted(ratings, reverse=True)


def test_interactions_from_csv_equal_those_from_parquet(spark, tmp_path):
    # Made up for the test.
    lines = [("1", 7, 'a "big", red\ncup', 2, "3/2/2026 9:05", 1.5, 0, "X"), ("1", 8, None, -1, "3/2/2026 9:05", 1.5, 3, "X"),
             ("2", None, " cup ", 1, "3/2/2026 9:05", 1.5, 3, "X"), ("3", 9, "", 1, "3/2/2026 9:05", 1.5, 3, "X")]
    ratings = [(" 1 ", "5.0", "3.5", "0"), ("2", "x", "4", "0"), ("2", "5", "?", "0"), ("2", "6", None, "0")]
    tables = {"retail_sales": spark.createDataFrame(
        lines, "InvoiceNo string, StockCode long, Description string, Quantity long, InvoiceDate string, "
               "UnitPrice double, CustomerID long, Country string"),
        "movie_ratings": spark.createDataFrame(ratings, "userID string, movieId string, rating string, timestamp string")}
    for name, rows in tables.items():
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
        rows.write.option("header", True).option("escape", '"').csv(f"{tmp_path}/{name}.csv")
    found = [sorted(map(tuple, interactions.training_interactions(spark, str(tmp_path), fmt).collect()))
             for fmt in ("parquet", "csv")]
    assert found[0] == found[1] == [("movie", 1, 5, 3.5), ("purchase", 0, 7, 1.0), ("purchase", 3, 9, 1.0)]


def test_profile_of_several_columns(spark):
    df = spark.createDataFrame([(1, 2.5, "x"), (3, None, "y"), (None, None, "z")], "a int, b double, c string")
    assert [tuple(r) for r in profile(df, "a", "b").collect()] == [
        ("a", 2, 2.0, pytest.approx(2 ** 0.5), 1.0, 3.0), ("b", 1, 2.5, None, 2.5, 2.5)]
    assert tuple(profile(df, "a").first()) == (2, 2.0, pytest.approx(2 ** 0.5), 1, 3)
