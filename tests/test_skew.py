"""Operators stay exact when one key holds a third of the rows (built here)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from tributary.operators.relational import enrich, salted_join
from tributary.sources.topics import drop_redeliveries

T0 = dt.datetime(2026, 3, 2)


def _hot_rows(n=3000):
    """Made-up events: customer 'hot' has a third of them."""
    return [("hot" if i % 3 == 0 else f"c{i % 50}", i, float(i % 7)) for i in range(n)]


def test_salted_join_with_a_hot_key_matches_the_plain_join(spark):
    facts = spark.createDataFrame(_hot_rows(), "k string, id int, v double")
    dim = spark.createDataFrame([("hot", "A"), ("hot", "B"), ("c1", "C")] +
                                [(f"c{i}", "D") for i in range(2, 40)], "k string, seg string")
    plain = sorted(tuple(r) for r in facts.join(dim, "k").collect())
    salted = sorted(tuple(r) for r in salted_join(facts, dim, "k", buckets=5).collect())
    assert salted == plain
    # The hot key matches both of its profile rows.
    assert sum(1 for r in salted if r[0] == "hot") == 2 * 1000


def test_batch_enrich_leaves_the_strategy_to_the_optimizer(spark):
    facts = spark.createDataFrame(_hot_rows(300), "k string, id int, v double")
    dim = spark.createDataFrame([("hot", "A")], "k string, seg string")
    assert enrich(facts, dim, "k").count() == 100


def test_first_delivery_of_a_message_sent_very_often(spark):
    rows = [("t", i % 4, i, T0, 0, b"k", b"same") for i in range(900)] + \
           [("t", 1, 10_000 + i, T0, 0, bytes([i % 256]), b"v%d" % i) for i in range(300)]
    kept = drop_redeliveries(spark.createDataFrame(
        rows, "topic string, partition int, offset bigint, timestamp timestamp, "
              "timestampType int, key binary, value binary"))
    hot = kept.where(F.col("value") == F.lit(b"same")).collect()
    assert [(r.partition, r.offset) for r in hot] == [(0, 0)]
    assert kept.count() == 1 + 300
