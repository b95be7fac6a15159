"""Ranking of names in a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.session import stored

# Steps between two checkpoints, each of which also tests whether the scores are close enough.
STEPS = 4


def page_rank(links: DataFrame, names: DataFrame, damping: float = 0.85, tolerance: float = 0.0004,
              steps: int = STEPS) -> DataFrame:
    """The share of visits that each name gets from a walker along the links: ``name, score``.

    ``links`` has distinct ``source, target`` pairs of ``names``. With probability ``damping`` the walker
    follows a link of the current name; otherwise, or if it has none, any name is next.
    Scores add up to 1.

    As jumps go to all names alike, scores are in proportion to y = 1 + damping * (what
    links bring), which needs no look at the names without links. y is added up step by step.
    The smallest and largest ratio of two successive additions bound all that is still to come,
    so the steps end when the middle of the bounds is within ``tolerance`` of each score. Where names
    take turns, as in a circle of two, the ratios need not settle; then the steps end when an
    addition is below ``tolerance`` everywhere, which bounds the error as well.
    """
    degrees = links.groupBy("source").agg((F.lit(damping) / F.count(F.lit(1))).alias("weight"))
    weighted = stored(links.join(degrees, "source"), "page_rank")
    # Per name: the sum so far, the last addition and the one before.
    first = weighted.groupBy(F.col("target").alias("source")).agg(F.sum("weight").alias("added"))
    added = F.coalesce("added", F.lit(0.0))
    scores = (degrees.join(first, "source", "left")
              .select("source", (added + 1).alias("score"), added.alias("added"), F.lit(1.0).alias("before")))
    brought = lambda column, none: F.sum(F.col("weight") * F.coalesce(F.col(column), F.lit(none)))
    while True:
        for _ in range(steps):
            scores = (weighted.join(scores, "source", "left").groupBy(F.col("target").alias("source"))
                      .agg((brought("score", 1.0) + 1).alias("score"), brought("added", 0.0).alias("added"),
                           brought("before", 0.0).alias("before")))
        scores = stored(scores, "page_rank")
        ratio = F.col("added") / F.col("before")
        low, high, largest, most_added = scores.where("before > 0").agg(
            F.min(ratio), F.max(ratio), F.max(F.col("added") / F.col("score")), F.max("added")).first()
        if largest is None or most_added <= tolerance:
            rest = 0.0
            break
        if high < 1:
            least, most = low / (1 - low), high / (1 - high)
            if (most - least) / 2 * largest <= tolerance:
                rest = (least + most) / 2
                break
    found = stored(names.select("name").distinct().join(
        scores.select(F.col("source").alias("name"), (F.col("score") + F.col("added") * rest).alias("score")), "name", "left")
        .select("name", F.coalesce("score", F.lit(1.0)).alias("score")), "page_rank")
    total = found.agg(F.sum("score")).first()[0]
    return found.withColumn("score", F.col("score") / F.lit(total or 1.0))
