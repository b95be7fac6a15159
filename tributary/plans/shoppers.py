"""What shop lines tell about customers and items beside the purchase model.

Items bought together serve visitors whom the model doesn't know, value scores
choose whom to write to, and new-item lists leave out what a customer has.
"""

from __future__ import annotations

from functools import partial, reduce
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.operators.pairs import pairs_within
from tributary.operators.ranking import global_row_number, top_partners
from tributary.operators.recommend import fit_implicit, top_items_for
from tributary.plans.purchases import IMPLICIT, retail_lines, split_signals
from tributary.session import stored

# Other items listed for an item, new items listed for a customer.
TOGETHER_TOP_K = 3
NEW_ITEMS_TOP_K = 5
# Value scores run from 1 to this.
SCORES = 5


def items_bought_together(spark: SparkSession, folder: str, k: int = TOGETHER_TOP_K) -> DataFrame:
    """For every item, the ``k`` items that share most invoices with it, and their lift.

    A basket is the set of items bought on one invoice. Pairs are counted before
    the shuffle and once for both directions.
    """
    baskets = (retail_lines(spark, folder).where("Quantity > 0 AND StockCode IS NOT NULL")
               .select("InvoiceNo", "StockCode").distinct())
    pairs = (pairs_within(baskets, "InvoiceNo", "StockCode").groupBy("a", "b")
             .agg(F.count(F.lit(1)).alias("n_baskets")))
    best = top_partners(pairs, "n_baskets", k)
    own = baskets.groupBy("StockCode").agg(F.count(F.lit(1)).alias("n"))
    total = baskets.agg(F.countDistinct("InvoiceNo")).scalar()
    lift = F.col("n_baskets").cast("double") * total / (F.col("n_a").cast("double") * F.col("n_b"))
    return (best.join(own.select(F.col("StockCode").alias("a"), F.col("n").alias("n_a")), "a")
            .join(own.select(F.col("StockCode").alias("b"), F.col("n").alias("n_b")), "b")
            .select(F.col("a").alias("StockCode"), "rank_no", F.col("b").alias("also_bought"),
                    "n_baskets", lift.alias("lift")))


def _score(customers: DataFrame, measure: Column, total: int) -> Column:
    """1 plus the whole part of SCORES times the share of customers with a smaller measure.

    A customer reaches the next score by exceeding the value at a fixed place of
    the sorted customers, so only SCORES - 1 values are fetched.
    """
    places = [-(-step * total // SCORES) for step in range(1, SCORES)]
    ranked = global_row_number(customers.select("CustomerID", measure.alias("_measure")),
                               [F.col("_measure").asc_nulls_first(), F.col("CustomerID").asc()])
    cuts = {r["rank_no"]: r["_measure"] for r in ranked.where(F.col("rank_no").isin(places)).collect()}
    passed = [measure.isNotNull() if cuts[p] is None else F.coalesce(measure > F.lit(cuts[p]), F.lit(False))
              for p in places if p in cuts]
    return reduce(lambda x, y: x + y.cast("int"), passed, F.lit(1))


def customer_value_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Customers scored from 1 to 5 on how recently, how often and for how much they bought.

    Revenue counts cancellations against purchases; customers without a purchase
    have no row, and equal values get equal scores.
    """
    bought = F.col("Quantity") > 0
    # The zone is part of the text, so the session's own doesn't matter.
    bought_at = F.try_to_timestamp(F.concat("InvoiceDate", F.lit(" UTC")), F.lit("M/d/yyyy H:mm VV"))
    price = F.coalesce(F.col("UnitPrice").cast("string").try_cast("decimal(38,2)"), F.lit(0))
    customers = (retail_lines(spark, folder).where("CustomerID IS NOT NULL").groupBy("CustomerID")
                 .agg(F.max(F.when(bought, bought_at)).alias("last_purchase"),
                      F.countDistinct(F.when(bought, F.col("InvoiceNo"))).alias("n_invoices"),
                      F.sum(F.col("Quantity") * price).cast("decimal(38,2)").alias("revenue"))
                 .where("n_invoices > 0").checkpoint())
    total = customers.count()
    return customers.select("*", _score(customers, F.unix_micros("last_purchase"), total).alias("recency"),
                            _score(customers, F.col("n_invoices"), total).alias("frequency"),
                            _score(customers, F.col("revenue"), total).alias("monetary"))


def _whole_ids(lines: DataFrame) -> DataFrame:
    """Rows with customer and item ids as the 32-bit integers that the model takes."""
    fits = " AND ".join(f"{c} BETWEEN -2147483648 AND 2147483647" for c in ("CustomerID", "StockCode"))
    return lines.where(fits).withColumn("CustomerID", F.col("CustomerID").cast("int")) \
        .withColumn("StockCode", F.col("StockCode").cast("int"))


def best_new_items(best: Callable[[DataFrame, int], DataFrame], bought: DataFrame, k: int) -> DataFrame:
    """For each customer, the ``k`` best items that aren't among the distinct pairs ``bought``.

    ``best(customers, n)`` lists their n best items with ``rank_no``. Whoever bought n items is sure to find
    ``k`` new ones among the best n + k. So customers are served in groups of similar n, and
    the lists in between grow with the purchases rather than with customers times items.
    """
    sizes = bought.groupBy("CustomerID").agg(F.ceil(F.log2(F.count(F.lit(1)))).cast("int").alias("size")).checkpoint()
    groups = sorted(r["size"] for r in sizes.select("size").distinct().collect())  # a few dozen at most
    empty = bought.limit(0).select("CustomerID", F.lit(0).alias("rank_no"), "StockCode", F.lit(0.0).cast("float").alias("rating"))
    lists = reduce(DataFrame.union, [best(sizes.where(F.col("size") == size), 2 ** size + k) for size in groups] or [empty])
    order = Window.partitionBy("CustomerID").orderBy("rank_no")
    return (lists.join(bought, ["CustomerID", "StockCode"], "left_anti")
            .withColumn("rank_no", F.row_number().over(order)).where(F.col("rank_no") <= k)
            .select("CustomerID", "rank_no", "StockCode", "rating"))


def purchase_recommendations_excluding_bought(spark: SparkSession, folder: str,
                                              k: int = NEW_ITEMS_TOP_K) -> DataFrame:
    """The ``k`` best items of the purchase model that a customer hasn't bought yet."""
    signals = _whole_ids(split_signals(retail_lines(spark, folder)))
    model = fit_implicit(signals.where("split = 'train'"), "CustomerID", "StockCode", "purch", **IMPLICIT)
    bought = signals.select("CustomerID", "StockCode").distinct().checkpoint()
    return best_new_items(partial(top_items_for, model), bought, k)


def purchase_recommendation_backtest(spark: SparkSession, folder: str, k: int = NEW_ITEMS_TOP_K,
                                     share: float = 0.8) -> DataFrame:
    """What customers bought later against what they would have been recommended before.

    The earliest ``share`` of the purchases trains the model. Every customer who later bought something
    new from the known catalogue gets ``k`` items from the model and ``k`` bestsellers, new ones
    both times. ``n_wanted`` counts what the customer went on to buy and ``n_hits`` how many of those
    were listed. Prints the share of customers with a hit for each method.
    """
    bought_at = F.try_to_timestamp(F.concat("InvoiceDate", F.lit(" UTC")), F.lit("M/d/yyyy H:mm VV"))
    purchases = stored(_whole_ids(retail_lines(spark, folder).where("Quantity > 0"))
                       .select("CustomerID", "StockCode", bought_at.alias("at")).where("at IS NOT NULL"), "backtest")
    until = F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY unix_micros(at))")
    cut = purchases.agg(until).first()[0]
    earlier = F.unix_micros("at") <= F.lit(cut)
    strengths = stored(purchases.where(earlier).groupBy("CustomerID", "StockCode")
                       .agg(F.count(F.lit(1)).cast("float").alias("purch")), "backtest")
    bought = strengths.select("CustomerID", "StockCode")
    wanted = (purchases.where(~earlier).select("CustomerID", "StockCode").distinct()
              .join(bought, ["CustomerID", "StockCode"], "left_anti")
              .join(bought.select("CustomerID").distinct(), "CustomerID", "left_semi")
              .join(bought.select("StockCode").distinct(), "StockCode", "left_semi"))
    wanted = stored(wanted.groupBy("CustomerID").agg(F.collect_set("StockCode").alias("wanted")), "backtest")
    theirs = stored(bought.join(wanted, "CustomerID", "left_semi"), "backtest")

    popular = bought.groupBy("StockCode").agg(F.count(F.lit(1)).alias("n"))

    def bestsellers(customers: DataFrame, n: int) -> DataFrame:
        # Everyone in a group gets the same n items, as one list.
        top = popular.orderBy(F.desc("n"), "StockCode").limit(n).agg(
            F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("n"), "StockCode"))).alias("top"))
        return customers.join(F.broadcast(top)).select("CustomerID", F.posexplode("top").alias("at", "item")).select(
            "CustomerID", (F.col("at") + 1).alias("rank_no"), "item.StockCode", (-F.col("item.n")).cast("float").alias("rating"))

    methods = {"bestsellers": bestsellers}
    if not strengths.isEmpty():
        methods["model"] = partial(top_items_for, fit_implicit(strengths, "CustomerID", "StockCode", "purch", **IMPLICIT))
    listed = reduce(DataFrame.union, [best_new_items(best, theirs, k).withColumn("method", F.lit(name))
                                      for name, best in methods.items()])
    items = listed.groupBy("method", "CustomerID").agg(
        F.sort_array(F.collect_list(F.struct("rank_no", "StockCode"))).getField("StockCode").alias("items"))
    every = wanted.withColumn("method", F.explode(F.array(*map(F.lit, methods))))
    found = F.coalesce("items", F.array().cast("array<int>"))
    result = stored(every.join(items, ["method", "CustomerID"], "left").select(
        "method", "CustomerID", found.alias("items"), F.size("wanted").alias("n_wanted"),
        F.size(F.array_intersect(found, "wanted")).alias("n_hits")), "backtest")
    for row in result.groupBy("method").agg(F.avg((F.col("n_hits") > 0).cast("int")).alias("hit")).orderBy("method").collect():
        print(f"{row['method']}: {row['hit']:.1%} of customers bought a listed item")
    return result


# --- expected-result SQL (DuckDB, one view per table) ------------------------------

ITEMS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (SELECT DISTINCT InvoiceNo, StockCode FROM retail_sales
                 WHERE Quantity > 0 AND StockCode IS NOT NULL),
own AS (SELECT StockCode, count(*) AS n FROM baskets GROUP BY ALL),
pairs AS (SELECT a.StockCode, b.StockCode AS also_bought, count(*) AS n_baskets
          FROM baskets a JOIN baskets b ON a.InvoiceNo = b.InvoiceNo AND a.StockCode <> b.StockCode
          GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY StockCode
                     ORDER BY n_baskets DESC, also_bought) AS INTEGER) AS rank_no FROM pairs)
SELECT r.StockCode, rank_no, also_bought, n_baskets,
       CAST(n_baskets AS DOUBLE) * (SELECT count(DISTINCT InvoiceNo) FROM baskets)
       / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM ranked r JOIN own x ON x.StockCode = r.StockCode JOIN own y ON y.StockCode = also_bought
WHERE rank_no <= 3
"""

CUSTOMER_VALUE_SCORES_SQL = """
WITH customers AS (
  SELECT CustomerID,
         max(try_strptime(InvoiceDate, '%m/%d/%Y %H:%M')) FILTER (Quantity > 0) AS last_purchase,
         count(DISTINCT InvoiceNo) FILTER (Quantity > 0) AS n_invoices,
         CAST(sum(Quantity * CASE WHEN isfinite(UnitPrice)
              THEN CAST(CAST(UnitPrice AS VARCHAR) AS DECIMAL(18,2)) ELSE 0 END) AS DECIMAL(38,2)) AS revenue
  FROM retail_sales WHERE CustomerID IS NOT NULL GROUP BY CustomerID
  HAVING count(*) FILTER (Quantity > 0) > 0)
SELECT *,
  CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS recency,
  CAST(1 + 5 * (rank() OVER (ORDER BY n_invoices) - 1) // count(*) OVER () AS INTEGER) AS frequency,
  CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INTEGER) AS monetary
FROM customers
"""
