"""Purchase recommendations, batch side: from shop lines to a trained model.

Retail lines become implicit purchase signals, are split into test,
validation and train sets, and train an implicit-feedback ALS model that is
evaluated, compared across settings and saved. Serving the model from the
purchase change feed is in ``tributary.plans.purchase_feed``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.recommend import (fit_implicit, keep_known_ids, model_path, rmse,
                                           save_model, split_column, top_items_per_user)
from tributary.operators.quality import QUARANTINE, read_outcome, write_outcomes
from tributary.operators.relational import profile
from tributary.session import new_run_dir
from tributary.sources.files import read_table

# Test/validation/train shares of the purchase signals, and the split seed.
SPLIT_WEIGHTS = (0.1, 0.1, 0.8)
SPLIT_NAMES = ("test", "validation", "train")
SPLIT_SEED = 42
# Implicit model settings: factor rank, iterations, regularisation, confidence.
IMPLICIT = {"rank": 15, "max_iter": 15, "reg": 0.1, "alpha": 1.0}
# (rank, iterations) settings compared on the validation split.
SELECTION_GRID = ((10, 15), (10, 3), (15, 15))
# Items listed per customer after training.
TRAIN_TOP_K = 3



def retail_lines(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """Shop lines with the fixed typed schema; descriptions may hold line breaks."""
    return read_table(spark, folder, "retail_sales", fmt=fmt, line_breaks=True)


def is_purchase(drop_zero_ids: bool = False) -> Column:
    """A line usable as a purchase: positive quantity, customer and stock code present.

    Id 0 is a real customer and item by default; ``drop_zero_ids`` treats it
    as missing.
    """
    cond = ((F.col("Quantity") > 0) & F.col("CustomerID").isNotNull()
            & F.col("StockCode").isNotNull())
    if drop_zero_ids:
        cond = cond & (F.col("CustomerID") != 0) & (F.col("StockCode") != 0)
    return cond


def signals_of(lines: DataFrame, drop_zero_ids: bool = False) -> DataFrame:
    """(CustomerID, StockCode, purch = 1) per purchase line; repeats stay."""
    return lines.where(is_purchase(drop_zero_ids)).select(
        "CustomerID", "StockCode", F.lit(1).cast("int").alias("purch"))


def purchase_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Implicit purchase signals from the shop lines, read with their typed schema."""
    return signals_of(retail_lines(spark, folder))


def quarantine_reason() -> Column:
    """First reason a line is unusable as a purchase, or NULL."""
    return (F.when(F.col("CustomerID").isNull(), "no_customer")
            .when(F.col("StockCode").isNull(), "no_stock_code")
            .when(F.col("Quantity") <= 0, "not_positive"))


def retail_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write usable lines and failing ones, with their reason, in one pass
    (``<run>/checked/outcome=valid`` and ``outcome=quarantine``); return the
    quarantined lines."""
    run = new_run_dir(spark, "retail_line_quarantine")
    checked = retail_lines(spark, folder).withColumn("reason", quarantine_reason())
    write_outcomes(checked, F.col("reason").isNull(), f"{run}/checked")
    return read_outcome(spark, f"{run}/checked", QUARANTINE, checked.schema)


def split_signals(lines: DataFrame, weights=SPLIT_WEIGHTS, names=SPLIT_NAMES,
                  seed: int = SPLIT_SEED) -> DataFrame:
    """Purchase signals with ``split``, hashed from the whole source line."""
    purchases = lines.where(is_purchase())
    split = split_column([F.col(c) for c in lines.columns], list(weights), list(names), seed)
    return purchases.select("CustomerID", "StockCode", F.lit(1).cast("int").alias("purch"),
                            split.alias("split"))


def purchase_split(spark: SparkSession, folder: str, weights=SPLIT_WEIGHTS,
                   seed: int = SPLIT_SEED) -> DataFrame:
    """Signals assigned to test, validation and train (10/10/80 by default)."""
    return split_signals(retail_lines(spark, folder), weights, SPLIT_NAMES, seed)


def distinct_purchasers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customers among the signals, with their number of signal rows."""
    return purchase_signals(spark, folder).groupBy("CustomerID") \
        .agg(F.count(F.lit(1)).alias("n_lines"))


def catalogue_of(lines: DataFrame) -> DataFrame:
    """Distinct (StockCode, Description) over purchase lines, used as labels."""
    return lines.where(is_purchase()).select("StockCode", "Description").distinct()


def item_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Each stock code's distinct descriptions among purchase lines."""
    return catalogue_of(retail_lines(spark, folder))


def known_validation(splits: DataFrame) -> DataFrame:
    """Validation rows whose customer and item both occur in the train split."""
    train = splits.where(F.col("split") == "train")
    validation = splits.where(F.col("split") == "validation")
    return keep_known_ids(validation, train, "CustomerID", "StockCode") \
        .select("CustomerID", "StockCode", "purch")


def known_id_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Validation signals whose customer and item both occur in training."""
    return known_validation(purchase_split(spark, folder))


def product_sales_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Net quantity, lines and distinct invoices per stock code."""
    return (retail_lines(spark, folder).where(F.col("StockCode").isNotNull())
            .groupBy("StockCode")
            .agg(F.sum("Quantity").alias("net_quantity"), F.count(F.lit(1)).alias("n_lines"),
                 F.countDistinct("InvoiceNo").alias("n_invoices")))


# --- implicit model -----------------------------------------------------------------

class PurchaseTraining:
    """Persisted splits and the models trained on them, for one input folder.

    The splits are persisted once before training, because ALS and every
    evaluation read them again. Models are fitted at most once per setting.
    """

    def __init__(self, spark: SparkSession, folder: str, seed: int = SPLIT_SEED):
        self.spark = spark
        # Ids stay as read: ALS checks that they fit 32-bit integers and stops
        # with an error otherwise, rather than training on fewer rows.
        signals = split_signals(retail_lines(spark, folder), seed=seed)
        self.splits = signals.persist(StorageLevel.MEMORY_AND_DISK)
        self.train = self.splits.where(F.col("split") == "train").drop("split")
        self.validation = known_validation(self.splits)
        self._models: dict[tuple, ALSModel] = {}

    def release(self) -> None:
        """Drop the persisted splits; results that still need them read the table again."""
        self.splits.unpersist()

    def model(self, rank: int = 15, max_iter: int = 15, reg: float = 0.1,
              alpha: float = 1.0) -> ALSModel:
        key = (rank, max_iter, reg, alpha)
        if key not in self._models:
            self._models[key] = fit_implicit(self.train, "CustomerID", "StockCode", "purch",
                                             rank=rank, max_iter=max_iter, reg=reg, alpha=alpha)
        return self._models[key]

    def validation_rmse(self, model: ALSModel) -> float | None:
        return rmse(model.transform(self.validation), "purch")

    def split_rmse(self, model: ALSModel, name: str) -> float | None:
        """Error on the known-id rows of split ``name`` ("train", "validation", "test")."""
        rows = self.splits.where(F.col("split") == name).drop("split")
        known = keep_known_ids(rows, self.train, "CustomerID", "StockCode")
        return rmse(model.transform(known), "purch")


def purchase_model_training(spark: SparkSession, folder: str) -> DataFrame:
    """Train the implicit model, print its validation error, save it and return the
    top three items for every training customer."""
    training = PurchaseTraining(spark, folder)
    model = training.model(**IMPLICIT)
    print("purchase model validation RMSE on known ids:", training.validation_rmse(model))
    training.release()
    save_model(model, model_path(spark, "purchase"))
    return top_items_per_user(model, TRAIN_TOP_K).select(
        "CustomerID", "rank_no", "StockCode", "rating")


def purchase_model_selection(spark: SparkSession, folder: str, grid=SELECTION_GRID,
                             parallelism: int = 3) -> DataFrame:
    """Validation RMSE per (rank, iterations); the lowest error is chosen.

    Up to ``parallelism`` settings are fitted at once, each from its own
    thread, as model tuning in MLlib does; the fits share the persisted
    splits and the cluster's task slots.
    """
    training = PurchaseTraining(spark, folder)

    def score(setting):
        rank, it = setting
        return rank, it, training.validation_rmse(training.model(rank, it))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        scores = list(pool.map(score, grid))
    training.release()
    valid = [s for s in scores if s[2] is not None]
    best = min(valid, key=lambda s: s[2]) if valid else None
    rows = [(r, i, e, best is not None and (r, i) == best[:2]) for r, i, e in scores]
    return spark.createDataFrame(rows, "rank int, max_iter int, validation_rmse double, "
                                       "chosen boolean")


def purchase_residual_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of |purch - prediction| on validation."""
    training = PurchaseTraining(spark, folder)
    scored = training.model(**IMPLICIT).transform(training.validation)
    training.release()
    errors = scored.where(~F.isnan("prediction")).select(
        F.abs(F.col("purch") - F.col("prediction")).cast("double").alias("error"))
    return profile(errors, "error")


# --- expected-result SQL (DuckDB, one view per table) ------------------------------

PURCHASE_SIGNALS_SQL = """
SELECT CustomerID, StockCode, CAST(1 AS INTEGER) AS purch FROM retail_sales
WHERE Quantity > 0 AND CustomerID IS NOT NULL AND StockCode IS NOT NULL
"""

RETAIL_LINE_QUARANTINE_SQL = """
SELECT *, CASE WHEN CustomerID IS NULL THEN 'no_customer' WHEN StockCode IS NULL
               THEN 'no_stock_code' ELSE 'not_positive' END AS reason
FROM retail_sales WHERE CustomerID IS NULL OR StockCode IS NULL OR Quantity <= 0
"""

DISTINCT_PURCHASERS_SQL = """
SELECT CustomerID, count(*) AS n_lines FROM retail_sales
WHERE Quantity > 0 AND CustomerID IS NOT NULL AND StockCode IS NOT NULL GROUP BY CustomerID
"""

ITEM_DESCRIPTIONS_SQL = """
SELECT DISTINCT StockCode, Description FROM retail_sales
WHERE Quantity > 0 AND CustomerID IS NOT NULL AND StockCode IS NOT NULL
"""

PRODUCT_SALES_TOTALS_SQL = """
SELECT StockCode, CAST(sum(Quantity) AS BIGINT) AS net_quantity, count(*) AS n_lines,
       count(DISTINCT InvoiceNo) AS n_invoices
FROM retail_sales WHERE StockCode IS NOT NULL GROUP BY StockCode
"""
