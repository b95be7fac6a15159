"""Training interactions of both recommenders in one table, from Parquet or CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.plans.movies import clean, raw_ratings
from tributary.plans.purchases import retail_lines, signals_of


def training_interactions(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """``model, user_id, item_id, strength``: a row per purchase line and per usable rating."""
    def named(rows: DataFrame, model: str, user: str, item: str, strength: str) -> DataFrame:
        return rows.select(F.lit(model).alias("model"), F.col(user).cast("long").alias("user_id"),
                           F.col(item).cast("long").alias("item_id"), F.col(strength).cast("float").alias("strength"))

    purchases = signals_of(retail_lines(spark, folder, fmt))
    ratings = clean(raw_ratings(spark, folder, fmt))
    return named(purchases, "purchase", "CustomerID", "StockCode", "purch").union(
        named(ratings, "movie", "userID", "movieId", "rating"))
