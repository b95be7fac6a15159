"""Recommendation operators around MLlib's ALS matrix factorisation.

Training, scoring and top-k ranking all run in MLlib's blocked, distributed
implementation; nothing here crosses users with items by hand or collects
ids to the driver. Splits are deterministic functions of the row content, so
a recomputed partition (after a lost executor) lands every row in the same
split again, whatever the partitioning of the input.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.session import shared_dir

SPLIT_RESOLUTION = 1_000_000


def split_column(columns: list[Column], weights: list[float], names: list[str],
                 seed: int = 42) -> Column:
    """Name of the split each row falls in, from a seeded hash of ``columns``.

    The hash is spread over [0, 1) and cut at the cumulative ``weights``, so
    shares approach the weights as rows grow and the same seed always gives
    the same assignment. Rows identical in every hashed column share a split.
    """
    total = float(sum(weights))
    u = F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(SPLIT_RESOLUTION)) / SPLIT_RESOLUTION
    expr = None
    edge = 0.0
    for weight, name in zip(weights[:-1], names[:-1]):
        edge += weight / total
        expr = F.when(u < edge, name) if expr is None else expr.when(u < edge, name)
    return expr.otherwise(names[-1]) if expr is not None else F.lit(names[-1])


def fit_explicit(ratings: DataFrame, user: str, item: str, rating: str, rank: int = 10,
                 max_iter: int = 5, reg: float = 0.1, seed: int = 42) -> ALSModel:
    """Factorise explicit star ratings; unseen ids get no prediction."""
    als = ALS(userCol=user, itemCol=item, ratingCol=rating, rank=rank, maxIter=max_iter,
              regParam=reg, coldStartStrategy="drop", seed=seed)
    return als.fit(ratings)


def fit_implicit(signals: DataFrame, user: str, item: str, strength: str, rank: int = 15,
                 max_iter: int = 15, reg: float = 0.1, alpha: float = 1.0,
                 seed: int = 42) -> ALSModel:
    """Factorise implicit feedback (Hu, Koren and Volinsky, 2008)."""
    als = ALS(userCol=user, itemCol=item, ratingCol=strength, rank=rank, maxIter=max_iter,
              regParam=reg, alpha=alpha, implicitPrefs=True, coldStartStrategy="drop",
              seed=seed)
    return als.fit(signals)


def rmse(predictions: DataFrame, label: str, prediction: str = "prediction") -> float | None:
    """Root mean squared error, ignoring NaN predictions."""
    p = F.col(prediction)
    row = (predictions.where(~F.isnan(p) & p.isNotNull())
           .agg(F.sqrt(F.avg(F.pow(F.col(label) - p, 2))).alias("rmse")).first())
    return None if row is None else row["rmse"]


def keep_known_ids(df: DataFrame, train: DataFrame, user: str, item: str) -> DataFrame:
    """Rows whose user and item both occur in ``train`` (not necessarily together).

    Two semi joins against the distinct training ids, rather than id lists
    collected to the driver.
    """
    users = train.select(user).distinct()
    items = train.select(item).distinct()
    return df.join(users, user, "left_semi").join(items, item, "left_semi").select(*df.columns)


def flatten_recommendations(recs: DataFrame, key: str, target: str,
                            rank_name: str = "rank_no") -> DataFrame:
    """One row per recommended entry: (key, rank 1.., target id, score)."""
    exploded = recs.select(key, F.posexplode("recommendations").alias("_pos", "_rec"))
    return exploded.select(key, (F.col("_pos") + 1).cast("int").alias(rank_name),
                           F.col(f"_rec.{target}").alias(target),
                           F.col("_rec.rating").alias("rating"))


def top_items_per_user(model: ALSModel, k: int) -> DataFrame:
    """Top ``k`` items for every user of the model, flattened."""
    return flatten_recommendations(model.recommendForAllUsers(k), model.getUserCol(),
                                   model.getItemCol())


def top_users_per_item(model: ALSModel, k: int) -> DataFrame:
    """Top ``k`` users for every item of the model, flattened."""
    return flatten_recommendations(model.recommendForAllItems(k), model.getItemCol(),
                                   model.getUserCol())


def top_items_for(model: ALSModel, users: DataFrame, k: int) -> DataFrame:
    """Top ``k`` items for the given users; repeats collapse, unknown ids give nothing."""
    user = model.getUserCol()
    subset = users.select(user).where(F.col(user).isNotNull()).distinct()
    return flatten_recommendations(model.recommendForUserSubset(subset, k), user,
                                   model.getItemCol())


def label_recommendations(recs: DataFrame, catalogue: DataFrame, item: str, label: str,
                          user: str | None = None, user_value=None,
                          distinct_catalogue: bool = False) -> DataFrame:
    """Join recommendations to the distinct (item, label) pairs of a catalogue.

    The catalogue is de-duplicated before the join (unless the caller says
    it already is, with ``distinct_catalogue``), so an item with two labels
    gives two rows and repeated catalogue rows give none extra; with
    ``user`` only that user's rows are kept.
    """
    labels = catalogue.select(F.col(item).alias("_item"), label)
    if not distinct_catalogue:
        labels = labels.distinct()
    if user is not None:
        recs = recs.where(F.col(user) == F.lit(user_value))
    joined = recs.join(labels, recs[item] == labels["_item"]).drop("_item")
    return joined.distinct()


def model_path(spark, name: str) -> str:
    """A new versioned folder for a model under the shared folder."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/tributary/models/{name}/v{stamp}-{uuid.uuid4().hex[:8]}"


def save_model(model: ALSModel, path: str) -> str:
    """Save to ``path``; an existing path is never overwritten."""
    model.save(path)
    return path


def load_model(path: str) -> ALSModel:
    """Load a saved model; its factors, and so its scores, are those saved."""
    return ALSModel.load(path)
