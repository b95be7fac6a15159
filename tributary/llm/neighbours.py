"""Nearest vectors by counting collisions on sorted projections.

Every vector is projected on a number of random lines. For each line the
projections are kept sorted, and a query looks at a window around its own
projection. All windows change together from one radius to the next (virtual
rehashing: no table is built per radius). A vector that falls into the windows of
enough lines collides often enough to be a candidate, and its true distance is
computed. The search of a query ends at the smallest radius whose windows cover its
k-th distance.

Vectors are dealt into blocks of bounded size, and queries into blocks of their own;
each pair of blocks is one small search, and the best of all are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.columns import read

# Vectors in a block, least number of blocks, and queries in a block.
BLOCK, LEAST_BLOCKS, QUERY_BLOCK = 4096, 32, 1024

LINES = 48
# Share of the lines on which a candidate must collide.
COLLISIONS = 0.7
# Half the width of a window at radius 1, and the growth of the radius.
HALF_WINDOW, GROWTH = 1.2, 1.3

FOUND = "query_id long, vec_id long, score double"


def usable(vector: Column) -> Column:
    """Whether a vector has finite numbers only and one that isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class Projections:
    """Sorted projections of one block of vectors, to search for the ``k`` nearest."""

    def __init__(self, vectors: np.ndarray, k: int, lines: int = LINES):
        self.vectors, self.k = vectors, k
        self.directions = np.random.default_rng(vectors.shape[1]).normal(size=(vectors.shape[1], lines))
        projected = vectors @ self.directions
        order = np.argsort(projected, axis=0, kind="stable")
        ordered = np.take_along_axis(projected, order, axis=0)
        self.low, self.spread = ordered[0], np.maximum(ordered[-1] - ordered[0], 1e-300)
        # Line i lies between 2i and 2i + 1, so one array holds all lines in order.
        self.places = 2.0 * np.arange(lines)
        self.sorted = ((ordered - self.low) / self.spread + self.places).ravel("F")
        # The vector of each entry, so that a window is one piece of this array.
        self.rows = order.ravel("F")
        # The first radius is about where a window holds k vectors.
        self.radii = [float(np.median(self.spread)) * k / len(vectors) / (2 * HALF_WINDOW)]
        self.step = 0

    def _rank(self, at: np.ndarray, side: str) -> list[int]:
        """How many entries of all lines lie before each line's entry in ``at``."""
        inside = np.clip((at - self.low) / self.spread, -0.5, 1.5) + self.places
        return np.searchsorted(self.sorted, inside, side).tolist()

    def search(self, query: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of about the ``k`` nearest vectors with their distances; rows in ``own`` don't count."""
        n, lines = len(self.vectors), len(self.places)
        want, need = min(self.k, n - len(own)), int(COLLISIONS * lines)
        if not want:
            return np.zeros(0, np.int64), np.zeros(0)
        centre, distance = query @ self.directions, np.full(n, np.inf)

        def candidates(step: int) -> np.ndarray | None:
            """The candidates at a radius if the search may end there."""
            while len(self.radii) <= step:
                self.radii.append(self.radii[-1] * GROWTH)
            half = HALF_WINDOW * self.radii[step]
            windows = zip(self._rank(centre - half, "left"), self._rank(centre + half, "right"), strict=True)
            inside = np.concatenate([self.rows[a:b] for a, b in windows])
            hits = np.bincount(inside, minlength=n)
            hits[own] = 0
            found = np.flatnonzero(hits >= need)
            fresh = found[np.isinf(distance[found])]
            apart = self.vectors.take(fresh, axis=0)
            apart -= query
            apart *= apart
            distance[fresh] = np.sqrt(apart.sum(axis=1))
            near = np.count_nonzero(distance[found] <= self.radii[step])
            if near < want and len(inside) < n * lines:
                return None
            return found[np.isfinite(distance[found])]

        # The first radius that suffices is the result. Queries end at much the same one,
        # so each begins where the one before ended.
        found = candidates(self.step)
        if found is None:
            while found is None:
                self.step += 1
                found = candidates(self.step)
        else:
            while self.step and (fewer := candidates(self.step - 1)) is not None:
                self.step, found = self.step - 1, fewer
        return found, distance[found]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries``, by Euclidean distance.

    Returns ``query_id, rank, vec_id, score``: nearest first, ties by smaller id,
    the score being the exact distance in double precision. A query doesn't find
    the row with its own id. Vectors that are null, all zero or hold a null or
    a number that isn't finite take no part; vectors are only compared with others
    of the same length. With fewer than ``k`` candidates, all are returned.
    Other columns are ignored.
    """
    def clean(df: DataFrame) -> DataFrame:
        return (df.where(usable(F.col(vector_col)))
                .select(F.col(id_col).cast("long").alias("id"),
                        F.col(vector_col).cast("array<double>").alias("vector"), F.size(vector_col).alias("size")))

    rows, asked = clean(vectors), clean(queries)
    blocks = max(LEAST_BLOCKS, -(-rows.count() // BLOCK))
    groups = max(1, -(-asked.count() // QUERY_BLOCK))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = rows.select("*", dealt(blocks).alias("block")).select("*", every(groups).alias("queries"))
    asked = asked.select("*", dealt(groups).alias("queries")).select("*", every(blocks).alias("block"))
    key = ["size", "block", "queries"]

    def search(block: pa.Table, questions: pa.Table) -> pa.Table:
        result = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(block) and len(questions):
            ids, width = block["id"].to_numpy(), block["size"][0].as_py()
            matrix = lambda t: t["vector"].combine_chunks().flatten().to_numpy().reshape(-1, width)
            projections = Projections(matrix(block), k)
            for query_id, query in zip(questions["id"].to_pylist(), matrix(questions), strict=True):
                found, distance = projections.search(query, np.flatnonzero(ids == query_id))
                best = np.lexsort((ids[found], distance))[:k]
                result.append((np.full(len(best), query_id), ids[found][best], distance[best]))
        query_ids, found, scores = map(np.concatenate, zip(*result, strict=True))
        return pa.table({"query_id": query_ids, "vec_id": found, "score": scores})

    found = rows.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(search, FOUND)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = read(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
