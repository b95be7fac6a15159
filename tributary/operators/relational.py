"""Relational operators: enrichment, projections, grouped totals and profiles.

Every operator takes and returns a DataFrame and works the same on batch and
streaming input. None of them collects rows to the driver.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tasks over which one hot key of a stream is spread, and so copies made of a large
# static side. It doesn't grow with the cluster, or every batch would shuffle more copies.
SALT_BUCKETS = 8


_FIXED_WIDTH = {"boolean": 1, "tinyint": 1, "smallint": 2, "int": 4, "float": 4, "date": 4}
_VARIABLE = ("string", "binary")


def estimated_bytes(df: DataFrame) -> int:
    """In-memory size of a static table, for the broadcast decision.

    One aggregate pass: the row count times the fixed-width columns, plus the
    actual bytes of its text and binary columns, plus a per-row overhead.
    """
    fixed = 16
    variable = []
    for field in df.schema.fields:
        name = field.dataType.simpleString()
        if name in _VARIABLE:
            variable.append(F.coalesce(F.sum(F.octet_length(F.col(field.name))), F.lit(0)))
        else:
            fixed += _FIXED_WIDTH.get(name, 8)
    row = df.agg(F.count(F.lit(1)), *variable).first()
    return int(row[0]) * fixed + sum(int(v) for v in row[1:])


def salted_join(stream: DataFrame, dimension: DataFrame, on: str,
                buckets: int = SALT_BUCKETS) -> DataFrame:
    """Inner join that spreads every key of ``stream`` over ``buckets`` tasks.

    Each stream row gets a salt from a hash of its own content (stable when a
    task is retried) and the dimension is copied once per salt, so a key
    holding a third of the stream is joined by ``buckets`` tasks instead of
    one. Every stream row still meets each matching dimension row once.

    The copies are shuffled and merged. Left to itself, the optimizer may judge the
    dimension by its compressed files and collect all copies on the driver to broadcast them.
    """
    salted = stream.withColumn("_salt", F.pmod(F.xxhash64(*stream.columns), F.lit(buckets)))
    copies = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long"))))
    return salted.join(copies.hint("merge"), [on, "_salt"], "inner").drop("_salt")


_BYTE_UNITS = {"": 1, "k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40, "p": 1 << 50}


def byte_size(text: str) -> int:
    """A Spark size setting ("10485760b", "20MB", "64m", "-1") in bytes."""
    match = re.fullmatch(r"\s*(-?\d+)\s*([kmgtp]?)b?\s*", text.lower())
    if not match:
        raise ValueError(f"not a byte size: {text!r}")
    return int(match.group(1)) * _BYTE_UNITS[match.group(2)]


def broadcast_limit_of(spark) -> int:
    """The session's broadcast threshold in bytes; negative means never."""
    return byte_size(spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))


def enrich(stream: DataFrame, dimension: DataFrame, on: str,
           broadcast_limit: int | None = None,
           salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Inner-join facts to a static dimension on exactly equal ``on``.

    NULL or unmatched keys drop and a key listed twice in the dimension
    matches twice; the key column appears once.

    For a batch input the optimizer chooses the strategy, and adaptive
    execution splits skewed partitions at run time. A streaming micro-batch
    gets no adaptive re-planning, so the dimension's size is checked here:
    up to ``broadcast_limit`` bytes (default: the session's
    ``spark.sql.autoBroadcastJoinThreshold``; negative turns broadcasting off)
    it is broadcast and hot keys cost nothing; beyond it the join is shuffled and
    salted over ``salt_buckets`` tasks.
    """
    if not stream.isStreaming:
        return stream.join(dimension, on=on, how="inner")
    limit = broadcast_limit if broadcast_limit is not None else \
        broadcast_limit_of(stream.sparkSession)
    if limit >= 0 and estimated_bytes(dimension) <= limit:
        return stream.join(F.broadcast(dimension), on=on, how="inner")
    return salted_join(stream, dimension, on, salt_buckets)


def project(df: DataFrame, columns: list[str], rename: dict[str, str] | None = None) -> DataFrame:
    """Keep ``columns`` in order, renaming some of them."""
    rename = rename or {}
    return df.select(*[F.col(c).alias(rename.get(c, c)) for c in columns])


def sql_over(df: DataFrame, query: str, args: dict | None = None,
             view: str | None = None) -> DataFrame:
    """Run ``query`` over ``df`` (batch or stream).

    By default the query names its input ``{source}``, which Spark registers
    under a name unique to this call, so concurrent jobs cannot replace each
    other's view. With ``view`` the input is registered under that name
    instead, for SQL written against a fixed view. ``args`` fill named
    parameter markers such as ``:year``.
    """
    spark = df.sparkSession
    if view is not None:
        df.createOrReplaceTempView(view)
        return spark.sql(query, args=args) if args else spark.sql(query)
    return spark.sql(query, args=args, source=df) if args else spark.sql(query, source=df)


def follow_authors(posts: DataFrame, authors: list[str], on: str) -> DataFrame:
    """Rows whose ``on`` is one of ``authors`` (exact text); NULL never matches.

    The list is a parameter of bounded size, so it is broadcast and joined as
    a semi join, which works on a stream as well as on a table.
    """
    spark = posts.sparkSession
    followed = spark.createDataFrame([(a,) for a in authors], f"{on} string")
    return posts.join(F.broadcast(followed), on, "left_semi").select(*posts.columns)


def count_by(df: DataFrame, keys: list[str], name: str = "count") -> DataFrame:
    """Rows per key; NULL keys form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, keys: list[str | Column], value: Column, name: str,
           where: Column | None = None) -> DataFrame:
    """Sum of ``value`` per key, ignoring NULLs; NULL when all are NULL."""
    if where is not None:
        df = df.where(where)
    return df.groupBy(*keys).agg(F.sum(value).alias(name))


def distinct_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct combinations of ``columns``."""
    return df.select(*columns).distinct()


def profile(df: DataFrame, *columns: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of number columns, in one pass.

    One column gives one row ``n, mean, stddev, min, max``. Several give a row each with the name in
    ``column``, and min and max as doubles.
    """
    measures = lambda c: [F.count(c).alias("n"), F.avg(c).cast("double").alias("mean"),
                          F.stddev_samp(c).cast("double").alias("stddev"), F.min(c).alias("min"), F.max(c).alias("max")]
    if len(columns) == 1:
        return df.agg(*measures(F.col(columns[0])))
    rows = [F.struct(F.lit(name).alias("column"), *measures(F.col(name).cast("double"))) for name in columns]
    return df.agg(F.array(*rows).alias("_rows")).select(F.inline("_rows"))
