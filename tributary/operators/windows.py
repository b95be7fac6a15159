"""Time-window aggregates.

Windows are half-open and aligned to the epoch. A sliding window of size s
and slide d puts each row in ceil(s / d) windows; Spark expands the rows
before the partial aggregation, so filter rows before windowing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def windowed(df: DataFrame, ts: str, size: str, slide: str | None = None,
             keys: list[str | Column] | None = None, aggs: list[Column] | None = None,
             watermark: str | None = None) -> DataFrame:
    """Group by a time window on ``ts`` (plus ``keys``) and apply ``aggs``.

    Returns ``window_start``, ``window_end``, the keys and the aggregates.
    ``watermark`` bounds the state a stream keeps for late rows.
    """
    if watermark:
        df = df.withWatermark(ts, watermark)
    win = F.window(ts, size, slide) if slide else F.window(ts, size)
    grouped = df.groupBy(win.alias("window"), *(keys or []))
    out = grouped.agg(*(aggs or [F.count(F.lit(1)).alias("count")]))
    rest = [c for c in out.columns if c != "window"]
    return out.select(F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), *rest)


def sliding_sum(df: DataFrame, ts: str, value: Column, name: str,
                size: str = "10 seconds", slide: str = "5 seconds") -> DataFrame:
    """Sum of ``value`` per overlapping window; each row lands in size/slide windows."""
    return windowed(df, ts, size, slide, aggs=[F.sum(value).alias(name)])


def tumbling_sum(df: DataFrame, ts: str, value: Column, name: str,
                 size: str = "10 seconds") -> DataFrame:
    """Sum of ``value`` per non-overlapping window."""
    return windowed(df, ts, size, aggs=[F.sum(value).alias(name)])
