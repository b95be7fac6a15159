"""Streams that emit each window once and everything by the end of the input."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import duck, duck_rows, scale_dir, spark_rows
from tributary.plans import archive
from tributary.sources.files import read_table
from tributary.streaming.runner import StreamRun


def test_archive_does_not_depend_on_the_order_of_arrival(spark, scratch):
    folder = scale_dir("sf0.001")
    for seed in (1, 2):
        root = f"{scratch}/{seed}"
        for table in archive.TOPIC_TABLES:
            rows = read_table(spark, folder, table)
            rows.repartition(3 + seed, F.xxhash64("offset", F.lit(seed))).write.parquet(f"{root}/{table}.parquet")
        run = StreamRun(f"{root}/run")
        found = archive.topic_archive(spark, root, files_per_trigger=1, run=run)
        assert spark_rows(found) == duck_rows(duck(folder), archive.TOPIC_ARCHIVE_SQL)
        assert {name.split("=")[0] for name in os.listdir(run.output) if "=" in name} == {"topic"}


def test_repeats_after_a_pause_are_new_messages(spark):
    at = lambda seconds: dt.datetime(2026, 3, 2, 23, 59) + dt.timedelta(seconds=seconds)
    rows = [("t", 0, n, at(s), None, b"v") for n, s in enumerate([0, 60, 120, 181, 300])]
    records = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, key binary, value binary")
    found = archive.messages(records).orderBy("offset").collect()
    assert [(r.offset, r.n_sends, str(r.day)) for r in found] == \
        [(0, 3, "2026-03-02"), (3, 1, "2026-03-03"), (4, 1, "2026-03-03")]
