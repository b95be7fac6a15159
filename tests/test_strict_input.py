"""Damaged messages and line ends; all values here are made up for the tests."""

import pytest

from pyspark.sql import functions as F

from tributary.functions.avro import decoder
from tributary.functions.text import split_spaces_trimmed

GOOD = [b'{"actor":"ann","objects":["a","b"]}', b' {"actor":5,"objects":"a"} ', b'{"actor":{"x":1},"objects":[]}',
        b'{"actor":null,"objects":[1]}']
BAD = [b'{"actor":"x"} tail', b"{'actor':'x'}", b'{"actor":"\xff"}', b'{"actor":"x"}]', b'{"actor":"x"}}', b"[1]", b"",
       b'{"actor":"x"},{"actor":"y"}']


@pytest.fixture()
def records(spark, scratch):
    rows = [("commands", 0, i, None, 0, None, v) for i, v in enumerate(GOOD + BAD)]
    schema = ("topic string, partition int, offset long, timestamp timestamp, timestampType int, "
              "key binary, value binary")
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/command_records.parquet")
    return scratch


def test_trailing_pieces_before_a_line_break(spark):
    lines = spark.createDataFrame([("foo \r",), (" \r",), ("foo  ",), ("  ",)], "value string")
    assert [r[0] for r in lines.select(split_spaces_trimmed("value")).collect()] == [
        ["foo", "\r"], ["", "\r"], ["foo"], []]


def test_avro_text_must_be_utf8(spark):
    payloads = [b"\0\0\0\0\x02\x02\x02a", b"\0\0\0\0\x02\x02\x02\xff"]
    df = spark.createDataFrame([(p,) for p in payloads], "v binary")
    found = df.select(decoder(2, ["a"])(F.col("v")).alias("d")).select("d.*").collect()
    assert [tuple(r) for r in found] == [(True, "a"), (False, None)]
