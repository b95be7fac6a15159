"""Tables whose rows are replaced by key."""

from __future__ import annotations

import random

from pyspark.sql import DataFrameWriter
from pyspark.sql import types as T

from tributary.streaming.keyed import KeyedTable

SCHEMA = T.StructType([T.StructField("who", T.StringType()), T.StructField("n", T.IntegerType())])


def current(table):
    return sorted((str(r.who), r.n) for r in table.read().collect())


def test_equals_a_dictionary(spark, scratch):
    rng, table, expected = random.Random(6), KeyedTable(spark, scratch, SCHEMA, ["who"], buckets=4), {}
    assert current(table) == []
    for batch in range(6):
        some = {rng.choice([None, *"abcdefgh"]): [rng.randrange(99) for _ in range(rng.randrange(1, 4))] for _ in range(3)}
        rows = spark.createDataFrame([(who, n) for who, ns in some.items() for n in ns], SCHEMA)
        table.replace(rows, batch)
        if batch == 3:
            table.replace(rows, batch)
        expected |= some
        assert current(table) == sorted((str(who), n) for who, ns in expected.items() for n in ns)
    table.replace(spark.createDataFrame([], SCHEMA), 6)
    assert len(current(table)) == sum(map(len, expected.values()))


def test_batch_that_stopped_half_way_is_finished(spark, scratch, monkeypatch):
    table = KeyedTable(spark, scratch, SCHEMA, ["who"], buckets=1)
    table.replace(spark.createDataFrame([("a", 1), ("b", 2)], SCHEMA), 0)
    # The table's folder is lost after the side folder was written, as if putting it in place had failed.
    whole, table.path = table.path, f"{scratch}/elsewhere"
    monkeypatch.setattr(table, "_rows", lambda: spark.read.parquet(whole))
    table.replace(spark.createDataFrame([("b", 3)], SCHEMA), 1)
    monkeypatch.undo()
    table.path = f"{scratch}/restored"
    table.replace(spark.createDataFrame([("b", 99)], SCHEMA), 1)
    assert current(table) == [("a", 1), ("b", 3)]


def test_a_batch_deals_rows_into_buckets_once(spark, scratch, monkeypatch):
    table, plans, write = KeyedTable(spark, scratch, SCHEMA, ["who"], buckets=4), [], DataFrameWriter.parquet

    def parquet(self, path, *args, **kwargs):
        plans.append(self._df._jdf.queryExecution().executedPlan().toString())
        write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    # A null key, a key that comes twice in a batch, and one that the second batch replaces.
    table.replace(spark.createDataFrame([("a", 1), ("a", 2), (None, 3), ("b", 4), ("c", 5)], SCHEMA), 0)
    plans.clear()
    table.replace(spark.createDataFrame([(None, 6), ("b", 7)], SCHEMA), 1)
    assert current(table) == [("None", 6), ("a", 1), ("a", 2), ("b", 7), ("c", 5)]
    assert "".join(plans).count("REPARTITION_BY_COL") == 1
    files = [r[0] for r in spark.read.parquet(table.path).selectExpr("concat(_bucket, ' ', input_file_name())").distinct().collect()]
    assert len(files) == len({f.split()[0] for f in files})
