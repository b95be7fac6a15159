"""A stored table that holds only the newest rows of each key.

Batches replace what the table has for their keys. Rows are dealt into buckets by
a hash of the key, and a batch rewrites only the buckets that it touches. The new
buckets are written to a side folder first and then put in place; if that is
interrupted, the repeated batch puts the same side folder in place again, so a
batch takes effect once and no row is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.sources.files import exists

_BUCKET, _BATCH = "_bucket", "_written_by"


class KeyedTable:
    """The Parquet table ``<root>/table`` with ``key`` columns; ``buckets`` never changes."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: list[str], buckets: int = 16):
        self.spark, self.root, self.schema, self.key, self.buckets = spark, root, schema, key, buckets
        self.path = f"{root}/table"

    def _rows(self) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField(_BUCKET, T.IntegerType())])
        if not exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def read(self) -> DataFrame:
        """The current rows of all keys."""
        return self._rows().drop(_BUCKET)

    def _prepared(self, path: str, batch_id: int) -> bool:
        if not exists(self.spark, f"{path}/_SUCCESS"):
            return False
        row = self.spark.read.parquet(path).select(_BATCH).first()
        return row is not None and row[0] == batch_id

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Put ``rows`` in place of all rows with their keys.

        Called again with the number of the last batch, it finishes that batch with the rows it had
        then. Keys with no rows in the batch stay as they are; null is a key like others.
        """
        # The side folders of two batches take turns.
        incoming, merged = (f"{self.root}/{name}-{batch_id % 2}" for name in ("incoming", "merged"))
        if not self._prepared(merged, batch_id):
            bucket = F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int")
            rows.select(*self.schema.fieldNames()).withColumn(_BUCKET, bucket).write.mode("overwrite").parquet(incoming)
            new = self.spark.read.parquet(incoming)
            touched = F.broadcast(new.select(_BUCKET).distinct())
            keys = new.select(*[F.col(c).alias(f"_new_{c}") for c in self.key]).distinct()
            same = [F.col(c).eqNullSafe(F.col(f"_new_{c}")) for c in self.key]
            kept = self._rows().join(touched, _BUCKET, "left_semi").join(keys, same, "left_anti")
            (kept.unionByName(new).withColumn(_BATCH, F.lit(batch_id).cast("long"))
             .repartition(F.col(_BUCKET)).write.mode("overwrite").parquet(merged))
        # The side folder was written bucket by bucket, so its files can be copied as they lie.
        (self.spark.read.parquet(merged).drop(_BATCH).write.partitionBy(_BUCKET)
         .mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(self.path))
