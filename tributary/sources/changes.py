"""Change capture from a table polled by its update timestamp.

A poll returns the rows with ``after < ts <= until``. Rows whose timestamp is
NULL are never captured, and deletes are invisible, as with any
timestamp-mode connector. ``until`` should lag the clock a little so that a
transaction committing late with an earlier stamp is not skipped.

The cursor (the last ``until`` whose rows were written) is stored in a small
JSON file in the shared folder, and only after the write of a poll has
succeeded; a poll that fails is simply repeated.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def capture_changes(table: DataFrame, ts_col: str = "update_ts",
                    after: dt.datetime | None = None,
                    until: dt.datetime | None = None) -> DataFrame:
    """Rows changed in ``(after, until]``; ``None`` leaves a side open.

    The bounds are plain comparisons, so they are pushed into a Parquet scan
    (row-group pruning) or into the database's WHERE clause over JDBC.
    """
    ts = F.col(ts_col)
    cond = ts.isNotNull()
    if after is not None:
        cond = cond & (ts > F.lit(after))
    if until is not None:
        cond = cond & (ts <= F.lit(until))
    return table.where(cond)


def jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
               partition_column: str | None = None, lower: int | None = None,
               upper: int | None = None, partitions: int | None = None) -> DataFrame:
    """A database table read in parallel ranges of ``partition_column``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", partitions or 8))
    return reader.load()


class Cursor:
    """The position of a change-capture job, kept in the shared folder.

    Each stored state is a new one-row JSON entry ``entry-<seq>``; the state
    with the highest sequence number wins, so a crash between two stores
    leaves the previous state intact.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def load(self) -> tuple[int, dict] | None:
        """(sequence, state) of the latest stored entry, or None."""
        try:
            entries = self.spark.read.schema("seq long, state string").json(f"{self.path}/entry-*")
            row = entries.orderBy(F.col("seq").desc()).first()
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise
        return None if row is None else (row["seq"], json.loads(row["state"]))

    def store(self, seq: int, state: dict) -> None:
        entry = self.spark.createDataFrame([(seq, json.dumps(state, default=str))],
                                           "seq long, state string")
        entry.coalesce(1).write.mode("overwrite").json(f"{self.path}/entry-{seq:010d}")
