"""Sinks for streaming jobs: console, database tables and topics.

Topic publishing lives in ``tributary.sources.topics.write_topic``; the file
sink with exactly-once batches is ``tributary.streaming.runner``.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_console(df: DataFrame, mode: str = "append", rows: int = 30, truncate: bool = False,
               checkpoint: str | None = None, every: str | None = None):
    """Print each micro-batch, for watching a job by eye."""
    writer = (df.writeStream.outputMode(mode).format("console")
              .option("numRows", rows).option("truncate", truncate))
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if every:
        writer = writer.trigger(processingTime=every)
    return writer.start()


def jdbc_batch_writer(url: str, table: str, properties: dict[str, str],
                      transform: Callable[[DataFrame, int], DataFrame] | None = None):
    """A ``foreachBatch`` function appending each batch to a database table once.

    The table must exist. Rows get ``create_ts`` (write time) and ``batch_id``. A batch id already
    present in the table is skipped, so a batch replayed after a restart is
    not written twice; each batch is written as one partition, hence one
    database transaction, so a failed write leaves nothing behind to clean. If
    the table can't be asked for the batch id, the batch fails and is replayed later.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if transform is not None:
            batch = transform(batch, batch_id)
        seen = (spark.read.format("jdbc").option("url", url)
                .option("query", f"SELECT 1 AS x FROM {table} WHERE batch_id = {int(batch_id)}")
                .options(**properties).load())
        if not seen.isEmpty():
            return
        (batch.withColumn("create_ts", F.current_timestamp())
         .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .coalesce(1).write.mode("append").format("jdbc")
         .option("url", url).option("dbtable", table).options(**properties).save())

    return write
