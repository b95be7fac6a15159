"""Run a streaming DataFrame to a durable, exactly-once output folder.

Each micro-batch is written through ``foreachBatch`` into its own folder
``_batch_id=<n>``, replacing whatever a failed earlier attempt of the same
batch left there. Together with the checkpoint this makes the output
exactly-once: a restarted query replays only uncommitted batches and each
replay overwrites its own folder.

``final_state`` turns the written batches back into the result a reader
wants: every row for append mode, the last batch for complete mode, and the
latest row per key for update mode.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.session import new_run_dir

BATCH_COLUMN = "_batch_id"


@dataclass(frozen=True)
class StreamRun:
    """Where one streaming job keeps its output and checkpoint."""

    root: str

    @property
    def output(self) -> str:
        return f"{self.root}/output"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def snapshots(self) -> str:
        return f"{self.root}/snapshots"


def batch_writer(output: str, fmt: str = "parquet",
                 transform: Callable[[DataFrame, int], DataFrame] | None = None,
                 partition_by: tuple[str, ...] = ()):
    """A ``foreachBatch`` function writing batch ``n`` to ``output/_batch_id=n``.

    With ``partition_by`` the table is divided by those columns first, and batch ``n`` has a
    folder in each part that it has rows for.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        if transform is not None:
            batch = transform(batch, batch_id)
        if partition_by:
            (batch.withColumn(BATCH_COLUMN, F.lit(batch_id)).write.partitionBy(*partition_by, BATCH_COLUMN)
             .mode("overwrite").option("partitionOverwriteMode", "dynamic").format(fmt).save(output))
        else:
            batch.write.mode("overwrite").format(fmt).save(f"{output}/{BATCH_COLUMN}={batch_id}")

    return write


def start_stream(df: DataFrame, run: StreamRun, mode: str = "append",
                 available_now: bool = True, every: str | None = None,
                 transform: Callable[[DataFrame, int], DataFrame] | None = None,
                 query_name: str | None = None, partitions: int | None = None,
                 partition_by: tuple[str, ...] = ()):
    """Start ``df`` writing batches into ``run.output`` with ``run.checkpoint``.

    ``available_now`` processes what has arrived and stops; otherwise the
    query runs on a processing-time trigger of ``every`` (default 5 seconds).
    ``partitions`` fixes the number of state partitions of a new checkpoint
    (a resumed checkpoint keeps its own); the session setting is restored
    once the query has started.
    """
    writer = (df.writeStream.outputMode(mode)
              .option("checkpointLocation", run.checkpoint)
              .foreachBatch(batch_writer(run.output, transform=transform, partition_by=partition_by)))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=every or "5 seconds")
    if partitions is None:
        return writer.start()
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def for_each_batch(df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                   available_now: bool = True, every: str | None = None,
                   mode: str = "append"):
    """Run the batch operation ``fn(batch, batch_id)`` on every micro-batch.

    ``fn`` should be idempotent per batch id: after a restart the last
    uncommitted batch is handed to it again.
    """
    writer = (df.writeStream.outputMode(mode).foreachBatch(fn)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=every or "5 seconds")
    return writer.start()


def written_batches(spark: SparkSession, output: str, schema: T.StructType) -> DataFrame:
    """All written batches with their ``_batch_id``; empty if none was written."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])
    try:
        return spark.read.schema(full).parquet(output)
    except Exception as err:  # no batch folder yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], full)
        raise


SNAPSHOT_COLUMN = "upto"


def latest_per_key(rows: DataFrame, names: list[str], keys: list[str]) -> DataFrame:
    """For each key, its row of the latest batch, without ``_batch_id``."""
    values = [n for n in names if n not in keys]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{v}").alias(v) for v in values]).select(*names)


def latest_snapshot(spark: SparkSession, snapshots: str | None, schema: T.StructType):
    """(batch id, rows) of the newest compacted snapshot, or (None, None)."""
    if snapshots is None:
        return None, None
    full = T.StructType(list(schema.fields) + [T.StructField(SNAPSHOT_COLUMN, T.LongType())])
    try:
        taken = spark.read.schema(full).parquet(snapshots)
        upto = taken.agg(F.max(SNAPSHOT_COLUMN)).first()[0]
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None, None
        raise
    if upto is None:
        return None, None
    return upto, taken.where(F.col(SNAPSHOT_COLUMN) == F.lit(upto)).drop(SNAPSHOT_COLUMN)


def final_state(spark: SparkSession, output: str, schema: T.StructType, mode: str,
                keys: list[str] | None = None, last_batch: int | None = None,
                snapshots: str | None = None) -> DataFrame:
    """The result the written batches stand for, without ``_batch_id``.

    append: every row. complete: the rows of the latest batch (``last_batch``
    when the caller knows it, else found from the written folders). update:
    for each key, the row of the latest batch that changed it; with
    ``snapshots``, starting from the newest compacted snapshot and reading
    only the batches written after it.
    """
    batches = written_batches(spark, output, schema)
    names = [f.name for f in schema.fields]
    if mode == "append":
        return batches.select(*names)
    if mode == "complete":
        last = last_batch if last_batch is not None else \
            batches.agg(F.max(BATCH_COLUMN)).first()[0]
        return batches.where(F.col(BATCH_COLUMN) == F.lit(last)).select(*names)
    if mode == "update":
        if not keys:
            raise ValueError("update mode needs key columns")
        upto, base = latest_snapshot(spark, snapshots, schema)
        if upto is not None:
            later = batches.where(F.col(BATCH_COLUMN) > F.lit(upto))
            batches = base.withColumn(BATCH_COLUMN, F.lit(upto).cast("long")) \
                .unionByName(later)
        return latest_per_key(batches, names, keys)
    raise ValueError(f"unknown output mode {mode!r}")


def compact(spark: SparkSession, run: StreamRun, schema: T.StructType,
            keys: list[str]) -> int | None:
    """Write the current state of an update-mode output as a snapshot.

    The snapshot ``snapshots/upto=<n>`` holds one row per key as of batch
    ``n``, the newest batch written; later reads start from it and read only
    the batches after ``n``. Batch folders are kept. Returns ``n``, or None
    when nothing was written yet.
    """
    batches = written_batches(spark, run.output, schema)
    newest = batches.agg(F.max(BATCH_COLUMN)).first()[0]
    if newest is None:
        return None
    upto, _ = latest_snapshot(spark, run.snapshots, schema)
    if upto == newest:
        return newest
    state = final_state(spark, run.output, schema, "update", keys, snapshots=run.snapshots)
    state.write.mode("overwrite").parquet(f"{run.snapshots}/{SNAPSHOT_COLUMN}={newest}")
    return newest


def run_to_completion(df: DataFrame, job: str, mode: str = "append",
                      keys: list[str] | None = None, run: StreamRun | None = None,
                      partitions: int | None = None) -> DataFrame:
    """Run ``df`` over everything that has arrived and return its final state.

    The run folder is new unless ``run`` is given, in which case the query
    resumes from that run's checkpoint. A new query's state has as many
    partitions as the session's shuffles unless ``partitions`` is given, and keeps that number.
    """
    spark = df.sparkSession
    run = run or StreamRun(new_run_dir(spark, job))
    query = start_stream(df, run, mode=mode, partitions=partitions)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    progress = query.lastProgress
    last = progress["batchId"] if progress and mode == "complete" and \
        progress.get("numInputRows", 0) > 0 else None
    return final_state(spark, run.output, df.schema, mode, keys, last_batch=last,
                       snapshots=run.snapshots)
