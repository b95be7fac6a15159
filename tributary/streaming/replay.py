"""Replay of a recorded table as a stream, one micro-batch per day.

A stream over a table takes its files as they come. To see what a job would have published
from day to day, the rows are dealt into one drop per UTC day and each drop is
processed before the next arrives.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.sources.files import exists, stream_folder
from tributary.streaming.runner import StreamRun, start_stream, written_batches


def replay_by_day(table: DataFrame, time_column: str, build: Callable[[DataFrame], DataFrame], run: StreamRun,
                  mode: str = "append") -> DataFrame:
    """Run ``build`` as a stream over ``table``, earliest day first; all batches with their ``_batch_id``.

    Batches are numbered from 0; days without rows have none. A day is one drop that is written whole
    before the stream sees it, and the stream's checkpoint says which days are done, so a
    replay that was interrupted continues with the same ``run``. Rows without a time are
    left out.
    """
    spark = table.sparkSession
    day = F.to_date(time_column)
    days = [row[0] for row in table.where(F.col(time_column).isNotNull()).select(day.alias("day")).distinct()
            .orderBy("day").collect()]
    drops = f"{run.root}/drops"
    # The stream needs the folder from its start.
    table.limit(0).write.mode("overwrite").parquet(f"{drops}/none")
    df = build(stream_folder(spark, f"{drops}/*", table.schema))
    done = written_batches(spark, run.output, df.schema).agg(F.max("_batch_id")).first()[0] or 0
    # The newest batch may have stopped after its output was written, so its day is run again.
    for date in days[done:]:
        if not exists(spark, f"{drops}/{date}/_SUCCESS"):
            table.where(day == F.lit(date)).write.mode("overwrite").parquet(f"{drops}/{date}")
        query = start_stream(df, run, mode=mode)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return written_batches(spark, run.output, df.schema)
