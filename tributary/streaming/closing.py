"""Append-mode streams that also emit what is still open when their input ends.

In append mode a window or session is emitted once, when the watermark passes its
end. The watermark follows the newest event seen, so the last windows of an
input that stops would stay open for ever. ``run_until_closed`` ends the input with
a mark: a row that has nothing but a time, later than all others by the watermark's delay
and the length of a window. It moves the watermark past every open window and stays
in one of its own, which is never emitted.
"""

from __future__ import annotations

import datetime as dt
from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.session import new_run_dir
from tributary.sources.files import stream_folder
from tributary.streaming.runner import StreamRun, final_state, start_stream

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.UTC)


def event_range(table: DataFrame, time_column: str) -> tuple[dt.datetime, dt.datetime] | None:
    """Earliest and latest event of a table, or None if it has no times."""
    stamp = F.unix_micros(time_column)
    first, last = table.agg(F.min(stamp), F.max(stamp)).first()
    if first is None:
        return None
    return _EPOCH + dt.timedelta(microseconds=first), _EPOCH + dt.timedelta(microseconds=last)


def run_until_closed(source: DataFrame, time_column: str, build: Callable[[DataFrame], DataFrame], job: str,
                     events: tuple[dt.datetime, dt.datetime] | None, longest: dt.timedelta,
                     delay: dt.timedelta | None = None, run: StreamRun | None = None,
                     partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Run ``build(source)`` over all that has arrived, then close what is open; returns all emitted rows.

    ``events`` is the range of times in the input and ``longest`` the length of a window
    or the gap that ends a session. Rows that come more than ``delay`` after newer ones are
    lost; without a delay none are, as it then covers the whole range, at the cost of
    keeping all windows until the end. ``build`` gets the rows with their watermark and must
    not filter or join them, or the mark would be dropped: do both before.

    Given the ``run`` of an interrupted call, the stream resumes from its checkpoint.
    Rows that arrive after the input was closed come too late.
    """
    spark = source.sparkSession
    run = run or StreamRun(new_run_dir(spark, job))
    if delay is None:
        delay = events[1] - events[0] if events else dt.timedelta(0)
    schema = T.StructType([T.StructField(time_column, T.TimestampType())])
    marks = f"{run.root}/closing"

    def mark(times: list[dt.datetime]) -> None:
        spark.createDataFrame([(t,) for t in times], schema).coalesce(1).write.mode("append").parquet(marks)

    # The stream needs the folder from its start.
    mark([])
    rows = source.unionByName(stream_folder(spark, marks, schema), allowMissingColumns=True)
    seconds = -(-delay // dt.timedelta(seconds=1))
    df = build(rows.withWatermark(time_column, f"{seconds} seconds"))
    for closing in (False, True):
        if closing and events:
            mark([events[1] + dt.timedelta(seconds=seconds + 1) + longest])
        query = start_stream(df, run, mode="append", partition_by=partition_by)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return final_state(spark, run.output, df.schema, "append")
