"""A lasting archive of the topics, with retried sends kept as one message.

A producer that gets no answer sends a message again, so equal records that follow each
other closely are one message, while an equal one after a pause is a new message: two
equal clicks an hour apart are two clicks. Sends of a message form a session, so the stream
forgets a message as soon as no repeat of it can follow.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.sources.files import read_table, stream_table
from tributary.streaming.closing import event_range, run_until_closed
from tributary.streaming.runner import StreamRun

TOPIC_TABLES = ("post_records", "command_records", "product_records")
# A repeat follows the send before it by at most this time.
RETRY_GAP = dt.timedelta(minutes=1)


def messages(records: DataFrame, gap: dt.timedelta = RETRY_GAP) -> DataFrame:
    """One row per message: its earliest send with the number of sends.

    Sends with one timestamp go by partition, then offset. On a stream the records need a
    watermark, which closes a message ``gap`` after its last send.
    """
    session = F.session_window("timestamp", f"{gap // dt.timedelta(microseconds=1)} microseconds")
    first = F.min(F.struct("timestamp", "partition", "offset")).alias("first")
    return (records.groupBy("topic", "key", "value", session).agg(first, F.count(F.lit(1)).alias("n_sends"))
            .select("topic", F.to_date("first.timestamp").alias("day"), "first.partition", "first.offset",
                    "first.timestamp", "key", "value", "n_sends"))


def topic_archive(spark: SparkSession, folder: str, delay: dt.timedelta | None = None,
                  files_per_trigger: int | None = None, run: StreamRun | None = None) -> DataFrame:
    """The messages of all topics, appended to a table divided by topic and day.

    By default no record is too late, in whatever order the files come; ``delay`` bounds
    the state of a feed that is nearly in order. Given the ``run`` of an interrupted call, the
    archive continues where it stopped.
    """
    both = lambda tables: reduce(DataFrame.unionByName, tables)
    events = event_range(both([read_table(spark, folder, name) for name in TOPIC_TABLES]), "timestamp")
    records = both([stream_table(spark, folder, name, files_per_trigger=files_per_trigger) for name in TOPIC_TABLES])
    archived = run_until_closed(records.select("topic", "partition", "offset", "timestamp", "key", "value"), "timestamp",
                                messages, "topic_archive", events, RETRY_GAP, delay, run, partition_by=("topic", "day"))
    return archived.select("topic", "day", "partition", "offset", "timestamp", "key", "value", "n_sends")


# --- expected-result SQL (DuckDB, one view per table) ------------------------------

TOPIC_ARCHIVE_SQL = """
WITH records AS (SELECT * FROM post_records UNION ALL SELECT * FROM command_records
                 UNION ALL SELECT * FROM product_records),
paused AS (SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY topic, key, value ORDER BY timestamp) AS pause
           FROM records),
numbered AS (SELECT *, count(*) FILTER (pause > INTERVAL 1 MINUTE)
                       OVER (PARTITION BY topic, key, value ORDER BY timestamp) AS message FROM paused),
ranked AS (SELECT *, count(*) OVER sends AS n_sends,
                  row_number() OVER (PARTITION BY topic, key, value, message
                                     ORDER BY timestamp, partition, "offset") AS place
           FROM numbered WINDOW sends AS (PARTITION BY topic, key, value, message))
SELECT topic, CAST(timestamp AS DATE) AS day, partition, "offset", timestamp, key, value, n_sends
FROM ranked WHERE place = 1
"""
