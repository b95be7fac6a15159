"""Purchase change feed: capture, publish and serve recommendations.

The purchase table is polled by its update timestamp with a stored cursor,
each captured row is published as a bare JSON message, and a stream of those
messages is answered per micro-batch with each customer's top items from the
saved purchase model, appended exactly once per batch to a recommendation
table.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions import millis_to_text, whole_number
from tributary.operators.recommend import (fit_implicit, label_recommendations, load_model, model_path,
                                           save_model, top_items_for)
from tributary.plans.purchases import (IMPLICIT, PurchaseTraining, catalogue_of, retail_lines,
                                       signals_of)
from tributary.session import new_run_dir, stored
from tributary.sources.changes import Cursor, capture_changes
from tributary.sources.files import PURCHASE_CHANGES, read_table, stream_folder
from tributary.sources.topics import encode_json_topic
from tributary.streaming.keyed import KeyedTable
from tributary.streaming.runner import StreamRun, for_each_batch, start_stream, written_batches

# Items listed per served customer.
SERVE_TOP_K = 5
# The change feed's topic is the prefix followed by the table name.
FEED_PREFIX = "mysql-02"
FEED_TABLE = "purchasereco"
# Length of one change-capture polling round, in hours.
ROUND_HOURS = 6

FEED_SCHEMA = T.StructType([
    T.StructField("customerid", T.StringType()),
    T.StructField("invoice_id", T.StringType()),
    T.StructField("socketcode", T.StringType()),
    T.StructField("create_ts", T.LongType()),
    T.StructField("update_ts", T.LongType()),
])


def purchase_table(spark: SparkSession, folder: str) -> DataFrame:
    """The purchase table that change capture polls."""
    return read_table(spark, folder, "purchase_changes")


def purchase_change_capture(spark: SparkSession, folder: str,
                            after: dt.datetime | None = None,
                            until: dt.datetime | None = None,
                            run: str | None = None) -> DataFrame:
    """Poll once for rows inserted or updated in ``(after, until]`` by ``update_ts``.

    The captured rows are written to ``<run>/rounds/round=<n>`` and only then
    is the cursor stored; the result is the written rows. Given the ``run``
    of earlier polls, the poll continues after the stored cursor.
    """
    run = run or new_run_dir(spark, "purchase_change_capture")
    cursor = Cursor(spark, f"{run}/cursor")
    state = cursor.load()
    seq = 0
    if state is not None:
        seq = state[0]
        stored = state[1]["until"]
        after = dt.datetime.fromisoformat(stored) if stored else after
    rnd = poll_once(purchase_table(spark, folder), cursor, f"{run}/rounds", seq, after, until)
    return spark.read.schema(read_table(spark, folder, "purchase_changes").schema) \
        .parquet(f"{run}/rounds/round={rnd}")


def utc_time(micros: int) -> dt.datetime:
    """A time that means the same in every time zone of the driver."""
    return dt.datetime(1970, 1, 1, tzinfo=dt.UTC) + dt.timedelta(microseconds=micros)


def poll_once(table: DataFrame, cursor: Cursor, output: str, seq: int,
              after: dt.datetime | None, until: dt.datetime | None,
              ts_col: str = "update_ts") -> int:
    """One polling round: capture rows in ``(after, until]``, write them to
    ``output/round=<n>`` and only then store the cursor.

    With an open ``until`` the stored cursor is the newest captured stamp, so
    the next poll starts after it. A round that is re-run after a failure
    rewrites its own folder, so no row is written twice. Returns the round.
    """
    rnd = seq + 1
    path = f"{output}/round={rnd}"
    capture_changes(table, ts_col, after, until).write.mode("overwrite").parquet(path)
    if until is None:
        newest = table.sparkSession.read.parquet(path).agg(F.max(F.unix_micros(ts_col))).first()[0]
        until = after if newest is None else utc_time(newest)
    cursor.store(rnd, {"until": until.isoformat() if until else None})
    return rnd


def resume_position(cursor: Cursor, start: dt.datetime) -> tuple[int, dt.datetime]:
    """(last finished round, its upper bound) from the stored cursor, or the start."""
    state = cursor.load()
    if state is None:
        return 0, start
    return state[0], dt.datetime.fromisoformat(state[1]["until"])


def purchase_change_rounds(spark: SparkSession, folder: str, hours: int = ROUND_HOURS,
                           run: str | None = None) -> DataFrame:
    """Capture the table in rounds of ``hours`` with a stored moving cursor.

    The first round starts at the earliest update floored to the hour (UTC) and
    also takes rows stamped exactly then; one poll runs per round, and stores the
    cursor after its write, until the latest update is covered. Given the ``run``
    folder of an interrupted call, the rounds resume after the last stored cursor.
    """
    table = purchase_table(spark, folder).select("id", "update_ts")
    stamp = F.unix_micros("update_ts")
    first, last = table.agg(F.min(stamp), F.max(stamp)).first()
    run = run or new_run_dir(spark, "purchase_change_rounds")
    if first is None:
        return spark.createDataFrame([], "id bigint, round int, update_ts timestamp")
    start = utc_time(first - first % (3600 * 1_000_000))
    cursor = Cursor(spark, f"{run}/cursor")
    # The first round's lower bound is one microsecond before the start, so a
    # row stamped exactly at the start is captured.
    seq, until = resume_position(cursor, start - dt.timedelta(microseconds=1))
    while until < utc_time(last):
        after = until
        until = start + dt.timedelta(hours=hours * (seq + 1))
        seq = poll_once(table, cursor, f"{run}/rounds", seq, after, until)
    return spark.read.schema("id bigint, update_ts timestamp, round int") \
        .parquet(f"{run}/rounds").select("id", "round", "update_ts")


COPY_SCHEMA = T.StructType([*PURCHASE_CHANGES.fields, T.StructField("first_poll", T.IntegerType()),
                            T.StructField("last_poll", T.IntegerType())])


def table_copy(spark: SparkSession, root: str) -> KeyedTable:
    """The stored copy of the purchase table, with the first and last poll that captured each row."""
    return KeyedTable(spark, f"{root}/copy", COPY_SCHEMA, ["id"])


def poll_into_copy(table: DataFrame, root: str, until: dt.datetime) -> int:
    """One poll of ``table`` as it is at ``until``: rows changed since the last poll are inserted into the
    copy or replace their older version there. Returns the number of the poll.

    The cursor in ``root`` moves only after the copy is written. If a poll stops between the two,
    its repetition finishes the same write and changes nothing else.
    """
    spark, cursor = table.sparkSession, Cursor(table.sparkSession, f"{root}/cursor")
    copy, state = table_copy(spark, root), cursor.load()
    poll = state[0] + 1 if state else 1
    after = dt.datetime.fromisoformat(state[1]["until"]) if state else None
    known = copy.read().select("id", "first_poll")
    changed = (capture_changes(table, "update_ts", after, until).join(known, "id", "left")
               .withColumn("first_poll", F.coalesce("first_poll", F.lit(poll))).withColumn("last_poll", F.lit(poll)))
    copy.replace(changed, poll)
    cursor.store(poll, {"until": until.isoformat()})
    return poll


def feed_messages(changes: DataFrame, prefix: str = FEED_PREFIX,
                  table: str = FEED_TABLE) -> DataFrame:
    """Changed rows as bare JSON messages on topic ``prefix + table``."""
    return encode_json_topic(changes.select("id", "customerid", "invoice_id", "socketcode",
                                            "create_ts", "update_ts"), prefix, table)


def purchase_feed_encode(spark: SparkSession, folder: str, prefix: str = FEED_PREFIX,
                         table: str = FEED_TABLE, after: dt.datetime | None = None,
                         until: dt.datetime | None = None) -> DataFrame:
    """Rows changed in ``(after, until]``, captured by ``update_ts`` with the
    range pushed into the scan, published as JSON messages."""
    changed = capture_changes(purchase_table(spark, folder), "update_ts", after, until)
    return feed_messages(changed, prefix, table)


def decode_feed(messages: DataFrame) -> DataFrame:
    """Parse feed messages with the fixed schema; times become UTC text."""
    parsed = F.from_json(F.col("value").cast("string"), FEED_SCHEMA).alias("m")
    return messages.select(parsed).select(
        "m.customerid", "m.invoice_id", "m.socketcode",
        millis_to_text("m.create_ts").alias("create_ts"),
        millis_to_text("m.update_ts").alias("update_ts"))


def purchase_feed_decode(spark: SparkSession, folder: str) -> DataFrame:
    """The published feed messages decoded again, with times as UTC text."""
    return decode_feed(purchase_feed_encode(spark, folder))


# --- serving from the feed ------------------------------------------------------------

RECOMMENDATION_SCHEMA = T.StructType([
    T.StructField("StockCode", T.IntegerType()),
    T.StructField("customerid", T.StringType()),
    T.StructField("rating", T.FloatType()),
    T.StructField("Description", T.StringType()),
    T.StructField("create_ts", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
])


def recommend_for_batch(batch: DataFrame, batch_id: int, model: ALSModel,
                        catalogue: DataFrame, k: int = SERVE_TOP_K) -> DataFrame:
    """Labelled top-``k`` items for each distinct customer id of one feed batch.

    Column names resolve without regard to case, so the feed's text id is
    renamed before the model's integer ``CustomerID`` appears next to it.
    """
    customers = (decode_feed(batch).select(F.col("customerid").alias("_customer_text"))
                 .distinct().withColumn("_customer_int", whole_number("_customer_text")))
    recs = top_items_for(model, customers.select(F.col("_customer_int").alias("CustomerID")), k)
    named = (recs.join(customers, recs["CustomerID"] == customers["_customer_int"])
             .select("StockCode", F.col("_customer_text").alias("customerid"), "rating"))
    labelled = label_recommendations(named, catalogue, "StockCode", "Description",
                                     distinct_catalogue=True)
    return labelled.select(F.col("StockCode").cast("int"), "customerid",
                           F.col("rating").cast("float"), "Description") \
        .withColumn("create_ts", F.current_timestamp()) \
        .withColumn("batch_id", F.lit(batch_id).cast("bigint"))


def publish_feed(spark: SparkSession, folder: str, topic_folder: str) -> str:
    """Write the feed messages as Parquet files into ``topic_folder``, the
    recorded form of the topic, and return the folder."""
    purchase_feed_encode(spark, folder).write.parquet(topic_folder)
    return topic_folder


def _feed_stream(spark: SparkSession, feed_folder: str, files_per_trigger: int | None = None) -> DataFrame:
    schema = T.StructType([T.StructField("topic", T.StringType()),
                           T.StructField("key", T.BinaryType()),
                           T.StructField("value", T.StringType())])
    return stream_folder(spark, feed_folder, schema, files_per_trigger=files_per_trigger)


def _labels(catalogue: DataFrame) -> DataFrame:
    """The catalogue's distinct (StockCode, Description) pairs, persisted, as every batch joins them."""
    return catalogue.select("StockCode", "Description").distinct().persist(StorageLevel.MEMORY_AND_DISK)


def serve_purchase_feed(spark: SparkSession, feed_folder: str, model: ALSModel,
                        catalogue: DataFrame, run: StreamRun, available_now: bool = True,
                        every: str = "5 seconds"):
    """Start the stream answering the feed in ``feed_folder`` into ``run.output``.

    Each batch goes to ``_batch_id=<n>``, replacing a partial earlier attempt,
    so with the checkpoint a replayed batch id is written once. The model is
    loaded once by the caller, not per batch.
    """
    labels = _labels(catalogue)
    return start_stream(_feed_stream(spark, feed_folder), run, available_now=available_now, every=every,
                        transform=lambda b, i: recommend_for_batch(b, i, model, labels))


def recommendation_table(spark: SparkSession, run: StreamRun) -> KeyedTable:
    """The stored table with one recommendation set per customer."""
    return KeyedTable(spark, run.output, RECOMMENDATION_SCHEMA, ["customerid"])


def keep_recommendations(spark: SparkSession, feed_folder: str, model: ALSModel, catalogue: DataFrame,
                         run: StreamRun, files_per_trigger: int | None = None):
    """Start the stream answering the feed into ``recommendation_table(spark, run)``.

    The set of a customer replaces the one before, so the table doesn't grow with the feed.
    """
    table, labels = recommendation_table(spark, run), _labels(catalogue)
    return for_each_batch(_feed_stream(spark, feed_folder, files_per_trigger),
                          lambda batch, i: table.replace(recommend_for_batch(batch, i, model, labels), i), run.checkpoint)


def _feed_and_model(spark: SparkSession, folder: str, root: str) -> tuple[str, ALSModel, DataFrame]:
    """The published feed, a newly trained and saved purchase model, and the catalogue."""
    feed_folder = publish_feed(spark, folder, f"{root}/topic")
    training = PurchaseTraining(spark, folder)
    path = save_model(training.model(**IMPLICIT), model_path(spark, "purchase"))
    training.release()
    return feed_folder, load_model(path), catalogue_of(retail_lines(spark, folder))


def purchase_feed_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the feed, train and save the model, then serve the feed as a
    stream into the recommendation table; return the table."""
    run_root = new_run_dir(spark, "purchase_feed_recommendations")
    feed_folder, model, catalogue = _feed_and_model(spark, folder, run_root)
    # The serving trigger fires every 5 seconds; once everything published so
    # far has been answered the run stops.
    query = serve_purchase_feed(spark, feed_folder, model, catalogue, StreamRun(run_root),
                                available_now=False, every="5 seconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return written_batches(spark, f"{run_root}/output", RECOMMENDATION_SCHEMA) \
        .select(*RECOMMENDATION_SCHEMA.fieldNames())


def recommendation_table_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The stored recommendation table after the whole feed, one current set per customer."""
    run = StreamRun(new_run_dir(spark, "recommendation_table_upsert"))
    query = keep_recommendations(spark, *_feed_and_model(spark, folder, run.root), run)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return recommendation_table(spark, run).read()


# --- retraining with what the feed brought ------------------------------------------

def _whole_ids(df: DataFrame) -> DataFrame:
    """Rows whose ids fit the model's 32 bits, as integers."""
    ids = [F.col(c).try_cast("int").alias(c) for c in ("CustomerID", "StockCode")]
    return df.select(*ids).where("CustomerID IS NOT NULL AND StockCode IS NOT NULL")


def purchase_model_refresh(spark: SparkSession, folder: str, k: int = SERVE_TOP_K) -> DataFrame:
    """Train the purchase model on shop lines and captured purchases together, save it as a new
    version, and list the ``k`` best items of every customer in the feed.

    ``new_customer`` marks those whom the shop lines don't know. A customer's repeated purchases of an
    item add up to one stronger signal.
    """
    shop = _whole_ids(signals_of(retail_lines(spark, folder)))
    digits = lambda c: F.when(F.trim(c).rlike(r"^[0-9]+\z"), F.trim(c))
    feed = _whole_ids(capture_changes(purchase_table(spark, folder), "update_ts").select(
        digits("customerid").alias("CustomerID"), digits("socketcode").alias("StockCode")))
    strengths = shop.union(feed).groupBy("CustomerID", "StockCode").agg(F.count(F.lit(1)).cast("float").alias("purch"))
    trained = fit_implicit(stored(strengths, "purchase_model_refresh"), "CustomerID", "StockCode", "purch", **IMPLICIT)
    model = load_model(save_model(trained, model_path(spark, "purchase")))
    known = shop.select("CustomerID").distinct().withColumn("_known", F.lit(True))
    return (top_items_for(model, feed, k).join(known, "CustomerID", "left")
            .select("CustomerID", "rank_no", "StockCode", "rating", F.col("_known").isNull().alias("new_customer")))


# --- expected-result SQL (DuckDB, one view per table) ------------------------------

PURCHASE_CHANGE_CAPTURE_SQL = """
SELECT * FROM purchase_changes WHERE update_ts IS NOT NULL
"""

PURCHASE_FEED_ENCODE_SQL = """
SELECT 'mysql-02purchasereco' AS topic, CAST(NULL AS BLOB) AS key,
  '{"id":' || id || ',"customerid":' || coalesce(to_json(customerid)::VARCHAR, 'null') ||
  ',"invoice_id":' || coalesce(to_json(invoice_id)::VARCHAR, 'null') ||
  ',"socketcode":' || coalesce(to_json(socketcode)::VARCHAR, 'null') ||
  ',"create_ts":' || coalesce(CAST(epoch_ms(create_ts) AS VARCHAR), 'null') ||
  ',"update_ts":' || coalesce(CAST(epoch_ms(update_ts) AS VARCHAR), 'null') || '}' AS value
FROM purchase_changes WHERE update_ts IS NOT NULL
"""

PURCHASE_FEED_DECODE_SQL = """
SELECT customerid, invoice_id, socketcode,
       strftime(create_ts, '%Y-%m-%d %H:%M:%S') AS create_ts,
       strftime(update_ts, '%Y-%m-%d %H:%M:%S') AS update_ts
FROM purchase_changes WHERE update_ts IS NOT NULL
"""

PURCHASE_CHANGE_ROUNDS_SQL = """
SELECT id, CAST(greatest(1, ceil((epoch_us(update_ts) - epoch_us(
         (SELECT date_trunc('hour', min(update_ts)) FROM purchase_changes))) / (6 * 3600e6)))
         AS INTEGER) AS round, update_ts
FROM purchase_changes WHERE update_ts IS NOT NULL
"""
