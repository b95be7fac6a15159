"""The broker and database wiring, with the recorded topics standing in for
the broker and folders standing in for the sinks."""

from __future__ import annotations

import os

from tests.helpers import duck, duck_rows, scale_dir, spark_rows
from tributary.plans import live, purchase_feed, purchases, words
from tributary.sources.files import TOPIC_RECORDS, stream_table
from tributary.streaming.runner import StreamRun, batch_writer, final_state, written_batches


def _recorded(spark, folder, table):
    def read(spark_, topic, bootstrap, *args, **kwargs):
        return stream_table(spark_, folder, table, schema=TOPIC_RECORDS)
    return read


def _folder_sink(run, started):
    def write(df, topic, bootstrap, checkpoint=None, mode="append", **options):
        query = (df.writeStream.outputMode(mode).foreachBatch(batch_writer(run.output))
                 .option("checkpointLocation", run.checkpoint).trigger(availableNow=True).start())
        started.append((topic, query))
        return query
    return write


def test_word_count_changelog_from_a_lines_topic(spark, scratch, monkeypatch):
    folder = scale_dir("sf0.01")
    lines_topic = os.path.join(scratch, "lines")
    # The lines topic is the text table shaped as topic records, built here.
    from pyspark.sql import functions as F
    spark.read.parquet(os.path.join(folder, "text_lines.parquet")).select(
        F.lit("lines").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.col("arrived_at").alias("timestamp"),
        F.lit(0).alias("timestampType"), F.lit(None).cast("binary").alias("key"),
        F.encode("value", "UTF-8").alias("value")).write.parquet(
        os.path.join(lines_topic, "line_records.parquet"))
    run, started = StreamRun(os.path.join(scratch, "job")), []
    monkeypatch.setattr(live, "read_topic", _recorded(spark, lines_topic, "line_records"))
    monkeypatch.setattr(live, "write_topic", _folder_sink(run, started))
    live.publish_word_counts(spark, "broker:9092", run.checkpoint).awaitTermination()
    schema = words.changelog_records(words.word_counts(
        words.lines(spark, folder), words.normalized_words)).schema
    got = final_state(spark, run.output, schema, "update", ["key"])
    assert spark_rows(got) == duck_rows(duck(folder), words.WORD_COUNT_CHANGELOG_SQL)


def test_purchase_topic_is_served_into_the_table(spark, scratch, monkeypatch):
    folder = scale_dir("sf0.001")
    feed = purchase_feed.publish_feed(spark, folder, os.path.join(scratch, "topic"))
    training = purchases.PurchaseTraining(spark, folder)
    model = training.model(**purchases.IMPLICIT)
    catalogue = purchases.catalogue_of(purchases.retail_lines(spark, folder))
    table = StreamRun(os.path.join(scratch, "table"))

    def read(spark_, topic, bootstrap, *args, **kwargs):
        from tributary.sources.files import stream_folder
        from pyspark.sql import types as T
        schema = T.StructType([T.StructField("topic", T.StringType()),
                               T.StructField("key", T.BinaryType()),
                               T.StructField("value", T.StringType())])
        return stream_folder(spark_, feed, schema)

    def jdbc(url, name, properties, transform=None):
        return batch_writer(table.output, transform=lambda b, i: transform(b, i))

    monkeypatch.setattr(live, "read_topic", read)
    monkeypatch.setattr(live, "jdbc_batch_writer", jdbc)
    query = live.serve_purchase_topic(spark, "broker:9092", model, catalogue, "jdbc:db", "recs",
                                      {}, os.path.join(scratch, "ck"), every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    from pyspark.sql import types as T

    labelled = T.StructType([f for f in purchase_feed.RECOMMENDATION_SCHEMA.fields
                             if f.name not in ("create_ts", "batch_id")])
    rows = written_batches(spark, table.output, labelled).collect()
    assert rows and all(r.StockCode is not None and r.customerid for r in rows)
