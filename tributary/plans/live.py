"""The streaming jobs wired to a broker and a database instead of folders.

Each function reads a topic with Spark's Kafka source, applies the same
transform its folder-based job uses, and writes to a topic or a database
table with a checkpoint, so a restart neither loses nor repeats output. They
need the Spark Kafka connector (and a JDBC driver for the database sink) on
the classpath; the transforms themselves are the tested ones.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions import normalized_words
from tributary.plans import movies, posts, purchase_feed, words
from tributary.sources.files import stream_lines
from tributary.sources.topics import decoded, read_topic, write_topic
from tributary.streaming.runner import for_each_batch
from tributary.streaming.sinks import jdbc_batch_writer


def _string_records(records: DataFrame) -> DataFrame:
    return records.select(F.col("key").cast("string"), F.col("value").cast("string"))


def publish_hashtags(spark: SparkSession, bootstrap: str, checkpoint: str,
                     source: str = "posts", target: str = "hashtags"):
    """Posts topic (from the earliest offset) to a topic of (author, hashtag)."""
    records = posts.hashtag_records(decoded(read_topic(spark, source, bootstrap), "author",
                                            "text"))
    return write_topic(_string_records(records), target, bootstrap, checkpoint)


def publish_keyword_posts(spark: SparkSession, bootstrap: str, checkpoint: str,
                          source: str = "posts", target: str = "raw_posts",
                          keywords=posts.KEYWORDS):
    """Posts with a tracked keyword, forwarded keyed by author."""
    records = posts.keyword_records(decoded(read_topic(spark, source, bootstrap), "author",
                                            "text"), keywords)
    return write_topic(_string_records(records), target, bootstrap, checkpoint)


def publish_word_counts(spark: SparkSession, bootstrap: str, checkpoint: str,
                        source: str = "lines", target: str = "word_counts"):
    """Changed normalised word counts as a changelog topic (8-byte counts)."""
    lines = decoded(read_topic(spark, source, bootstrap), "key", "value")
    counts = words.word_counts(lines, normalized_words)
    return write_topic(words.changelog_records(counts), target, bootstrap, checkpoint,
                       mode="update")


def serve_requests_from_socket(spark: SparkSession, host: str, port: int, model: ALSModel,
                               url: str, table: str, properties: dict[str, str],
                               checkpoint: str, every: str = "5 seconds"):
    """Answer user-id lines from a socket with top movies, appended to a table."""
    lines = stream_lines(spark, fmt="socket", host=host, port=str(port))
    write = jdbc_batch_writer(url, table, properties,
                              transform=lambda b, _: movies.answer_requests(b, model))
    return for_each_batch(lines, write, checkpoint, available_now=False, every=every)


def serve_purchase_topic(spark: SparkSession, bootstrap: str, model: ALSModel,
                         catalogue: DataFrame, url: str, table: str,
                         properties: dict[str, str], checkpoint: str,
                         topic: str = purchase_feed.FEED_PREFIX + purchase_feed.FEED_TABLE,
                         every: str = "5 seconds"):
    """Purchase-change messages to labelled recommendations in a database table.

    Every 5 seconds, each batch's customers get their top items from the
    model loaded once by the caller; a replayed batch id is written once.
    """
    feed = read_topic(spark, topic, bootstrap)
    catalogue = catalogue.select("StockCode", "Description").distinct() \
        .persist(StorageLevel.MEMORY_AND_DISK)
    write = jdbc_batch_writer(
        url, table, properties,
        transform=lambda b, i: purchase_feed.recommend_for_batch(b, i, model, catalogue)
        .drop("create_ts", "batch_id"))
    return for_each_batch(feed, write, checkpoint, available_now=False, every=every)
