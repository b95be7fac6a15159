"""Topic records: reading, decoding, replaying and de-duplicating.

A topic is any DataFrame with the columns a topic reader returns: ``topic,
partition, offset, timestamp, timestampType, key, value``. On a cluster with
the Kafka connector these come from ``read_topic``; recorded topics are
read from files with the same schema. All operators below work on either,
batch or streaming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions.text import utf8_text

RECORD_COLUMNS = ["topic", "partition", "offset", "timestamp", "timestampType", "key", "value"]


def read_topic(spark: SparkSession, topic: str, bootstrap_servers: str,
               starting_offsets: str = "earliest", streaming: bool = True,
               **options: str) -> DataFrame:
    """Subscribe to every partition of ``topic`` on a broker.

    ``starting_offsets`` is ``earliest``, ``latest`` or a JSON map such as
    ``{"posts": {"0": 15}}``. Extra ``options`` pass through as
    ``kafka.*`` settings. Needs the Spark Kafka connector on the classpath.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def decoded(records: DataFrame, key_name: str = "key", value_name: str = "value") -> DataFrame:
    """Records with key and value decoded from UTF-8 (invalid bytes become U+FFFD)."""
    return records.select("partition", "offset", "timestamp",
                          utf8_text("key").alias(key_name), utf8_text("value").alias(value_name))


def json_object_text(value: Column | str) -> Column:
    """The text of a value that is valid UTF-8 and one JSON object as a whole, else NULL.

    Spark's parsers stop after the first value. Put into an array and into an
    object, anything that follows makes one of the two invalid.
    """
    text = utf8_text(value)
    strict = {"allowSingleQuotes": "false"}
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", strict)
    named = F.from_json(F.concat(F.lit('{"value":'), text, F.lit("}")), "value string", strict)["value"]
    raw = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.when(F.is_valid_utf8(raw) & (F.size(listed) == 1) & named.startswith("{"), text)


# JSON types, as Spark names them, that fit a field of each type.
_FITTING = {"string": ["STRING"], "bigint": ["BIGINT"], "array<string>": ["ARRAY<STRING>", "ARRAY<VOID>"]}


def decode_json_topic(records: DataFrame, schema: T.StructType,
                      keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Parse each UTF-8 JSON value with the fixed ``schema`` and flatten it.

    Field names match case-sensitively; missing fields, and fields whose JSON
    type does not fit, are NULL; a value that is not a JSON object gives all
    fields NULL. The ``keep`` columns are carried along. Fields are text, whole
    numbers or lists of text.
    """
    return records.select(*keep, json_fields(json_object_text("value"), schema).alias("_json")).select(
        *keep, *[typed_field(F.col(f"_json.{f.name}"), f.dataType).alias(f.name) for f in schema.fields])


def json_fields(text: Column, schema: T.StructType) -> Column:
    """The fields of a JSON object with the types they have there."""
    return F.from_json(text, ", ".join(f"`{f.name}` variant" for f in schema.fields), {"allowSingleQuotes": "false"})


def typed_field(field: Column, kind: T.DataType) -> Column:
    """A JSON field as ``kind``, or NULL if it has another type."""
    name = kind.simpleString()
    return F.when(F.schema_of_variant(field).isin(_FITTING[name]), field.cast(name))


def encode_json_topic(df: DataFrame, prefix: str, table: str) -> DataFrame:
    """Rows as bare JSON objects on topic ``prefix + table``, key NULL.

    Fields keep the column order, timestamps become whole epoch milliseconds
    and NULLs are written as ``null``.
    """
    fields = [F.unix_millis(F.col(f.name)).alias(f.name)
              if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
              for f in df.schema.fields]
    return df.select(F.lit(prefix + table).alias("topic"), F.lit(None).cast("binary").alias("key"),
                     F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("value"))


def replay_from(records: DataFrame, offsets: dict[int, int]) -> DataFrame:
    """Records of the chosen partitions from an inclusive starting offset.

    Partitions not in ``offsets`` are skipped. The filter is on plain columns,
    so a file scan prunes row groups by their offset statistics.
    """
    if not offsets:
        return records.where(F.lit(False))
    cond = None
    for partition, start in offsets.items():
        term = (F.col("partition") == F.lit(partition)) & (F.col("offset") >= F.lit(start))
        cond = term if cond is None else cond | term
    return records.where(cond)


def drop_redeliveries(records: DataFrame) -> DataFrame:
    """Keep one record per message, a message being equal key and value bytes.

    A retried send repeats key and value at a later offset; the record with
    the smallest partition, then smallest offset, is kept. The choice is a
    ``min`` aggregate, combined on the map side, so a message repeated very
    often costs no more than one sent once. NULL keys are equal to each other.
    """
    first = F.min(F.struct("partition", "offset", "topic", "timestamp", "timestampType"))
    # Grouping sorts by its first column; a hash there spares comparing long values.
    kept = records.groupBy(F.xxhash64("key", "value").alias("_hash"), "key", "value").agg(first.alias("_first"))
    return kept.select(*[F.col(f"_first.{c}").alias(c) if c not in ("key", "value") else F.col(c)
                         for c in RECORD_COLUMNS])


def message_id() -> Column:
    """A digest that only records with equal key and value share; a null key differs from an empty one."""
    size = F.coalesce(F.octet_length("key").cast("string"), F.lit("none"))
    return F.md5(F.concat(F.encode(size, "UTF-8"), F.lit(b":"), F.coalesce("key", F.lit(b"")),
                          F.coalesce("value", F.lit(b""))))


def first_sends(records: DataFrame) -> DataFrame:
    """Where the earliest send of each message is: ``message, timestamp, partition, offset``.

    Equal timestamps go to the smaller partition, then offset. A stream of records keeps one
    row of state per message and needs update mode.
    """
    return (records.groupBy(message_id().alias("message"))
            .agg(F.min(F.struct("timestamp", "partition", "offset")).alias("first"))
            .select("message", "first.timestamp", "first.partition", "first.offset"))


def delivery_report(records: DataFrame) -> DataFrame:
    """Where records landed: count and offset and time ranges per partition."""
    return records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n"), F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"), F.min("timestamp").alias("min_ts"),
        F.max("timestamp").alias("max_ts"))


def keyed_records(df: DataFrame, key: str, value: str) -> DataFrame:
    """Shape rows as string key/value records ready for a topic writer."""
    return df.select(F.col(key).cast("string").alias("key"),
                     F.col(value).cast("string").alias("value"))


def write_topic(df: DataFrame, topic: str, bootstrap_servers: str, checkpoint: str | None = None,
                mode: str = "append", **options: str):
    """Publish key/value records to ``topic`` with idempotent, acknowledged sends.

    Streaming input returns the started query (``mode`` is its output mode),
    batch input writes and returns None. Needs the Spark Kafka connector on
    the classpath.
    """
    settings = {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic,
                "kafka.enable.idempotence": "true", "kafka.acks": "all",
                "kafka.compression.type": "snappy", "kafka.linger.ms": "20",
                "kafka.batch.size": str(32 * 1024),
                "kafka.max.in.flight.requests.per.connection": "5"}
    settings.update(options)
    if df.isStreaming:
        writer = df.writeStream.outputMode(mode).format("kafka").options(**settings)
        if checkpoint:
            writer = writer.option("checkpointLocation", checkpoint)
        return writer.start()
    df.write.format("kafka").options(**settings).save()
    return None
