"""Readers for tables and for folders that receive files.

Schemas are fixed and applied on read; nothing is inferred. A table lives in
a folder as ``<name>.parquet`` (or ``<name>.csv`` with a header), which is one
file or a folder of part files. The stream reader takes both, and follows a
table folder for files that are added to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _strings(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


def _topic_schema() -> T.StructType:
    return T.StructType([
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
    ])


# Fixed input schemas, every field nullable. Text drops are all strings;
# the times are stamped by the receiving side.
CUSTOMER_PROFILES = _strings("Customer_ID", "Gender", "Age")
SPEND_EVENTS = T.StructType(_strings("Customer_ID", "Transaction_Amount",
                                     "Transaction_Rating").fields
                            + [T.StructField("ts", T.TimestampType(), True)])
CRIME_REPORTS = T.StructType(_strings("lsoa_code", "borough", "major_category",
                                      "minor_category", "value", "year", "month").fields
                             + [T.StructField("received_at", T.TimestampType(), True)])
TEXT_LINES = T.StructType([T.StructField("value", T.StringType(), True),
                           T.StructField("arrived_at", T.TimestampType(), True)])
USER_REQUESTS = TEXT_LINES
TOPIC_RECORDS = _topic_schema()
RETAIL_SALES = T.StructType([
    T.StructField("InvoiceNo", T.StringType(), True),
    T.StructField("StockCode", T.LongType(), True),
    T.StructField("Description", T.StringType(), True),
    T.StructField("Quantity", T.LongType(), True),
    T.StructField("InvoiceDate", T.StringType(), True),
    T.StructField("UnitPrice", T.DoubleType(), True),
    T.StructField("CustomerID", T.LongType(), True),
    T.StructField("Country", T.StringType(), True),
])
MOVIE_RATINGS = _strings("userID", "movieId", "rating", "timestamp")
MOVIE_TITLES = _strings("movieId", "title", "genres")
PURCHASE_CHANGES = T.StructType([
    T.StructField("id", T.LongType(), True),
    T.StructField("customerid", T.StringType(), True),
    T.StructField("invoice_id", T.StringType(), True),
    T.StructField("socketcode", T.StringType(), True),
    T.StructField("create_ts", T.TimestampType(), True),
    T.StructField("update_ts", T.TimestampType(), True),
])

SCHEMAS: dict[str, T.StructType] = {
    "customer_profiles": CUSTOMER_PROFILES,
    "spend_events": SPEND_EVENTS,
    "crime_reports": CRIME_REPORTS,
    "text_lines": TEXT_LINES,
    "user_requests": USER_REQUESTS,
    "post_records": TOPIC_RECORDS,
    "command_records": TOPIC_RECORDS,
    "product_records": TOPIC_RECORDS,
    "retail_sales": RETAIL_SALES,
    "movie_ratings": MOVIE_RATINGS,
    "movie_titles": MOVIE_TITLES,
    "purchase_changes": PURCHASE_CHANGES,
}


# Every CSV file has a header, and a quote inside quoted text is doubled.
CSV_OPTIONS = {"header": "true", "escape": '"'}


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    """Where table ``name`` lives in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, folder: str, name: str,
               schema: T.StructType | None = None, fmt: str = "parquet",
               line_breaks: bool = False) -> DataFrame:
    """Read table ``name`` from ``folder`` with its fixed schema.

    CSV files are read with a header and the given schema, never inferred; a quote
    inside quoted text is doubled. With ``line_breaks`` quoted text may go over several
    lines; each file is then read by one task, so exports should have many files.
    """
    schema = schema or SCHEMAS[name]
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS).option("multiLine", line_breaks)
    return reader.format(fmt).load(table_path(folder, name, fmt))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan CSV files with a header; every column is a string unless ``schema`` is given."""
    reader = spark.read.options(**CSV_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def stream_lines(spark: SparkSession, path: str | None = None, fmt: str = "text",
                 with_timestamp: bool = False, **options: str) -> DataFrame:
    """Stream text lines as ``value`` (and ``timestamp`` when asked).

    With ``fmt="text"`` new files in ``path`` are read line by line and, with
    ``with_timestamp``, stamped with the micro-batch time. Other formats, such
    as ``socket`` with ``host``, ``port`` and ``includeTimestamp``, pass
    their options straight to Spark.
    """
    from pyspark.sql import functions as F

    reader = spark.readStream.format(fmt)
    for key, value in options.items():
        reader = reader.option(key, value)
    lines = reader.load(path) if path is not None else reader.load()
    if with_timestamp and fmt == "text":
        lines = lines.withColumn("timestamp", F.current_timestamp())
    return lines


def stream_folder(spark: SparkSession, folder: str, schema: T.StructType,
                  pattern: str = "*.parquet", fmt: str = "parquet",
                  files_per_trigger: int | None = None, line_breaks: bool = False,
                  bytes_per_trigger: int | None = None) -> DataFrame:
    """Stream the files matching ``pattern`` as they arrive in ``folder``.

    ``files_per_trigger`` caps how many new files one micro-batch takes, or
    ``bytes_per_trigger`` how large they are together, but it takes at least one;
    ``None`` takes all that are waiting. CSV files are read as by ``read_table``.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS).option("multiLine", line_breaks)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", bytes_per_trigger)
    return reader.format(fmt).load(folder)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in any store that Spark can reach."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in any store that Spark can reach."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = where.getFileSystem(spark._jsc.hadoopConfiguration())
    return store.exists(where) and store.getFileStatus(where).isDirectory()


def stream_table(spark: SparkSession, folder: str, name: str,
                 schema: T.StructType | None = None, fmt: str = "parquet",
                 files_per_trigger: int | None = None,
                 bytes_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name`` of ``folder``: its part files as they arrive, or its one file."""
    schema, path = schema or SCHEMAS[name], table_path(folder, name, fmt)
    where, pattern = (path, "*") if is_folder(spark, path) else (folder, f"{name}.{fmt}")
    return stream_folder(spark, where, schema, pattern, fmt, files_per_trigger, bytes_per_trigger=bytes_per_trigger)
