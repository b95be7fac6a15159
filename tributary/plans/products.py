"""Product event jobs over a topic of framed Avro keys and values.

Keys hold a user record (schema id 1: ``userId``); values hold a product
record (schema id 2: ``color, productType, designType``). All fields are
optional strings. Records whose value does not decode go to a quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.avro import decoder, framed_record
from tributary.operators.quality import VALID, read_outcome, write_outcomes
from tributary.session import new_run_dir
from tributary.sources.files import read_table, stream_table

# Registered schema ids of the key (user) and value (product) records, and
# their fields in record order.
USER_SCHEMA_ID = 1
PRODUCT_SCHEMA_ID = 2
USER_FIELDS = ["userId"]
PRODUCT_FIELDS = ["color", "productType", "designType"]
DECODED_COLUMNS = ["partition", "offset", "userId", *PRODUCT_FIELDS]


def product_records(spark: SparkSession, folder: str, streaming: bool = False) -> DataFrame:
    """The products topic as recorded topic rows, read from the earliest offset."""
    if streaming:
        return stream_table(spark, folder, "product_records")
    return read_table(spark, folder, "product_records")


def decode_products(records: DataFrame) -> DataFrame:
    """Records with ``ok`` (the value decoded) and the decoded user and product fields."""
    user = decoder(USER_SCHEMA_ID, USER_FIELDS)(F.col("key"))
    product = decoder(PRODUCT_SCHEMA_ID, PRODUCT_FIELDS)(F.col("value"))
    return records.select("partition", "offset", "key", "value",
                          user.alias("_u"), product.alias("_p")).select(
        "partition", "offset", "key", "value", F.col("_p.ok").alias("ok"),
        F.when(F.col("_u.ok"), F.col("_u.userId")).alias("userId"),
        *[F.col(f"_p.{n}").alias(n) for n in PRODUCT_FIELDS])


def product_avro_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded product events, with records whose value fails quarantined.

    One pass decodes every record once and writes both sides under
    ``<run>/checked``: decoded fields to ``outcome=valid`` and the raw key and
    value bytes of failures to ``outcome=quarantine``.
    """
    run = new_run_dir(spark, "product_avro_decode")
    ok = F.col("ok")
    checked = decode_products(product_records(spark, folder)).select(
        "partition", "offset", "ok",
        F.when(~ok, F.col("key")).alias("key"), F.when(~ok, F.col("value")).alias("value"),
        "userId", *PRODUCT_FIELDS)
    write_outcomes(checked, ok, f"{run}/checked", drop=("ok",))
    return read_outcome(spark, f"{run}/checked", VALID, checked.drop("ok").schema) \
        .select(*DECODED_COLUMNS)


def decoded_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product events whose value decodes, with the user id where the key decodes."""
    return decode_products(product_records(spark, folder)).where("ok").select(*DECODED_COLUMNS)


def product_line(user: str = "userId") -> F.Column:
    """``user->color:design:type`` with each missing field written as empty text."""
    def part(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(""))
    return F.concat(part(user), F.lit("->"), part("color"), F.lit(":"), part("designType"),
                    F.lit(":"), part("productType"))


def product_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One display line per decoded product event."""
    return decoded_products(spark, folder).select("partition", "offset",
                                                  product_line().alias("line"))


def encode_products(products: DataFrame) -> DataFrame:
    """Framed Avro key (user record) and value (product record) per row."""
    return products.select(
        "partition", "offset",
        framed_record(USER_SCHEMA_ID, [F.col("userId")]).alias("key"),
        framed_record(PRODUCT_SCHEMA_ID, [F.col(n) for n in PRODUCT_FIELDS]).alias("value"))


def product_avro_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Re-publish the decoded product table as framed Avro records."""
    return encode_products(decoded_products(spark, folder))


def product_combo_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded events per (color, productType, designType), NULLs as groups."""
    return decoded_products(spark, folder).groupBy(*PRODUCT_FIELDS) \
        .agg(F.count(F.lit(1)).alias("n"))
