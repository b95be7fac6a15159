"""Crime report jobs over a folder that receives report files.

Reports arrive as all-string CSV-like rows with an arrival time. The jobs
project them, validate them into a clean table and a quarantine, and total
the convictions per borough, category, arrival time or time window. The
count column ``value`` is text; it is read leniently (a fraction is dropped,
anything unusable becomes NULL) so one bad row never stops a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions import plain_count, whole_number
from tributary.operators.quality import QUARANTINE, VALID, read_outcome, write_outcomes
from tributary.operators.ranking import leaderboard
from tributary.operators.relational import count_by, project, sql_over, sum_by
from tributary.operators.windows import sliding_sum, tumbling_sum
from tributary.session import new_run_dir, stored
from tributary.sources.files import read_table, stream_table
from tributary.streaming.runner import run_to_completion


# State partitions of the running totals per borough. Every partition reports to the driver
# in every batch, and a batch takes few files, so there are only as many as few keys need.
TOTALS_PARTITIONS = 8


def reports(spark: SparkSession, folder: str, streaming: bool = False,
            files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """The report rows with their fixed schema, from Parquet or CSV files."""
    if streaming:
        return stream_table(spark, folder, "crime_reports", fmt=fmt,
                            files_per_trigger=files_per_trigger)
    return read_table(spark, folder, "crime_reports", fmt=fmt)


def convictions(value: Column | str = "value") -> Column:
    """The report count: trimmed integer text, fraction dropped, else NULL."""
    return whole_number(value, dtype="bigint", signed=True)


def crime_report_projection(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """Borough, year, month and the count as ``convictions``, appended per file."""
    rows = project(reports(spark, folder, streaming=True, fmt=fmt),
                   ["borough", "year", "month", "value"], {"value": "convictions"})
    return run_to_completion(rows, "crime_report_projection", mode="append")


def crime_count_by_borough(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """Reports per borough text, largest first, re-emitted whole on every trigger."""
    counts = leaderboard(count_by(reports(spark, folder, streaming=True, fmt=fmt),
                                  ["borough"], "n_reports"), "n_reports", ["borough"])
    result = run_to_completion(counts, "crime_count_by_borough", mode="complete")
    return leaderboard(result, "n_reports", ["borough"])


def convictions_by_borough(spark: SparkSession, folder: str,
                           files_per_trigger: int = 2, fmt: str = "parquet") -> DataFrame:
    """Running total of convictions per borough, largest first.

    The stream takes at most ``files_per_trigger`` new files per batch and
    emits the boroughs each batch changed.
    """
    totals = (reports(spark, folder, streaming=True, files_per_trigger=files_per_trigger,
                      fmt=fmt)
              .groupBy("borough").agg(F.sum(convictions()).alias("convictions")))
    result = run_to_completion(totals, "convictions_by_borough", mode="update", keys=["borough"],
                               partitions=TOTALS_PARTITIONS)
    return leaderboard(result, "convictions", ["borough"])


# SQL a user runs over the report stream, registered as a view for the
# query (``{source}``); the year is a named parameter.
CATEGORY_FOR_YEAR_QUERY = """
SELECT major_category, sum(convictions) AS convictions
FROM {source}
WHERE year = :year
GROUP BY major_category
"""


def convictions_by_category_for_year(spark: SparkSession, folder: str,
                                     year: str = "2016", fmt: str = "parquet") -> DataFrame:
    """SQL over the report stream: convictions per major category for one year."""
    typed = reports(spark, folder, streaming=True, fmt=fmt) \
        .withColumn("convictions", convictions())
    totals = sql_over(typed, CATEGORY_FOR_YEAR_QUERY, {"year": year})
    result = run_to_completion(totals, "convictions_by_category_for_year", mode="complete")
    return leaderboard(result, "convictions", ["major_category"])


def convictions_by_arrival_time(spark: SparkSession, folder: str,
                                fmt: str = "parquet") -> DataFrame:
    """Convictions per exact arrival timestamp (no window)."""
    return sum_by(reports(spark, folder, fmt=fmt), ["received_at"], convictions(), "convictions")


def convictions_sliding_window(spark: SparkSession, folder: str, size: str = "10 seconds",
                               slide: str = "5 seconds", fmt: str = "parquet") -> DataFrame:
    """Convictions per sliding window of arrival time, largest first."""
    typed = reports(spark, folder, fmt=fmt).select("received_at", convictions().alias("_conv"))
    out = sliding_sum(typed, "received_at", F.col("_conv"), "convictions", size, slide)
    return out.orderBy(F.col("convictions").desc_nulls_last(), "window_start")


def convictions_tumbling_window(spark: SparkSession, folder: str,
                                size: str = "10 seconds", fmt: str = "parquet") -> DataFrame:
    """Convictions per non-overlapping window of arrival time."""
    typed = reports(spark, folder, fmt=fmt).select("received_at", convictions().alias("_conv"))
    return tumbling_sum(typed, "received_at", F.col("_conv"), "convictions", size)


def convictions_by_borough_month(spark: SparkSession, folder: str,
                                 fmt: str = "parquet") -> DataFrame:
    """Convictions and report count per borough, offence year and month."""
    return (reports(spark, folder, fmt=fmt)
            .groupBy("borough", whole_number("year", signed=True).alias("year"),
                     whole_number("month", signed=True).alias("month"))
            .agg(F.sum(convictions()).alias("convictions"),
                 F.count(F.lit(1)).alias("n_reports")))


REPORT_COLUMNS = ["lsoa_code", "borough", "major_category", "minor_category", "value", "year",
                  "month", "received_at"]


def crime_duplicate_reports(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """Report rows received more than once (a file dropped twice), with copies.

    Totals count every copy; this report shows which rows inflate them.
    """
    return (reports(spark, folder, fmt=fmt).groupBy(*REPORT_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1))


def rejection_reason() -> Column:
    """Why a report row is unusable, or NULL for a good row.

    The count, year and month must be plain non-negative whole numbers in
    digits; the year must have four digits and the month lie in 1..12.
    """
    year, month = F.trim("year"), F.trim("month")
    return (F.when(~plain_count("value"), "value")
            .when(~plain_count("year") | (F.length(year) != 4), "year")
            .when(~plain_count("month")
                  | ~F.coalesce(month.try_cast("int").between(1, 12), F.lit(False)), "month"))


def validated_reports(df: DataFrame) -> DataFrame:
    """Every report row with ``reason`` (NULL for good rows)."""
    return df.withColumn("reason", rejection_reason())


def crime_report_validation(spark: SparkSession, folder: str,
                            fmt: str = "parquet") -> DataFrame:
    """Split report files into a clean table and a quarantine, in one pass.

    Rows are written once under ``<run>/checked``: good rows to
    ``outcome=valid`` and bad rows, with their reason, to
    ``outcome=quarantine``; the result lists every row with its reason.
    """
    run = new_run_dir(spark, "crime_report_validation")
    checked = validated_reports(reports(spark, folder, fmt=fmt))
    write_outcomes(checked, F.col("reason").isNull(), f"{run}/checked")
    valid = read_outcome(spark, f"{run}/checked", VALID, checked.schema)
    bad = read_outcome(spark, f"{run}/checked", QUARANTINE, checked.schema)
    return valid.unionByName(bad)


def crime_trends(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """Per borough and category, every month with its last 12 months against the 12 before.

    Months run without gaps from the first to the last of all reports. Boroughs are compared
    without regard to case; reports with an unusable year or month are left out, and unusable
    counts are 0.
    """
    year, month = F.trim("year"), F.trim("month")
    months = F.when(year.rlike(r"^[0-9]{4}\z") & month.rlike(r"^[0-9]+\z"),
                    F.when(month.try_cast("int").between(1, 12), year.cast("int") * 12 + month.try_cast("int") - 1))
    monthly = (reports(spark, folder, fmt=fmt)
               .select(F.lower(F.trim("borough")).alias("borough"), "major_category", months.alias("at"),
                       F.coalesce(convictions(), F.lit(0)).alias("n"))
               .where("at IS NOT NULL").groupBy("borough", "major_category", "at").agg(F.sum("n").alias("convictions")))
    monthly = stored(monthly, "crime_trends")
    first, last = monthly.agg(F.min("at"), F.max("at")).first()
    # A row for every month of every pair, those without reports included.
    pairs = monthly.select(F.col("borough").alias("_borough"), F.col("major_category").alias("_category")).distinct()
    calendar = pairs.withColumn("_at", F.explode(F.sequence(F.lit(first).cast("int"), F.lit(last).cast("int"))))
    known = (F.col("borough").eqNullSafe(F.col("_borough")) & F.col("major_category").eqNullSafe(F.col("_category"))
             & (F.col("at") == F.col("_at")))
    order = Window.partitionBy("_borough", "_category").orderBy("_at")
    year_to = lambda end: F.when(F.col("_at") - first >= end + 11, F.sum("count").over(order.rowsBetween(-end - 11, -end)))
    trends = (calendar.join(monthly, known, "left").withColumn("count", F.coalesce("convictions", F.lit(0)))
              .withColumn("last_12", year_to(0)).withColumn("previous_12", year_to(12))) if first is not None else \
        calendar.select("*", *[F.lit(None).cast("bigint").alias(c) for c in ("count", "last_12", "previous_12")])
    change = F.when(F.col("previous_12") != 0, F.col("last_12") / F.col("previous_12") - 1)
    return trends.select(F.col("_borough").alias("borough"), F.col("_category").alias("major_category"),
                         F.floor(F.col("_at") / 12).cast("int").alias("year"), (F.col("_at") % 12 + 1).cast("int").alias("month"),
                         F.col("count").alias("convictions"), "last_12", "previous_12", change.alias("change"))


# --- expected-result SQL (DuckDB, one view per table) ------------------------------

_TYPED_REPORTS_SQL = r"""
WITH typed AS (
  SELECT *,
    CASE WHEN regexp_matches(trim(value), '^-?[0-9]+(\.[0-9]*)?$')
         THEN TRY_CAST(regexp_extract(trim(value), '^(-?[0-9]+)', 1) AS BIGINT) END AS conv
  FROM crime_reports
)
"""

CRIME_REPORT_PROJECTION_SQL = """
SELECT borough, year, month, value AS convictions FROM crime_reports
"""

CRIME_COUNT_BY_BOROUGH_SQL = """
SELECT borough, count(*) AS n_reports FROM crime_reports GROUP BY borough
ORDER BY n_reports DESC, borough NULLS LAST
"""

CONVICTIONS_BY_BOROUGH_SQL = _TYPED_REPORTS_SQL + """
SELECT borough, CAST(sum(conv) AS BIGINT) AS convictions FROM typed GROUP BY borough
ORDER BY convictions DESC NULLS LAST, borough NULLS LAST
"""

CONVICTIONS_BY_CATEGORY_FOR_YEAR_SQL = _TYPED_REPORTS_SQL + """
SELECT major_category, CAST(sum(conv) AS BIGINT) AS convictions FROM typed
WHERE year = '2016' GROUP BY major_category
ORDER BY convictions DESC NULLS LAST, major_category
"""

CONVICTIONS_BY_ARRIVAL_TIME_SQL = _TYPED_REPORTS_SQL + """
SELECT received_at, CAST(sum(conv) AS BIGINT) AS convictions FROM typed GROUP BY received_at
"""

CONVICTIONS_SLIDING_WINDOW_SQL = _TYPED_REPORTS_SQL + """
, copies AS (
  SELECT conv, received_at, unnest([0, 1]) AS k FROM typed
), expanded AS (
  SELECT conv, (epoch_us(received_at) // 5000000 - k) * 5000000 AS ws FROM copies
)
SELECT to_timestamp(ws // 1000000) AS window_start, to_timestamp(ws // 1000000 + 10) AS window_end,
       CAST(sum(conv) AS BIGINT) AS convictions
FROM expanded GROUP BY ws ORDER BY convictions DESC NULLS LAST, ws
"""

CONVICTIONS_TUMBLING_WINDOW_SQL = _TYPED_REPORTS_SQL + """
SELECT to_timestamp(epoch_us(received_at) // 10000000 * 10) AS window_start,
       to_timestamp(epoch_us(received_at) // 10000000 * 10 + 10) AS window_end,
       CAST(sum(conv) AS BIGINT) AS convictions
FROM typed GROUP BY 1, 2
"""

CONVICTIONS_BY_BOROUGH_MONTH_SQL = _TYPED_REPORTS_SQL + r"""
SELECT borough,
  CASE WHEN regexp_matches(trim(year), '^-?[0-9]+(\.[0-9]*)?$')
       THEN TRY_CAST(regexp_extract(trim(year), '^(-?[0-9]+)', 1) AS INTEGER) END AS year,
  CASE WHEN regexp_matches(trim(month), '^-?[0-9]+(\.[0-9]*)?$')
       THEN TRY_CAST(regexp_extract(trim(month), '^(-?[0-9]+)', 1) AS INTEGER) END AS month,
  CAST(sum(conv) AS BIGINT) AS convictions, count(*) AS n_reports
FROM typed GROUP BY 1, 2, 3
"""

CRIME_DUPLICATE_REPORTS_SQL = """
SELECT lsoa_code, borough, major_category, minor_category, value, year, month, received_at,
       count(*) AS copies
FROM crime_reports GROUP BY ALL HAVING count(*) > 1
"""

CRIME_REPORT_VALIDATION_SQL = r"""
SELECT lsoa_code, borough, major_category, minor_category, value, year, month, received_at,
  CASE WHEN NOT coalesce(regexp_matches(trim(value), '^[0-9]+$'), false) THEN 'value'
       WHEN NOT coalesce(regexp_matches(trim(year), '^[0-9]{4}$'), false) THEN 'year'
       WHEN NOT coalesce(regexp_matches(trim(month), '^[0-9]+$'), false)
            OR NOT (TRY_CAST(trim(month) AS INTEGER) BETWEEN 1 AND 12) THEN 'month'
  END AS reason
FROM crime_reports
"""

CRIME_TRENDS_SQL = r"""
WITH used AS (
  SELECT lower(trim(borough)) AS borough, major_category,
         CAST(trim(year) AS INTEGER) * 12 + TRY_CAST(trim(month) AS INTEGER) - 1 AS m,
         CASE WHEN regexp_matches(trim(value), '^-?[0-9]+(\.[0-9]*)?$')
              THEN TRY_CAST(regexp_extract(trim(value), '^(-?[0-9]+)', 1) AS BIGINT) END AS n
  FROM crime_reports
  WHERE regexp_matches(trim(year), '^[0-9]{4}$') AND regexp_matches(trim(month), '^[0-9]+$')
        AND TRY_CAST(trim(month) AS INTEGER) BETWEEN 1 AND 12),
months AS (SELECT unnest(generate_series(min(m), max(m))) AS m, min(m) AS first FROM used),
pairs AS (SELECT DISTINCT borough, major_category FROM used),
monthly AS (
  SELECT p.borough, p.major_category, c.m, c.first, coalesce(sum(u.n), 0) AS convictions
  FROM pairs p CROSS JOIN months c LEFT JOIN used u
       ON u.m = c.m AND u.borough IS NOT DISTINCT FROM p.borough AND u.major_category = p.major_category
  GROUP BY ALL),
sums AS (
  SELECT *, CASE WHEN m - first >= 11 THEN sum(convictions) OVER (pair ROWS 11 PRECEDING) END AS last_12,
         CASE WHEN m - first >= 23 THEN sum(convictions) OVER (pair ROWS BETWEEN 23 PRECEDING AND 12 PRECEDING) END AS previous_12
  FROM monthly WINDOW pair AS (PARTITION BY borough, major_category ORDER BY m))
SELECT borough, major_category, CAST(m // 12 AS INTEGER) AS year, CAST(m % 12 + 1 AS INTEGER) AS month,
       CAST(convictions AS BIGINT) AS convictions, CAST(last_12 AS BIGINT) AS last_12, CAST(previous_12 AS BIGINT) AS previous_12,
       CASE WHEN previous_12 <> 0 THEN last_12::DOUBLE / previous_12 - 1 END AS change
FROM sums
"""
