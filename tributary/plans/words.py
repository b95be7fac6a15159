"""Word counts over a stream of text lines.

Three splitting rules are offered, because the word-count jobs differ in
what a word is: every piece between single spaces (``split_spaces``), the
same with trailing empty pieces dropped (``split_spaces_trimmed``), and
lowercased runs of ASCII word characters (``normalized_words``).

Counts are grouped aggregates, so Spark combines them on the map side before
the shuffle: a very frequent word costs one partial count per task, not one
row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions import normalized_words, split_spaces, split_spaces_trimmed
from tributary.operators.windows import windowed
from tributary.session import new_run_dir
from tributary.sources.files import read_table, stream_table
from tributary.streaming.replay import replay_by_day
from tributary.streaming.runner import (BATCH_COLUMN, StreamRun, final_state, run_to_completion,
                                        start_stream)

# Word-count branches: a count goes to the first threshold it exceeds.
BRANCH_THRESHOLDS = (100, 10, 2)


def lines(spark: SparkSession, folder: str, streaming: bool = False,
          files_per_trigger: int | None = None) -> DataFrame:
    """Text lines with their arrival time."""
    if streaming:
        return stream_table(spark, folder, "text_lines", files_per_trigger=files_per_trigger)
    return read_table(spark, folder, "text_lines")


SPLITTERS = {"space": split_spaces, "space_trim": split_spaces_trimmed, "word": normalized_words}


def tokenize(df: DataFrame, text: str = "value", mode: str = "space",
             keep: list[str] | None = None) -> DataFrame:
    """One row per token of ``text`` under a named rule: ``space`` (every
    piece between single spaces), ``space_trim`` (trailing empty pieces
    dropped) or ``word`` (lowercased runs of ASCII word characters)."""
    return words_of(df, SPLITTERS[mode], text, keep)


def words_of(df: DataFrame, splitter, text: str = "value",
             keep: list[str] | None = None) -> DataFrame:
    """One row per word of ``text``, carrying the ``keep`` columns along."""
    return df.select(*(keep or []), F.explode(splitter(F.col(text))).alias("word"))


def word_counts(df: DataFrame, splitter=split_spaces, text: str = "value") -> DataFrame:
    """Occurrences of each word; case counts unless the splitter lowercases."""
    return words_of(df, splitter, text).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of space-separated words, re-emitted whole each trigger."""
    counts = word_counts(lines(spark, folder, streaming=True))
    return run_to_completion(counts, "word_count", mode="complete")


def word_count_trimmed(spark: SparkSession, folder: str) -> DataFrame:
    """Word count where each line's trailing empty pieces are dropped first."""
    return word_counts(lines(spark, folder), split_spaces_trimmed)


def word_count_by_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Count of each space-separated word per exact arrival time, no window."""
    return (words_of(lines(spark, folder), split_spaces, keep=["arrived_at"])
            .groupBy("word", "arrived_at").agg(F.count(F.lit(1)).alias("count")))


def normalized_word_count(spark: SparkSession, folder: str,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Case-insensitive count of word-character runs, emitted in update mode."""
    counts = word_counts(lines(spark, folder, streaming=True, files_per_trigger=files_per_trigger),
                         normalized_words)
    return run_to_completion(counts, "normalized_word_count", mode="update", keys=["word"])


def count_as_bytes(count: Column) -> Column:
    """A count as 8 bytes, big-endian two's complement (300 is 00..01 2C)."""
    return F.unhex(F.lpad(F.hex(count.cast("bigint")), 16, "0"))


def changelog_records(counts: DataFrame) -> DataFrame:
    """Counts shaped as changelog records: word as key, 8-byte count as value."""
    return counts.select(F.encode(F.col("word"), "UTF-8").alias("key"),
                         count_as_bytes(F.col("count")).alias("value"))


def word_count_changelog(spark: SparkSession, folder: str,
                         run: StreamRun | None = None) -> DataFrame:
    """Publish changed normalised counts as (key, value) records.

    The records land in the run's output folder, one folder per batch, as a
    topic writer would send them; the result is the last record per key.
    Passing the ``run`` of an earlier call resumes from its checkpoint.
    """
    counts = word_counts(lines(spark, folder, streaming=True), normalized_words)
    records = changelog_records(counts)
    run = run or StreamRun(new_run_dir(spark, "word_count_changelog"))
    query = start_stream(records, run, mode="update")
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return final_state(spark, run.output, records.schema, "update", keys=["key"])


def word_count_changelog_updates(spark: SparkSession, folder: str, run: StreamRun | None = None) -> DataFrame:
    """Every changelog record of a replay of the lines, one micro-batch per UTC day of arrival.

    A batch publishes the words that occur in it, with their count so far. The result has
    ``batch_no`` (days with lines, from 0), ``key`` and ``value``; the last record of a key is its
    final count. Given the ``run`` of an interrupted call, the replay goes on after the last
    finished day.
    """
    run = run or StreamRun(new_run_dir(spark, "word_count_changelog_updates"))
    records = replay_by_day(lines(spark, folder), "arrived_at",
                            lambda days: changelog_records(word_counts(days, normalized_words)), run, mode="update")
    return records.select(F.col(BATCH_COLUMN).cast("int").alias("batch_no"), "key", "value")


def branch_of(count: Column, thresholds=BRANCH_THRESHOLDS) -> Column:
    """Index of the first threshold that ``count`` exceeds, else NULL."""
    expr = None
    for i, limit in enumerate(thresholds):
        expr = F.when(count > limit, i) if expr is None else expr.when(count > limit, i)
    return expr


def word_count_branches(spark: SparkSession, folder: str,
                        thresholds=BRANCH_THRESHOLDS) -> DataFrame:
    """Route each word's final normalised count to its branch folder.

    Words whose count exceeds no threshold are dropped. Each branch is written
    to ``<run>/branch=<i>``; the result is all routed rows.
    """
    routed = (word_counts(lines(spark, folder), normalized_words)
              .withColumn("branch", branch_of(F.col("count"), thresholds).cast("int"))
              .where(F.col("branch").isNotNull()))
    out = new_run_dir(spark, "word_count_branches")
    routed.write.partitionBy("branch").parquet(out)
    return spark.read.schema(routed.schema).parquet(out).select("word", "count", "branch")


def line_word_totals_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, words and non-empty words per hour of arrival.

    Words are counted from the split arrays' sizes, without one row per word.
    """
    parts = split_spaces(F.col("value"))
    # Non-empty pieces between single spaces are the runs of non-space text.
    trimmed = F.trim(F.col("value"))
    nonempty = F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, " +", -1)))
    return windowed(lines(spark, folder), "arrived_at", "1 hour",
                    aggs=[F.count(F.lit(1)).alias("n_lines"),
                          F.sum(F.size(parts)).cast("bigint").alias("n_words"),
                          F.sum(nonempty).cast("bigint").alias("n_nonempty_words")])


def approx_top_words(spark: SparkSession, folder: str, support: float = 0.001) -> DataFrame:
    """Words whose share of all non-empty words exceeds ``support``.

    The counts are exact, map-side combined aggregates, which in Spark cost
    the same shuffle as merging frequency sketches and carry no error. The
    total comes from the word arrays' sizes, a pass with no shuffle.
    """
    text = lines(spark, folder)
    total = text.select(F.sum(F.size(F.filter(normalized_words(F.col("value")),
                                              lambda w: w != ""))).alias("n")).first()["n"] or 0
    counts = (words_of(text, normalized_words).where(F.col("word") != "")
              .groupBy("word").agg(F.count(F.lit(1)).alias("approx_count")))
    return counts.where(F.col("approx_count") > F.lit(total * support))


def approx_distinct_words_daily(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-empty normalised words per UTC day of arrival."""
    words = words_of(lines(spark, folder), normalized_words, keep=["arrived_at"]) \
        .where(F.col("word") != "")
    out = windowed(words, "arrived_at", "1 day",
                   aggs=[F.approx_count_distinct("word", rsd).alias("distinct_words")])
    return out.select(F.col("window_start").alias("day_start"), "distinct_words")


# --- expected-result SQL (DuckDB, one view per table) ------------------------------

_SPACE_WORDS_SQL = """
WITH lines AS (SELECT row_number() OVER () AS lid, value, arrived_at FROM text_lines),
words AS (SELECT lid, arrived_at, unnest(string_split(value, ' ')) AS word FROM lines)
"""

_NORMALIZED_WORDS_SQL = """
WITH lines AS (SELECT row_number() OVER () AS lid, value, arrived_at FROM text_lines),
parts AS (SELECT lid, arrived_at, string_split_regex(lower(value), '[^A-Za-z0-9_]+') AS p
          FROM lines),
exploded AS (SELECT lid, arrived_at, len(p) AS n, unnest(p) AS word,
                    unnest(generate_series(1, len(p))) AS i FROM parts),
last AS (SELECT lid, max(CASE WHEN word <> '' THEN i ELSE 0 END) AS li FROM exploded GROUP BY lid),
words AS (SELECT e.* FROM exploded e JOIN last USING (lid) WHERE e.n = 1 OR e.i <= last.li)
"""

WORD_COUNT_SQL = _SPACE_WORDS_SQL + """
SELECT word, count(*) AS count FROM words GROUP BY word
"""

WORD_COUNT_TRIMMED_SQL = """
WITH lines AS (SELECT row_number() OVER () AS lid, value FROM text_lines),
parts AS (SELECT lid, string_split(value, ' ') AS p FROM lines),
exploded AS (SELECT lid, len(p) AS n, unnest(p) AS word, unnest(generate_series(1, len(p))) AS i
             FROM parts),
last AS (SELECT lid, max(CASE WHEN word <> '' THEN i ELSE 0 END) AS li FROM exploded GROUP BY lid)
SELECT word, count(*) AS count FROM exploded e JOIN last USING (lid)
WHERE e.n = 1 OR e.i <= last.li GROUP BY word
"""

WORD_COUNT_BY_ARRIVAL_SQL = _SPACE_WORDS_SQL + """
SELECT word, arrived_at, count(*) AS count FROM words GROUP BY word, arrived_at
"""

NORMALIZED_WORD_COUNT_SQL = _NORMALIZED_WORDS_SQL + """
SELECT word, count(*) AS count FROM words GROUP BY word
"""

WORD_COUNT_CHANGELOG_SQL = _NORMALIZED_WORDS_SQL + """
SELECT encode(word) AS key, unhex(lpad(hex(count(*)), 16, '0')) AS value FROM words GROUP BY word
"""

WORD_COUNT_CHANGELOG_UPDATES_SQL = _NORMALIZED_WORDS_SQL + """
, daily AS (SELECT dense_rank() OVER (ORDER BY CAST(arrived_at AS DATE)) - 1 AS day, word FROM words),
counts AS (SELECT day, word, sum(count(*)) OVER (PARTITION BY word ORDER BY day) AS so_far
           FROM daily GROUP BY day, word)
SELECT CAST(day AS INTEGER) AS batch_no, encode(word) AS key,
       unhex(lpad(hex(CAST(so_far AS BIGINT)), 16, '0')) AS value
FROM counts
"""

WORD_COUNT_BRANCHES_SQL = _NORMALIZED_WORDS_SQL + """
, counts AS (SELECT word, count(*) AS count FROM words GROUP BY word)
SELECT word, count, CAST(CASE WHEN count > 100 THEN 0 WHEN count > 10 THEN 1 ELSE 2 END AS INTEGER)
       AS branch
FROM counts WHERE count > 2
"""

LINE_WORD_TOTALS_HOURLY_SQL = """
SELECT to_timestamp(epoch_us(arrived_at) // 3600000000 * 3600) AS window_start,
       to_timestamp(epoch_us(arrived_at) // 3600000000 * 3600 + 3600) AS window_end,
       count(*) AS n_lines,
       CAST(sum(len(string_split(value, ' '))) AS BIGINT) AS n_words,
       CAST(sum(len(list_filter(string_split(value, ' '), lambda w: w <> ''))) AS BIGINT)
         AS n_nonempty_words
FROM text_lines GROUP BY 1, 2
"""

APPROX_TOP_WORDS_SQL = _NORMALIZED_WORDS_SQL + """
, counts AS (SELECT word, count(*) AS approx_count FROM words WHERE word <> '' GROUP BY word)
SELECT word, approx_count FROM counts
WHERE approx_count > (SELECT sum(approx_count) FROM counts) * 0.001
"""
