"""Streams over several drops equal the batch answer, and restarts lose nothing."""

from __future__ import annotations

import datetime as dt
import os

from tests.helpers import duck_rows, duck, scale_dir, spark_rows
from tributary.plans import crime, words
from tributary.session import shared_dir
from tributary.sources.files import read_table
from tributary.streaming.runner import StreamRun, final_state, run_to_completion, start_stream


def _stage(spark, src_folder, table, dest, parts=4):
    """Add a table to ``dest`` as several part files."""
    folder = os.path.join(dest, f"{table}.parquet")
    read_table(spark, src_folder, table).repartition(parts).write.mode("append").parquet(folder)
    return sum(name.endswith(".parquet") for name in os.listdir(folder))


def test_word_count_complete_mode_over_several_drops(spark, scratch):
    folder = scale_dir("sf0.01")
    _stage(spark, folder, "text_lines", scratch)
    counts = words.word_counts(words.lines(spark, scratch, streaming=True))
    got = run_to_completion(counts, "word_count", mode="complete")
    assert spark_rows(got) == duck_rows(duck(folder), words.WORD_COUNT_SQL)


def test_update_mode_running_totals_over_two_files_per_batch(spark, scratch):
    folder = scale_dir("sf0.01")
    assert _stage(spark, folder, "crime_reports", scratch, parts=5) >= 3
    got = crime.convictions_by_borough(spark, scratch, files_per_trigger=2)
    assert spark_rows(got) == duck_rows(duck(folder), crime.CONVICTIONS_BY_BOROUGH_SQL)


def test_replayed_batch_is_written_once(spark, scratch):
    run = StreamRun(scratch)
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    from tributary.streaming.runner import batch_writer
    write = batch_writer(run.output)
    write(df, 0)
    write(df, 0)  # the same batch id again, as after a failure mid-commit
    write(df.limit(1), 1)
    out = final_state(spark, run.output, df.schema, "append")
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a"), (1, "a"), (2, "b")]


def test_changelog_restart_keeps_counts(spark, scratch):
    folder = scale_dir("sf0.01")
    drops = os.path.join(scratch, "in")
    os.makedirs(drops)
    _stage(spark, folder, "text_lines", drops, parts=2)
    run = StreamRun(os.path.join(scratch, "job"))
    first = words.word_count_changelog(spark, drops, run=run)
    again = words.word_count_changelog(spark, drops, run=run)
    assert spark_rows(first) == spark_rows(again) == duck_rows(duck(folder),
                                                               words.WORD_COUNT_CHANGELOG_SQL)


def test_stream_runner_rejects_update_without_keys(spark, scratch):
    df = spark.createDataFrame([(1,)], "x int")
    try:
        final_state(spark, scratch, df.schema, "update")
    except ValueError:
        return
    raise AssertionError("update mode without keys must fail")


def test_start_stream_every_trigger(spark, scratch):
    folder = scale_dir("sf0.001")
    lines = words.lines(spark, folder, streaming=True)
    query = start_stream(words.word_counts(lines), StreamRun(scratch), mode="complete",
                         available_now=False, every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert final_state(spark, StreamRun(scratch).output,
                       words.word_counts(words.lines(spark, folder)).schema,
                       "complete").count() > 0


def test_append_mode_projection_over_several_drops(spark, scratch):
    folder = scale_dir("sf0.01")
    _stage(spark, folder, "crime_reports", scratch, parts=3)
    got = crime.crime_report_projection(spark, scratch)
    assert spark_rows(got) == duck_rows(duck(folder), crime.CRIME_REPORT_PROJECTION_SQL)


def test_csv_drops_stream_like_parquet_drops(spark, scratch):
    folder = scale_dir("sf0.01")
    drops = os.path.join(scratch, "csv")
    # The CSV drops are written here from the report table, three files.
    reports = read_table(spark, folder, "crime_reports")
    reports.repartition(3).write.option("header", True).csv(os.path.join(drops, "crime_reports.csv"))
    got = crime.convictions_by_borough(spark, drops, fmt="csv")
    assert spark_rows(got) == duck_rows(duck(folder), crime.CONVICTIONS_BY_BOROUGH_SQL)
    projected = crime.crime_report_projection(spark, drops, fmt="csv")
    assert projected.count() == reports.count()


def test_normalized_counts_over_several_drops(spark, scratch):
    folder = scale_dir("sf0.01")
    _stage(spark, folder, "text_lines", scratch, parts=4)
    got = words.normalized_word_count(spark, scratch, files_per_trigger=1)
    assert spark_rows(got) == duck_rows(duck(folder), words.NORMALIZED_WORD_COUNT_SQL)


def test_for_each_batch_hands_every_batch_to_the_function(spark, scratch):
    from tributary.streaming.runner import for_each_batch

    folder = scale_dir("sf0.01")
    drops = os.path.join(scratch, "in")
    os.makedirs(drops)
    files = _stage(spark, folder, "crime_reports", drops, parts=3)
    seen = {}

    def count(batch, batch_id):
        seen[batch_id] = batch.count()

    stream = crime.reports(spark, drops, streaming=True, files_per_trigger=1)
    for_each_batch(stream, count, os.path.join(scratch, "ck")).awaitTermination()
    assert len(seen) == files
    assert sum(seen.values()) == read_table(spark, folder, "crime_reports").count()


def test_a_batch_that_fails_is_replayed_once_after_restart(spark, scratch):
    folder = scale_dir("sf0.01")
    drops = os.path.join(scratch, "in")
    os.makedirs(drops)
    _stage(spark, folder, "crime_reports", drops, parts=3)
    run = StreamRun(os.path.join(scratch, "job"))
    failed = {"done": False}

    def fail_second_batch_once(batch, batch_id):
        # A made-up failure: the second batch is partly written, then the job dies.
        if batch_id == 1 and not failed["done"]:
            failed["done"] = True
            batch.limit(5).write.parquet(f"{run.output}/_batch_id={batch_id}")
            raise RuntimeError("simulated failure while writing a batch")
        return batch

    def start():
        stream = crime.reports(spark, drops, streaming=True, files_per_trigger=1) \
            .select("borough", crime.convictions().alias("convictions"))
        return start_stream(stream, run, mode="append", transform=fail_second_batch_once)

    query = start()
    try:
        query.awaitTermination()
    except Exception:
        pass
    assert failed["done"]
    query = start()
    query.awaitTermination()
    got = final_state(spark, run.output, spark.createDataFrame(
        [], "borough string, convictions bigint").schema, "append")
    want = read_table(spark, folder, "crime_reports") \
        .select("borough", crime.convictions().alias("convictions"))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_borough_totals_keep_few_state_partitions(spark, scratch):
    """Each of them reports to the driver in every batch, however large the cluster."""
    spark.createDataFrame([("E1", "Ashvale", "3"), ("E2", "Ashvale", "4"), ("E3", "Kestrel Heath", None)],
                          "lsoa_code string, borough string, value string").write.parquet(f"{scratch}/crime_reports.parquet")
    runs = os.path.join(shared_dir(spark).removeprefix("file:"), "tributary", "convictions_by_borough")
    earlier = set(os.listdir(runs)) if os.path.isdir(runs) else set()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "20")
    try:
        found = crime.convictions_by_borough(spark, scratch)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [tuple(r) for r in found.collect()] == [("Ashvale", 7), ("Kestrel Heath", None)]
    [run] = set(os.listdir(runs)) - earlier
    state = os.listdir(os.path.join(runs, run, "checkpoint", "state", "0"))
    assert len([name for name in state if name.isdigit()]) == crime.TOTALS_PARTITIONS
