"""Day-by-day replays publish every change, and CSV streams read what CSV tables read."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same, duck, duck_rows, norm_rows, scale_dir, spark_rows
from tributary.plans import words
from tributary.sources.files import read_table, stream_table
from tributary.streaming import replay
from tributary.streaming.runner import StreamRun, run_to_completion


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_changelog_updates_equal_the_expected_sql(spark, folder_name):
    folder = scale_dir(folder_name)
    updates = words.word_count_changelog_updates(spark, folder)
    assert_same(updates, duck(folder), words.WORD_COUNT_CHANGELOG_UPDATES_SQL)
    last = updates.groupBy("key").agg(F.max_by("value", "batch_no").alias("value"))
    assert spark_rows(last) == duck_rows(duck(folder), words.WORD_COUNT_CHANGELOG_SQL)


def test_interrupted_replay_goes_on(spark, scratch, monkeypatch):
    folder, run, start, started = scale_dir("sf0.001"), StreamRun(scratch), replay.start_stream, []

    def failing(*args, **kwargs):
        started.append(1)
        if len(started) == 3:
            raise RuntimeError("stopped by the test")
        return start(*args, **kwargs)

    monkeypatch.setattr(replay, "start_stream", failing)
    with pytest.raises(RuntimeError, match="stopped"):
        words.word_count_changelog_updates(spark, folder, run)
    found = words.word_count_changelog_updates(spark, folder, run)
    assert spark_rows(found) == duck_rows(duck(folder), words.WORD_COUNT_CHANGELOG_UPDATES_SQL)


def test_csv_streams_keep_quoted_text_whole(spark, scratch):
    """Report rows made up for the test, with quotes and commas inside quoted text."""
    header = "lsoa_code,borough,major_category,minor_category,value,year,month,received_at\n"
    rows = ['a,"Upper ""East"", side",Theft,"x, y",3,2016,5,2026-03-02T00:00:00.000Z\n',
            'b,"say ""hi""",,"",4,2015,6,2026-03-02T00:00:01.000Z\n', 'c,"back\\slash",T,U,5,2015,7,\n']
    with open(f"{scratch}/crime_reports.csv", "w") as file:
        file.writelines([header, *rows])
    table = read_table(spark, scratch, "crime_reports", fmt="csv")
    streamed = run_to_completion(stream_table(spark, scratch, "crime_reports", fmt="csv"), "csv")
    assert spark_rows(streamed) == spark_rows(table)
    assert norm_rows(table.select("borough", "year").collect()) == norm_rows(
        [('Upper "East", side', "2016"), ('say "hi"', "2015"), ("back\\slash", "2015")])
