"""Streams read a table alike from one file and from a folder of part files."""

import shutil

from tests.helpers import scale_dir
from tributary.plans import words


def rows(df):
    return sorted(tuple(map(str, r)) for r in df.collect())


def test_one_file_beside_a_similar_name(spark, scratch):
    source = scale_dir("sf0.001")
    shutil.copy(f"{source}/text_lines.parquet", f"{scratch}/text_lines.parquet")
    shutil.copy(f"{source}/text_lines.parquet", f"{scratch}/text_lines_backup.parquet")
    assert rows(words.word_count(spark, scratch)) == rows(words.word_count(spark, source))


def test_stream_state_has_the_configured_partitions(spark, scratch):
    from tributary.streaming.runner import StreamRun, run_to_completion

    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "19")
    try:
        lines = words.lines(spark, scale_dir("sf0.001"), streaming=True)
        run_to_completion(lines.groupBy("value").count(), "test", "update", ["value"], StreamRun(scratch))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    settings = "".join(r.value for r in spark.read.text(f"{scratch}/checkpoint/offsets/0").collect())
    assert '"spark.sql.shuffle.partitions":"19"' in settings
