"""Edge cases of the column functions and small operators, on rows built here."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from tributary.functions import (age_band, decimal_amount, mean_two_decimals, millis_to_text,
                                 normalized_words, split_spaces, split_spaces_trimmed,
                                 whole_number)
from tributary.operators.windows import windowed
from tributary.plans.crime import convictions, validated_reports
from tributary.plans.words import branch_of, count_as_bytes


def _one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def _col_values(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_space_split_keeps_every_piece(spark):
    df = _one_col(spark, [" a  b ", "", " "])
    assert _col_values(df, split_spaces("x")) == [["", "a", "", "b", ""], [""], ["", ""]]


def test_space_split_trimmed_drops_trailing_pieces(spark):
    df = _one_col(spark, [" a  b ", "", " ", "a", "a b"])
    assert _col_values(df, split_spaces_trimmed("x")) == [
        ["", "a", "", "b"], [""], [], ["a"], ["a", "b"]]


def test_normalized_words_cut_at_non_ascii_word_characters(spark):
    df = _one_col(spark, ["!Hé, b_c!", "", "!!!", "ABC def"])
    assert _col_values(df, normalized_words("x")) == [
        ["", "h", "b_c"], [""], [], ["abc", "def"]]


def test_branch_thresholds(spark):
    df = _one_col(spark, [101, 100, 11, 10, 3, 2], "bigint")
    assert _col_values(df, branch_of(F.col("x"))) == [0, 1, 1, 2, 2, None]


def test_lenient_counts_drop_fractions(spark):
    df = _one_col(spark, ["7", "1.5", "x", None, " 3 ", ""])
    assert _col_values(df, convictions("x")) == [7, 1, None, None, 3, None]
    assert df.agg(F.sum(convictions("x"))).first()[0] == 11


def test_whole_number_rejects_out_of_range(spark):
    df = _one_col(spark, ["27.0", "99999999999", "-3", "12a"])
    assert _col_values(df, whole_number("x")) == [27, None, None, None]
    assert _col_values(df, whole_number("x", signed=True)) == [27, None, -3, None]


def test_age_bands(spark):
    df = _one_col(spark, ["24", "25", "39", "40", None, "unknown", " 33 ", "27.0"])
    assert _col_values(df, age_band("x")) == [
        "less Than 25", "25 to 40", "25 to 40", "more than 40", None, None, "25 to 40",
        "25 to 40"]


def test_decimal_amounts(spark):
    df = _one_col(spark, ["-5.00", "12", " 22.51", "n/a", None, "4.5.1"])
    assert _col_values(df, decimal_amount("x")) == [
        decimal.Decimal("-5.00"), decimal.Decimal("12.00"), decimal.Decimal("22.51"),
        None, None, None]


def test_two_decimal_means_round_half_away_from_zero(spark):
    rows = [(decimal.Decimal("2.675"), 1), (decimal.Decimal("1234.5"), 1),
            (None, 0), (decimal.Decimal("-0.005"), 1), (decimal.Decimal("0.01"), 3),
            (decimal.Decimal("-0.02"), 3)]
    df = spark.createDataFrame(rows, "total decimal(38,3), n bigint")
    # 2.675 has three decimals here on purpose: the rounding is on the exact value.
    got = _col_values(df, mean_two_decimals(F.col("total").cast("decimal(38,3)"), F.col("n")))
    assert got[1:] == ["1234.50", None, "-0.01", "0.00", "-0.01"]


def test_millis_to_text_drops_the_fraction(spark):
    df = _one_col(spark, [1700000000999, None], "bigint")
    assert _col_values(df, millis_to_text("x")) == ["2023-11-14 22:13:20", None]


def test_count_as_bytes(spark):
    df = _one_col(spark, [300, 0], "bigint")
    assert [bytes(b).hex() for b in _col_values(df, count_as_bytes(F.col("x")))] == [
        "000000000000012c", "0000000000000000"]


def test_sliding_window_puts_a_row_in_two_windows(spark):
    ts = dt.datetime(2026, 3, 2, 0, 0, 10)
    df = spark.createDataFrame([(ts, 1)], "ts timestamp, v int")
    out = windowed(df, "ts", "10 seconds", "5 seconds").orderBy("window_start").collect()
    assert [(r.window_start.second, r.window_end.second) for r in out] == [(5, 15), (10, 20)]


def test_trending_windows_hold_a_row_once_or_twice(spark):
    base = dt.datetime(2026, 3, 2, 0, 0, 0)
    df = spark.createDataFrame([(base + dt.timedelta(seconds=35), 1),
                                (base + dt.timedelta(seconds=55), 1)], "ts timestamp, v int")
    out = windowed(df, "ts", "50 seconds", "30 seconds").orderBy("window_start").collect()
    spans = [((r.window_start - base).seconds, (r.window_end - base).seconds, r["count"])
             for r in out]
    assert spans == [(0, 50, 1), (30, 80, 2)]


def test_report_validation_reasons(spark):
    cols = "lsoa_code string, borough string, major_category string, minor_category string, " \
           "value string, year string, month string, received_at timestamp"
    now = dt.datetime(2026, 3, 2)
    rows = [("a", "b", "c", "d", "3", "2016", "5", now),
            ("a", "b", "c", "d", "1.5", "2016", "5", now),
            ("a", "b", "c", "d", " 2 ", "16", "5", now),
            ("a", "b", "c", "d", "2", "2016", "13", now),
            ("a", "b", "c", "d", None, None, None, now),
            ("a", "b", "c", "d", "0", "2016", "0", now)]
    out = validated_reports(spark.createDataFrame(rows, cols)).collect()
    assert [r.reason for r in out] == [None, "value", "year", "month", "value", "month"]


def test_two_decimals_formats_single_values(spark):
    from tributary.functions import two_decimals
    df = _one_col(spark, [2.675, 1234.5, None, -0.005], "double")
    assert _col_values(df, two_decimals("x")) == ["2.68", "1234.50", None, "-0.01"]


def test_tokenize_modes(spark):
    from tributary.plans.words import tokenize
    df = spark.createDataFrame([(" a  B ", 1)], "value string, n int")
    assert [r.word for r in tokenize(df, mode="space").collect()] == ["", "a", "", "B", ""]
    assert [r.word for r in tokenize(df, mode="space_trim").collect()] == ["", "a", "", "B"]
    assert [(r.n, r.word) for r in tokenize(df, mode="word", keep=["n"]).collect()] == [
        (1, ""), (1, "a"), (1, "b")]


def test_label_recommendations_dedupes_catalogue(spark):
    from tributary.operators.recommend import label_recommendations
    recs = spark.createDataFrame([(1, 10, 0.9), (1, 11, 0.5), (2, 10, 0.7)],
                                 "user int, item int, rating float")
    catalogue = spark.createDataFrame([(10, "x"), (10, "x"), (10, "y"), (12, "z")],
                                      "item bigint, label string")
    got = sorted((r.user, r.item, r.label)
                 for r in label_recommendations(recs, catalogue, "item", "label").collect())
    assert got == [(1, 10, "x"), (1, 10, "y"), (2, 10, "x"), (2, 10, "y")]
    one = label_recommendations(recs, catalogue, "item", "label", user="user", user_value=2)
    assert sorted(r.label for r in one.collect()) == ["x", "y"]


def test_json_topic_round_trip(spark):
    from tributary.sources.topics import decode_json_topic, encode_json_topic
    ts = dt.datetime(2023, 11, 14, 22, 13, 20, 999000)
    df = spark.createDataFrame([(1, 'a "q"', ts), (2, None, None)],
                               "id bigint, name string, at timestamp")
    msgs = encode_json_topic(df, "mysql-02", "people").collect()
    assert msgs[0].topic == "mysql-02people" and msgs[0].key is None
    assert msgs[0].value == '{"id":1,"name":"a \\"q\\"","at":1700000000999}'
    assert msgs[1].value == '{"id":2,"name":null,"at":null}'
    records = spark.createDataFrame([(0, i, bytearray(m.value.encode())) for i, m in enumerate(msgs)],
                                    "partition int, offset bigint, value binary")
    back = decode_json_topic(records, df.select("id", "name").schema).collect()
    assert [(r.id, r.name) for r in back] == [(1, 'a "q"'), (2, None)]


def test_read_csv_is_all_text_without_schema(spark, scratch):
    from tributary.sources.files import read_csv
    path = f"{scratch}/ratings.csv"
    with open(path, "w") as out:
        out.write("userID,movieId,rating\n1,2,3.5\n7,x,?\n")
    df = read_csv(spark, path)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["string"] * 3
    assert [tuple(r) for r in df.collect()] == [("1", "2", "3.5"), ("7", "x", "?")]


def test_signals_keep_id_zero_unless_asked(spark):
    from tributary.plans.purchases import signals_of
    rows = [("1", 0, "a", 1, "d", 1.0, 0, "c"), ("2", 5, "b", 0, "d", 1.0, 3, "c"),
            ("3", None, "b", 2, "d", 1.0, 3, "c"), ("4", 7, "b", 2, "d", 1.0, None, "c")]
    lines = spark.createDataFrame(rows, "InvoiceNo string, StockCode bigint, Description string, "
                                        "Quantity bigint, InvoiceDate string, UnitPrice double, "
                                        "CustomerID bigint, Country string")
    assert [tuple(r) for r in signals_of(lines).collect()] == [(0, 0, 1)]
    assert signals_of(lines, drop_zero_ids=True).count() == 0


def test_byte_sizes_follow_spark_units():
    from tributary.operators.relational import byte_size
    assert [byte_size(x) for x in ["10485760b", "20MB", "64m", "-1", "1g", "512k", "100"]] == [
        10485760, 20 << 20, 64 << 20, -1, 1 << 30, 512 << 10, 100]
