"""Generated inputs: the column functions agree with plain-Python statements
of the same rules. Each example is a whole list, checked in one Spark job."""

from __future__ import annotations

import decimal
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tributary.functions import (mean_two_decimals, normalized_words, split_spaces,
                                 split_spaces_trimmed, whole_number)

# Letters from several scripts, accents, case pairs with special lowercasing,
# punctuation and whitespace other than the space itself.
ALPHABET = st.sampled_from(list("aZéÉßİΣσø_9-.,!#@\t") + [" "] * 6)
LINES = st.lists(st.text(ALPHABET, max_size=30), min_size=1, max_size=40)
SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _drop_trailing_empty(parts: list[str]) -> list[str]:
    """String-split semantics: drop trailing empty pieces unless nothing split."""
    if len(parts) == 1:
        return parts
    while parts and parts[-1] == "":
        parts = parts[:-1]
    return parts


def _column(spark, values, ddl="x string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


@SETTINGS
@given(lines=LINES)
def test_space_splitters(spark, lines):
    df = _column(spark, lines)
    got = df.select(split_spaces("x"), split_spaces_trimmed("x")).collect()
    for line, (every, trimmed) in zip(lines, got):
        assert every == line.split(" ")
        assert trimmed == _drop_trailing_empty(line.split(" "))


@SETTINGS
@given(lines=LINES)
def test_normalized_words(spark, lines):
    df = _column(spark, lines)
    got = [r[0] for r in df.select(normalized_words("x")).collect()]
    for line, words in zip(lines, got):
        assert words == _drop_trailing_empty(re.split(r"[^A-Za-z0-9_]+", line.lower()))


@SETTINGS
@given(values=st.lists(st.one_of(
    st.integers(min_value=0, max_value=10**12).map(str),
    st.decimals(min_value=0, max_value=10**6, places=3).map(str),
    st.text(st.sampled_from(list(" 0123456789.-x")), max_size=8)), min_size=1, max_size=40))
def test_whole_numbers(spark, values):
    got = [r[0] for r in _column(spark, values).select(whole_number("x")).collect()]
    for text, value in zip(values, got):
        m = re.fullmatch(r"([0-9]+)(\.[0-9]*)?", text.strip(" "))
        want = int(m.group(1)) if m else None
        if want is not None and want > 2**31 - 1:
            want = None
        assert value == want, text


@SETTINGS
@given(groups=st.lists(st.lists(st.decimals(min_value=-10**6, max_value=10**6, places=2),
                                min_size=1, max_size=12), min_size=1, max_size=20))
def test_two_decimal_means(spark, groups):
    rows = [(g, str(a)) for g, amounts in enumerate(groups) for a in amounts]
    df = spark.createDataFrame(rows, "g int, a string")
    from pyspark.sql import functions as F

    agg = df.groupBy("g").agg(F.sum(F.col("a").cast("decimal(38,2)")).alias("t"),
                              F.count("a").alias("n"))
    got = {r.g: r.m for r in agg.select("g", mean_two_decimals(F.col("t"), F.col("n"))
                                         .alias("m")).collect()}
    for g, amounts in enumerate(groups):
        mean = sum(amounts) / decimal.Decimal(len(amounts))
        want = mean.quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
        if want == 0:
            want = abs(want)
        assert got[g] == f"{want:.2f}", (amounts, got[g])


@SETTINGS
@given(rows=st.lists(st.tuples(*[st.one_of(st.none(), st.text(max_size=300))] * 3),
                     min_size=1, max_size=25))
def test_avro_records_round_trip(spark, rows):
    from pyspark.sql import functions as F

    from tributary.functions.avro import decoder, framed_record

    df = spark.createDataFrame(rows, "a string, b string, c string")
    encoded = df.select(framed_record(2, [F.col("a"), F.col("b"), F.col("c")]).alias("v"))
    back = encoded.select(decoder(2, ["a", "b", "c"])(F.col("v")).alias("d")).select("d.*")
    got = [(r.ok, r.a, r.b, r.c) for r in back.collect()]
    assert got == [(True, *r) for r in rows]
