"""Avro framing, topic operators and change capture, on rows built here."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tests.helpers import scale_dir
from tributary.functions.avro import decoder, framed_record
from tributary.plans.products import decode_products, decoded_products, encode_products, product_line
from tributary.sources.changes import capture_changes
from tributary.sources.topics import delivery_report, drop_redeliveries, replay_from

TOPIC = ("topic string, partition int, offset bigint, timestamp timestamp, timestampType int, "
         "key binary, value binary")
T0 = dt.datetime(2026, 3, 2)


def _zigzag(n: int) -> bytes:
    """Independent varint encoder, to check the library against."""
    v = (n << 1) ^ (n >> 63)
    out = bytearray()
    while True:
        if v < 0x80:
            out.append(v)
            return bytes(out)
        out.append((v & 0x7F) | 0x80)
        v >>= 7


def _frame(schema_id: int, fields) -> bytes:
    body = b"".join(b"\x00" if f is None else
                    b"\x02" + _zigzag(len(f.encode())) + f.encode() for f in fields)
    return b"\x00" + schema_id.to_bytes(4, "big") + body


def test_known_product_bytes(spark):
    df = spark.createDataFrame([("BLUE", None, "CAR")], "c string, p string, d string")
    value = df.select(framed_record(2, [F.col("c"), F.col("p"), F.col("d")])).first()[0]
    assert bytes(value).hex(" ").upper() == "00 00 00 00 02 02 08 42 4C 55 45 00 02 06 43 41 52"


def test_long_strings_use_multi_byte_lengths(spark):
    texts = ["x" * 63, "y" * 64, "z" * 300, "é" * 70, ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [bytes(r[0]) for r in df.select(framed_record(1, [F.col("t")])).collect()]
    assert got == [_frame(1, [t]) for t in texts]


def test_decoder_rejects_bad_framing(spark):
    good = _frame(2, ["RED", None, ""])
    cases = [good, good[:-1], b"\x01" + good[1:], _frame(9, ["RED", None, ""]),
             good + b"\x00", None, b"", _frame(2, ["RED", None])]
    df = spark.createDataFrame([(c,) for c in cases], "v binary")
    out = df.select(decoder(2, ["color", "productType", "designType"])(F.col("v")).alias("d")) \
        .select("d.*").collect()
    assert [r.ok for r in out] == [True, False, False, False, False, False, False, False]
    assert (out[0].color, out[0].productType, out[0].designType) == ("RED", None, "")


def test_decode_encode_round_trip(spark):
    # Made-up product events, including NULL fields and a NULL key.
    products = [("U1", "BLUE", "TSHIRT", "CAR"), (None, "green", None, ""),
                ("U2", None, None, None)]
    rows = [("products", 0, i, T0, 0, None if u is None else _frame(1, [u]), _frame(2, [c, p, d]))
            for i, (u, c, p, d) in enumerate(products)]
    records = spark.createDataFrame(rows, TOPIC)
    decoded = decode_products(records).where("ok")
    assert decoded.count() == 3
    lines = sorted(r[0] for r in decoded.select(product_line()).collect())
    assert lines == ["->green::", "U1->BLUE:CAR:TSHIRT", "U2->::"]
    encoded = {r.offset: (r.key, r.value) for r in encode_products(decoded).collect()}
    for _, _, off, _, _, key, value in rows:
        if key is not None:
            assert (bytes(encoded[off][0]), bytes(encoded[off][1])) == (key, value)


def test_drop_redeliveries_keeps_first_send(spark):
    rows = [("t", 1, 5, T0, 0, b"k", b"v"), ("t", 0, 9, T0, 0, b"k", b"v"),
            ("t", 0, 3, T0, 0, None, b"v"), ("t", 2, 1, T0, 0, None, b"v"),
            ("t", 0, 4, T0, 0, b"k", b"w")]
    kept = drop_redeliveries(spark.createDataFrame(rows, TOPIC))
    assert sorted((r.partition, r.offset) for r in kept.collect()) == [(0, 3), (0, 4), (0, 9)]


def test_replay_from_inclusive_offset(spark):
    rows = [("t", 0, o, T0, 0, b"k", b"v") for o in (14, 15, 16)] + \
           [("t", 1, 20, T0, 0, b"k", b"v")]
    out = replay_from(spark.createDataFrame(rows, TOPIC), {0: 15})
    assert sorted((r.partition, r.offset) for r in out.collect()) == [(0, 15), (0, 16)]


def test_delivery_report_per_partition(spark):
    rows = [("t", 0, 3, T0, 0, b"k", b"v"), ("t", 0, 7, T0 + dt.timedelta(hours=1), 0, b"k", b"v"),
            ("u", 1, 2, T0, 0, None, b"v")]
    out = {(r.topic, r.partition): (r.n, r.min_offset, r.max_offset)
           for r in delivery_report(spark.createDataFrame(rows, TOPIC)).collect()}
    assert out == {("t", 0): (2, 3, 7), ("u", 1): (1, 2, 2)}


def test_capture_bounds_are_exclusive_then_inclusive(spark):
    after, until = T0, T0 + dt.timedelta(hours=1)
    rows = [(1, after), (2, after + dt.timedelta(minutes=5)), (3, until), (4, None),
            (5, until + dt.timedelta(seconds=1))]
    table = spark.createDataFrame(rows, "id bigint, update_ts timestamp")
    got = sorted(r.id for r in capture_changes(table, "update_ts", after, until).collect())
    assert got == [2, 3]
    # Adjoining polls return each row once and miss none.
    first = capture_changes(table, "update_ts", None, after)
    second = capture_changes(table, "update_ts", after, until + dt.timedelta(hours=1))
    ids = sorted(r.id for r in first.union(second).collect())
    assert ids == [1, 2, 3, 5]


def _brute_decode(buf, schema_id, n_fields):
    """Independent decoder of a framed record of optional strings."""
    if buf is None or len(buf) < 5 or buf[0] != 0 or int.from_bytes(buf[1:5], "big") != schema_id:
        return None

    def varint(pos):
        value, shift = 0, 0
        while pos < len(buf) and shift < 70:
            b = buf[pos]
            value |= (b & 0x7F) << shift
            pos += 1
            if b < 0x80:
                return (value >> 1) ^ -(value & 1), pos
            shift += 7
        raise ValueError("cut off")

    try:
        pos, out = 5, []
        for _ in range(n_fields):
            branch, pos = varint(pos)
            if branch == 0:
                out.append(None)
            elif branch == 1:
                size, pos = varint(pos)
                if size < 0 or pos + size > len(buf):
                    return None
                out.append(buf[pos:pos + size].decode())
                pos += size
            else:
                return None
        return out if pos == len(buf) else None
    except ValueError:
        return None


def test_product_jobs_match_a_brute_force_decode(spark):
    import collections
    import os

    import pyarrow.parquet as pq

    from tributary.plans import products

    for name in ("sf0.01", "odd"):
        folder = scale_dir(name)
        if not os.path.isdir(folder):
            continue
        table = pq.read_table(os.path.join(folder, "product_records.parquet")).to_pylist()
        want = {}
        for r in table:
            value = _brute_decode(r["value"], 2, 3)
            if value is not None:
                key = _brute_decode(r["key"], 1, 1)
                want[(r["partition"], r["offset"])] = (key[0] if key else None, *value)
        got = {(r.partition, r.offset): (r.userId, r.color, r.productType, r.designType)
               for r in products.product_avro_decode(spark, folder).collect()}
        assert got == want
        combos = collections.Counter(v[1:] for v in want.values())
        assert {(r.color, r.productType, r.designType): r.n
                for r in products.product_combo_counts(spark, folder).collect()} == combos
        lines = {k: f"{v[0] or ''}->{v[1] or ''}:{v[3] or ''}:{v[2] or ''}" for k, v in want.items()}
        assert {(r.partition, r.offset): r.line
                for r in products.product_lines(spark, folder).collect()} == lines


def test_product_encode_reproduces_the_recorded_bytes(spark):
    import os

    import pyarrow.parquet as pq

    from tributary.plans import products

    folder = scale_dir("sf0.01")
    table = pq.read_table(os.path.join(folder, "product_records.parquet")).to_pylist()
    encoded = {(r.partition, r.offset): (bytes(r.key), bytes(r.value))
               for r in products.product_avro_encode(spark, folder).collect()}
    checked = 0
    for r in table:
        if _brute_decode(r["key"], 1, 1) is not None and _brute_decode(r["value"], 2, 3) is not None:
            assert encoded[(r["partition"], r["offset"])] == (r["key"], r["value"])
            checked += 1
    assert checked > 0.9 * len(table)


def test_decoder_equals_brute_force_on_damaged_records(spark):
    """Records damaged for the test: bytes changed, cut off, repeated, and lengths written with padding."""
    rng, payloads = random.Random(8), []
    padded = [b"\x82\x80\x00", b"\x80\x00", b"\x82" + b"\x80" * 8 + b"\x00", b"\x82" + b"\x80" * 9 + b"\x00",
              b"\xff" * 9 + b"\x01", b"\xff" * 9 + b"\x7f"]
    for _ in range(4000):
        payload = bytearray(_frame(2, [rng.choice([None, "", "RED", "é" * 40, "x" * 200]) for _ in range(3)]))
        for _ in range(rng.randrange(3)):
            at = rng.randrange(3, len(payload) + 1)
            change = rng.randrange(4)
            if change == 0:
                payload[at:at + 1] = bytes([rng.choice([0, 1, 2, 3, 4, 6, 128, 255])])
            elif change == 1:
                del payload[at:]
            elif change == 2:
                payload[at:at] = payload[at:at + 3]
            else:
                payload[5:6] = rng.choice(padded)
        payloads.append(bytes(payload))
    df = spark.createDataFrame(list(enumerate(payloads)), "i int, v binary")
    found = df.select("i", decoder(2, ["a", "b", "c"])(F.col("v")).alias("d")).select("i", "d.*").collect()
    good = 0
    for i, ok, *fields in found:
        expected = _brute_decode(payloads[i], 2, 3)
        assert (fields if ok else None) == expected, payloads[i].hex(" ")
        good += ok
    assert 500 < good < 3500


def test_decoding_runs_without_python(spark):
    plan = decoded_products(spark, scale_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
