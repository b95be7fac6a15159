"""Framed Avro records of optional strings.

Topic payloads are framed as: byte 0 is 0, bytes 1-4 a big-endian schema id,
then one Avro record in binary encoding. The records used here have only
``union(null, string)`` fields: a union index (zig-zag varint, 0 for null and
1 for string), then for a string its byte length (zig-zag varint) and UTF-8
bytes.

Encoding and decoding are built-in expressions, so records never leave the JVM.
When the ``spark-avro`` package is on the classpath, ``from_avro`` on the
bytes after the header is the alternative for general schemas.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MAGIC = 0
HEADER_BYTES = 5
# A varint of 64 bits has at most this many bytes; the last may only be padding here.
_VARINT_BYTES = 10


def _given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _byte(data: Column, at: Column) -> Column:
    """The byte at position ``at`` (from 0) as a number, or NULL behind the end."""
    found = F.substring(data, at + 1, F.lit(1))
    return F.when(found != F.lit(b""), F.ascii(F.decode(found, "ISO-8859-1")).cast("bigint"))


def _varint(data: Column, at: Column) -> Column:
    """The unsigned varint at ``at`` as ``struct<value, next>``, both NULL if it is cut off or too long."""
    def long_form(_: Column) -> Column:
        parts = F.transform(F.sequence(F.lit(0), F.lit(_VARINT_BYTES - 1)), lambda k: _byte(data, at + k))
        size = lambda bytes_: F.array_position(F.transform(bytes_, lambda b: F.coalesce(b < 128, F.lit(False))), True)
        read = lambda bytes_, n: F.aggregate(
            F.reverse(F.slice(bytes_, 1, n)), F.lit(0).cast("bigint"),
            lambda total, b: total * 128 + b.bitwiseAND(127))
        return _given(parts, lambda bytes_: _given(size(bytes_), lambda n: F.when(
            (n > 0) & ((n < _VARINT_BYTES) | (bytes_[_VARINT_BYTES - 1] == 0)),
            F.struct(read(bytes_, F.least(n, F.lit(_VARINT_BYTES - 1)).cast("int")).alias("value"),
                     (at + n.cast("int")).alias("next")))))

    return _given(_byte(data, at), lambda first: F.when(
        first < 128, F.struct(first.alias("value"), (at + 1).alias("next"))).otherwise(long_form(first)))


def decoder(schema_id: int, field_names: list[str]) -> Callable[[Column], Column]:
    """An expression turning framed payloads into ``struct<ok, <fields>>``.

    A payload is ok if framing, schema id and record are valid and no bytes remain; all
    fields of others are NULL. Text must be valid UTF-8.
    """
    header = F.unhex(F.lit(f"{MAGIC:02X}{schema_id:08X}"))

    def decode(payload: Column) -> Column:
        size = F.octet_length(payload)

        def text_at(done: Column, at: Column) -> Column:
            length = _varint(payload, at)
            return _given(length, lambda n: _given(
                F.when((n["value"] % 2 == 0) & (n["value"] / 2 <= size - n["next"]),
                       F.substring(payload, n["next"] + 1, (n["value"] / 2).cast("int"))),
                lambda data: F.when(F.is_valid_utf8(data.cast("string")), F.struct(
                    (n["next"] + F.octet_length(data)).alias("at"),
                    F.concat(done["fields"], F.array(data.cast("string"))).alias("fields")))))

        def null_at(done: Column, at: Column) -> Column:
            return F.struct(at.alias("at"), F.concat(done["fields"], F.array(F.lit(None).cast("string"))).alias("fields"))

        def field(done: Column, _: Column) -> Column:
            # Numbers are zig-zag coded: branch 1 is written as 2, and lengths are doubled.
            branch, at = F.substring(payload, done["at"] + 1, F.lit(1)), done["at"] + 1
            padded = _given(_varint(payload, done["at"]), lambda read: F.when(
                read["value"] == 0, null_at(done, read["next"])).when(read["value"] == 2, text_at(done, read["next"])))
            return (F.when(branch == F.lit(b"\x02"), text_at(done, at)).when(branch == F.lit(b"\x00"), null_at(done, at))
                    .otherwise(padded))

        start = F.when(F.substring(payload, 1, HEADER_BYTES) == header, F.struct(
            F.lit(HEADER_BYTES).alias("at"), F.array().cast("array<string>").alias("fields")))
        record = F.aggregate(F.sequence(F.lit(1), F.lit(len(field_names))), start, field)
        return _given(record, lambda r: _given(
            F.coalesce(r["at"] == size, F.lit(False)), lambda ok: F.struct(
                ok.alias("ok"), *[F.when(ok, F.get(r["fields"], F.lit(i))).alias(name)
                                  for i, name in enumerate(field_names)])))

    return decode


def _varint_bytes(n: Column) -> Column:
    """Zig-zag varint of a non-negative int column (``n`` < 2**31), as bytes."""
    v = (n.cast("bigint") * 2)  # zig-zag of a non-negative value
    parts = []
    for k in range(5):
        low = F.shiftright(v, 7 * k).bitwiseAND(0x7F)
        more = v >= F.lit(1 << (7 * (k + 1)))
        byte = F.when(more, low.bitwiseOR(0x80)).otherwise(low)
        present = v >= F.lit(1 << (7 * k)) if k else F.lit(True)
        parts.append(F.when(present, F.lpad(F.hex(byte), 2, "0")))
    return F.unhex(F.concat_ws("", *parts))


def optional_string_field(value: Column) -> Column:
    """Avro bytes of a ``union(null, string)`` field."""
    data = F.encode(value, "UTF-8")
    return F.when(value.isNull(), F.unhex(F.lit("00"))).otherwise(
        F.concat(F.unhex(F.lit("02")), _varint_bytes(F.octet_length(data)), data))


def framed_record(schema_id: int, fields: list[Column]) -> Column:
    """Header for ``schema_id`` followed by the record of optional strings."""
    header = F.unhex(F.lit(f"{MAGIC:02X}{schema_id:08X}"))
    return F.concat(header, *[optional_string_field(f) for f in fields])
