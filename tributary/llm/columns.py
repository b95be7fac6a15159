"""Helpers on tables and on Arrow text columns shared by the operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tributary.session import new_run_dir

# Bytes of text handled at once inside a task; keeps numpy work in cache.
SLICE_BYTES = 1 << 20

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The Parquet table ``table`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so it is computed once
    and survives the loss of executors."""
    path = f"{new_run_dir(df.sparkSession, job)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def scramble(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random odd 64-bit numbers."""
    return mix((np.arange(n, dtype=np.uint64) + np.uint64(seed)) * _GOLDEN) | np.uint64(1)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and UTF-8 bytes of a string or binary column; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, np.int64)
    return offsets, np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes each, or of one longer row."""
    at, rows = 0, len(offsets) - 1
    while at < rows:
        to = int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1
        to = min(max(to, at + 1), rows)
        yield at, to
        at = to


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """The texts of a column, some at a time, with the number of the first row."""
    offsets, data = text_bytes(column)
    for a, b in slices(offsets, limit):
        raw, ends = data[offsets[a]:offsets[b]].tobytes(), (offsets[a:b + 1] - offsets[a]).tolist()
        yield a, [raw[i:j] for i, j in zip(ends, ends[1:], strict=False)]


def byte_classes(keep: str, lower: bool = True) -> np.ndarray:
    """Which bytes belong to words: 0 for separators, else the byte itself.

    ``keep`` is "words" (letters, digits and every byte of non-ASCII
    characters) or "visible" (all but white space and control characters).
    """
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    if keep == "words":
        for first, last in ((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)):
            table[first:last + 1] = 0
    else:
        table[:33] = 0
        table[127] = 0
    return table


_BYTE_VALUES = scramble(256, 1)
_POWER = np.uint64(0xD6E8FEB86659FD93)


def hash_words(offsets: np.ndarray, data: np.ndarray, classes: np.ndarray,
               collapse: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of some texts, and each text's first word number.

    Words are runs of bytes whose class isn't 0; they never cross texts. With
    ``collapse``, runs of one class inside a word count as a single byte, which
    turns words into shapes. The second result has one entry more than texts.
    """
    code = classes[data[offsets[0]:offsets[-1]]]
    offsets = offsets - offsets[0]
    if not len(code):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = code != 0
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    filled = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[filled] = inside[filled]
    if collapse:
        inside[1:] &= (code[1:] != code[:-1]) | starts[1:]
    at = np.flatnonzero(starts)
    first = np.searchsorted(at, offsets)
    if not len(at):
        return np.zeros(0, np.uint64), first
    letters = code[inside]
    begin = np.cumsum(inside)[at] - 1
    lengths = np.diff(np.append(begin, len(letters)))
    powers = np.full(int(lengths.max()), _POWER)
    powers[0] = 1
    powers = np.cumprod(powers)
    place = np.arange(len(letters)) - np.repeat(begin, lengths)
    return mix(np.add.reduceat(_BYTE_VALUES[letters] * powers[place], begin)), first


def word_hash(word: str, classes: np.ndarray) -> int:
    """The hash that ``hash_words`` gives a single word."""
    raw = np.frombuffer(word.encode(), np.uint8)
    hashes, _ = hash_words(np.array([0, len(raw)]), raw, classes)
    if len(hashes) != 1:
        raise ValueError(f"not one word: {word!r}")
    return int(hashes[0])
