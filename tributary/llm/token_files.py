"""Token ids in entropy-coded files that can be decoded in parallel.

Ids are written by a range asymmetric numeral system. One table of id
frequencies, counted over all documents, is shared by all blocks. A block holds
whole documents in ascending order of id and is coded on its own: its ids are
dealt over interleaved lanes, each with its own coder state, so one numpy step
codes one id per lane. At fixed steps a block keeps a checkpoint: the lane states,
the place in the code words and a checksum of the ids up to the next checkpoint.
A reader can start at any checkpoint.

A set of files is a folder with two Parquet tables: ``frequencies`` (id,
frequency), and ``blocks``, one binary payload a row with its place in the order:

  header       4 bytes "TOK1", then five 32-bit numbers: ids, documents,
               checkpoints, lanes, steps between checkpoints
  documents    doc_id (64 bits) of each, then its number of ids (64 bits)
  checkpoints  for each: first code word and checksum (32 bits each), lane states (64 bits each)
  code words   32 bits each

All numbers are little-endian.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.columns import read, saved, shuffle_partitions, text_bytes, text_slices
from tributary.llm.tokens import ENCODED_BYTES, WordTokenizer, tokenizer_file
from tributary.session import new_run_dir

MAGIC = b"TOK1"
# Frequencies add up to 2 to this power.
SCALE = 20
LANES = 1024
CHECKPOINT_STEPS = 256
BLOCK_IDS = 1 << 20

_LOW = np.uint64(1 << 31)  # coder states stay at or above this
_HEADER = struct.Struct("<4s5I")


class Frequencies(NamedTuple):
    """Scaled frequency and start of each id's range, and the id at each slot."""
    size: np.ndarray
    start: np.ndarray
    slots: np.ndarray


def scaled(counts: np.ndarray) -> np.ndarray:
    """Frequencies that add up to 2**SCALE, with at least 1 for every id that occurs."""
    total = 1 << SCALE
    if np.count_nonzero(counts) > total:
        raise ValueError("more distinct ids than the frequency table can hold")
    size = np.where(counts > 0, np.maximum(counts * (total / max(int(counts.sum()), 1)), 1).astype(np.int64), 0)
    excess = int(size.sum()) - total
    order = np.argsort(-size, kind="stable")
    if excess < 0:
        size[order[0]] -= excess
    for i in order:
        if excess <= 0:
            break
        cut = min(excess, int(size[i]) // 2)
        size[i] -= cut
        excess -= cut
    return size


def frequencies(size: np.ndarray) -> Frequencies:
    start = np.cumsum(size) - size
    return Frequencies(size.astype(np.uint64), start.astype(np.uint64),
                       np.repeat(np.arange(len(size), dtype=np.uint32), size))


def encode_block(docs: list[tuple[int, np.ndarray]], table: Frequencies) -> bytes:
    """One block of whole documents, given as (doc_id, ids)."""
    ids = np.concatenate([np.zeros(0, np.uint32), *(i for _, i in docs)]).astype(np.int64)
    size, start = table.size[ids], table.start[ids]
    limit = size << np.uint64(63 - SCALE)
    states, words, kept, count = np.full(LANES, _LOW), [], [], 0
    steps = -(-len(ids) // LANES)
    for step in range(steps - 1, -1, -1):
        at = slice(step * LANES, (step + 1) * LANES)
        x, f = states[:len(size[at])], size[at]
        full = x >= limit[at]
        words.append((x[full] & np.uint64(0xFFFFFFFF)).astype("<u4"))
        count += len(words[-1])
        x[full] >>= np.uint64(32)
        turns = x // f
        x[:] = (turns << np.uint64(SCALE)) + (x - turns * f) + start[at]
        if step % CHECKPOINT_STEPS == 0:
            part = ids[step * LANES:(step + CHECKPOINT_STEPS) * LANES].astype("<u4")
            kept.append((count, zlib.crc32(part), states.astype("<u8").tobytes()))
    kept.reverse()
    head = _HEADER.pack(MAGIC, len(ids), len(docs), len(kept), LANES, CHECKPOINT_STEPS)
    listed = np.array([[i for i, _ in docs], [len(x) for _, x in docs]], "<i8").tobytes()
    points = b"".join(struct.pack("<2I", count - c, checksum) + s for c, checksum, s in kept)
    return b"".join([head, listed, points, *reversed(words)])


class Block:
    """A coded block opened for reading."""

    def __init__(self, payload: bytes):
        magic, self.ids, docs, self.checkpoints, self.lanes, self.steps = _HEADER.unpack_from(payload)
        if magic != MAGIC:
            raise ValueError("not a block of token ids")
        self.doc_ids, self.lengths = np.frombuffer(payload, "<i8", 2 * docs, _HEADER.size).reshape(2, docs)
        self._points = _HEADER.size + 16 * docs
        self._payload = payload

    def decode(self, checkpoint: int, table: Frequencies) -> np.ndarray:
        """The ids from one checkpoint to the next; raises if their checksum is wrong."""
        width = 8 + 8 * self.lanes
        at = self._points + checkpoint * width
        word, checksum = struct.unpack_from("<2I", self._payload, at)
        states = np.frombuffer(self._payload, "<u8", self.lanes, at + 8).astype(np.uint64)
        words = np.frombuffer(self._payload, "<u4", offset=self._points + self.checkpoints * width)
        first = checkpoint * self.steps * self.lanes
        ids = np.zeros(min(self.steps * self.lanes, self.ids - first), np.uint32)
        for begin in range(0, len(ids), self.lanes):
            found = ids[begin:begin + self.lanes]
            x = states[:len(found)]
            slot = x & np.uint64((1 << SCALE) - 1)
            found[:] = table.slots[slot]
            x[:] = table.size[found] * (x >> np.uint64(SCALE)) + slot - table.start[found]
            low = x < _LOW
            more = words[word:word + int(np.count_nonzero(low))]
            if len(more) < np.count_nonzero(low):
                break  # only in a damaged block
            x[low] = (x[low] << np.uint64(32)) | more
            word += len(more)
        if zlib.crc32(ids.astype("<u4")) != checksum:
            raise ValueError(f"wrong checksum at checkpoint {checkpoint}")
        return ids


def tokenize(docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """``doc_id, ids``: ids of each text with ``end_id`` after them, in the
    tokenizer's smallest type (16 or 32 bits)."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordTokenizer(tokenizer)
        end = np.array([end_id], encoder.dtype).tobytes()
        for batch in batches:
            for first, texts in text_slices(batch.column(1), ENCODED_BYTES):
                yield pa.record_batch([batch.column(0)[first:first + len(texts)],
                                       pa.array([ids + end for ids in encoder.encode(texts)], pa.binary())],
                                      names=["doc_id", "ids"])

    return (docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
            .mapInArrow(encode, "doc_id long, ids binary"))


def _count_ids(tokens: DataFrame, dtype: type) -> np.ndarray:
    """How often each id occurs; one row per id of the vocabulary reaches the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            offsets, data = text_bytes(batch.column(0))
            found = np.bincount(np.frombuffer(data[offsets[0]:offsets[-1]].tobytes(), dtype), minlength=len(total))
            found[:len(total)] += total
            total = found
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used, pa.int32()), pa.array(total[used], pa.int64())], names=["id", "n"])

    rows = tokens.select("ids").mapInArrow(count, "id int, n long").groupBy("id").agg(F.sum("n")).collect()
    counts = np.zeros(max((r[0] for r in rows), default=0) + 1, np.int64)
    for i, n in rows:
        counts[i] = n
    return counts


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode the texts of ``docs`` and write them to the new folder ``path``
    in ascending order of ``doc_id``.

    Null and empty texts are just the end id. Rows that repeat an id are
    written one after another. Ids must not be null; other columns are ignored.
    """
    spark = docs.sparkSession
    dtype = WordTokenizer(tokenizer).dtype
    tokens = saved(tokenize(docs, tokenizer, end_id), "token-ids")
    size = scaled(_count_ids(tokens, dtype))
    spark.createDataFrame(pa.table({"id": np.flatnonzero(size), "frequency": size[size > 0]})) \
        .coalesce(1).write.parquet(f"{path}/frequencies")
    held = spark.sparkContext.broadcast(size)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, part, number = frequencies(held.value), TaskContext.get().partitionId(), 0
        waiting, total = [], 0

        def block() -> pa.RecordBatch:
            return pa.record_batch([pa.array([part], pa.int32()), pa.array([number], pa.int32()),
                                    pa.array([total], pa.int64()), pa.array([encode_block(waiting, table)], pa.binary())],
                                   names=["part", "block", "n_ids", "payload"])

        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                waiting.append((doc, np.frombuffer(ids, dtype)))
                total += len(waiting[-1][1])
                if total >= BLOCK_IDS:
                    yield block()
                    waiting, total, number = [], 0, number + 1
        if waiting:
            yield block()

    (tokens.repartitionByRange(shuffle_partitions(spark), "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(write, "part int, block int, n_ids long, payload binary")
     .write.option("compression", "uncompressed").parquet(f"{path}/blocks"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a folder of token files: ``doc_id, start, ids``.

    ``start`` counts the ids of all documents before; ids have 32 bits each.
    """
    rows = spark.read.parquet(f"{path}/frequencies").collect()  # at most one per id of the vocabulary
    size = np.zeros(max((r["id"] for r in rows), default=0) + 1, np.int64)
    for r in rows:
        size[r["id"]] = r["frequency"]
    held = spark.sparkContext.broadcast(size)
    blocks = spark.read.parquet(f"{path}/blocks")
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    within = F.sum("n_ids").over(Window.partitionBy("part").orderBy("block")) - F.col("n_ids")
    starts = (blocks.select("part", "block", within.alias("within"))
              .join(before, "part").select("part", "block", (F.col("before") + F.col("within")).alias("start")))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = frequencies(held.value)
        for batch in batches:
            for start, payload in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                block = Block(payload.as_buffer().to_pybytes())
                ids = np.concatenate([np.zeros(0, np.uint32),
                                      *(block.decode(i, table) for i in range(block.checkpoints))])
                ends = np.cumsum(block.lengths)
                raw = [ids[e - n:e].astype("<u4").tobytes() for e, n in zip(ends, block.lengths, strict=True)]
                yield pa.record_batch([pa.array(block.doc_ids), pa.array(start + ends - block.lengths),
                                       pa.array(raw, pa.binary())], names=["doc_id", "start", "ids"])

    return (blocks.join(starts, ["part", "block"]).select("start", "payload")
            .mapInArrow(decode, "doc_id long, start long, ids binary"))


def documents_in_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All texts of ``documents`` written to token files and read back, as counts and checksums."""
    path = new_run_dir(spark, "token-files")
    write_token_files(read(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
