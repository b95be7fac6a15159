"""Exact de-duplication of texts against a minimal perfect hash of known digests.

Texts are equal when they are identical after white space (space and the
characters 9 to 13) is deleted. Each text is reduced to the SHA-256 of what is
left. Digests known from earlier documents are kept in shards; a shard has a
minimal perfect hash whose slots hold the full digest, the best document seen
and the number of copies. New digests look up their slot and compare all 32
bytes, so a digest that isn't known can never be taken for one that is. Known
ones update the slot; unknown ones form groups of their own.

Copies are combined before any shuffle by digest, so a text with very many
copies costs one row per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.columns import mix, read, saved, scramble, shuffle_partitions, text_slices

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"

# A digest with the document that stays for it and its number of documents.
GROUP = "digest binary, points long, doc_id long, copies long"
INDEX = ("shard int, levels array<binary>, digests binary, points binary, "
         "doc_ids binary, copies binary")

# Digests in one shard of the index, about 3 MB of slots.
SHARD_DIGESTS = 50_000

_LEVEL_SALTS = scramble(64, 7)


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, code points of the text and the digest without white space."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column(1)):
                yield pa.record_batch([
                    batch.column(0)[first:first + len(texts)], pa.array([len(t.decode()) for t in texts], pa.int64()),
                    pa.array([hashlib.sha256(t.translate(None, WHITE_SPACE)).digest() for t in texts],
                             pa.binary())], names=["doc_id", "points", "digest"])

    return (docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
            .mapInArrow(digest, "doc_id long, points long, digest binary"))


def _groups(digests: DataFrame) -> DataFrame:
    """One row per digest: the longest text's document, the smallest id among ties."""
    best = F.min(F.struct((-F.col("points")).alias("shorter"), "doc_id"))
    return (digests.groupBy("digest").agg(best.alias("best"), F.count("*").alias("copies"))
            .select("digest", (-F.col("best.shorter")).alias("points"),
                    F.col("best.doc_id").alias("doc_id"), "copies"))


def _places(words: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(words[:, level % 4] ^ _LEVEL_SALTS[level]) % np.uint64(size)).astype(np.int64)


def perfect_hash(digests: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """Bit arrays of a minimal perfect hash over distinct digests, and each one's slot.

    ``digests`` has four 64-bit words a row. At each level, digests that fall
    alone on a bit take it; the others go on to the next level. A digest's slot
    is the number of bits set before its own, so slots are 0 to n - 1.
    """
    slots, left, taken, levels = np.zeros(len(digests), np.int64), np.arange(len(digests)), 0, []
    while len(left):
        if len(levels) == len(_LEVEL_SALTS):
            raise ValueError("digests are not distinct")
        size = 8 * (len(left) // 4 + 1)
        places = _places(digests[left], len(levels), size)
        bits = np.bincount(places, minlength=size) == 1
        alone = bits[places]
        slots[left[alone]] = taken + (np.cumsum(bits) - 1)[places[alone]]
        taken += int(bits.sum())
        levels.append(np.packbits(bits).tobytes())
        left = left[~alone]
    return levels, slots


def find_slots(levels: list[bytes], digests: np.ndarray) -> np.ndarray:
    """The slot each digest would have; -1 where no level has its bit.

    A digest outside the hashed set can get any slot: compare the slot's digest.
    """
    slots, left, taken = np.full(len(digests), -1, np.int64), np.arange(len(digests)), 0
    for level, packed in enumerate(levels):
        bits = np.unpackbits(np.frombuffer(packed, np.uint8)).astype(bool)
        places = _places(digests[left], level, len(bits))
        hit = bits[places]
        slots[left[hit]] = taken + (np.cumsum(bits) - 1)[places[hit]]
        taken += int(bits.sum())
        left = left[~hit]
    return slots


def _digest_words(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 4)


def build_index(known: DataFrame, shards: int) -> DataFrame:
    """The sharded index over known groups (columns of ``GROUP``)."""
    def build(key: tuple, table: pa.Table) -> pa.Table:
        digests = _digest_words(table["digest"])
        levels, slots = perfect_hash(digests)
        order = np.argsort(slots)
        column = lambda name: table[name].to_numpy()[order].astype(np.int64).tobytes()
        return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()),
                         "levels": pa.array([levels], pa.list_(pa.binary())),
                         "digests": [digests[order].tobytes()], "points": [column("points")],
                         "doc_ids": [column("doc_id")], "copies": [column("copies")]})

    return _sharded(known, shards).groupBy("shard").applyInArrow(build, INDEX)


def _sharded(groups: DataFrame, shards: int) -> DataFrame:
    return groups.select(F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int").alias("shard"),
                         "digest", "points", "doc_id", "copies")


def look_up(index: DataFrame, arriving: DataFrame, shards: int) -> DataFrame:
    """All groups after ``arriving`` groups met the index: updated slots and new groups."""
    def merge(slots: pa.Table, new: pa.Table) -> pa.Table:
        digests = _digest_words(new["digest"]) if len(new) else np.zeros((0, 4), np.uint64)
        points, docs, copies = (new[c].to_numpy().astype(np.int64) for c in ("points", "doc_id", "copies"))
        if not len(slots):
            return _group_table(digests, points, docs, copies)
        row = slots.to_pylist()[0]
        held = np.frombuffer(row["digests"], np.uint64).reshape(-1, 4)
        old_points, old_docs, old_copies = (np.frombuffer(row[c], np.int64).copy()
                                            for c in ("points", "doc_ids", "copies"))
        found = find_slots(row["levels"], digests)
        member = (found >= 0) & (held[found] == digests).all(axis=1)
        at = found[member]
        wins = ((points[member] > old_points[at])
                | ((points[member] == old_points[at]) & (docs[member] < old_docs[at])))
        old_points[at[wins]], old_docs[at[wins]] = points[member][wins], docs[member][wins]
        old_copies[at] += copies[member]
        new_ones = ~member
        return _group_table(np.concatenate([held, digests[new_ones]]),
                            np.concatenate([old_points, points[new_ones]]),
                            np.concatenate([old_docs, docs[new_ones]]),
                            np.concatenate([old_copies, copies[new_ones]]))

    return (index.groupBy("shard").cogroup(_sharded(arriving, shards).groupBy("shard"))
            .applyInArrow(merge, GROUP))


def _group_table(digests: np.ndarray, points: np.ndarray, docs: np.ndarray,
                 copies: np.ndarray) -> pa.Table:
    raw = pa.FixedSizeBinaryArray.from_buffers(pa.binary(32), len(digests),
                                               [None, pa.py_buffer(digests.tobytes())])
    return pa.table({"digest": raw.cast(pa.binary()), "points": points, "doc_id": docs,
                     "copies": copies})


def exact_duplicates(docs: DataFrame, known: DataFrame | None = None, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """For every document, which document of its group of equal texts stays.

    ``known`` holds earlier documents with the same columns; without it, the
    half of ``docs`` with the smaller ids is taken in first and indexed. The
    text with the most code points stays, then the one with the smallest id.
    Documents of ``known`` take part in the choice but get no row of their own.

    Null counts as empty text; empty texts equal each other. An empty table
    gives an empty result. Rows that repeat an id each get a row. Ids must not
    be null. Other columns are ignored.

    Returns ``doc_id, keep_id, group_size, kept, digest``.
    """
    digests = saved(text_digests(docs, id_col, text_col), "exact-digests")
    if known is not None:
        earlier, later = text_digests(known, id_col, text_col), digests
    else:
        middle = digests.agg(F.expr("(min(doc_id) + max(doc_id)) div 2")).first()[0] or 0
        earlier, later = digests.where(F.col("doc_id") <= middle), digests.where(F.col("doc_id") > middle)
    history = saved(_groups(earlier), "exact-history")
    shards = max(4 * shuffle_partitions(docs.sparkSession), history.count() // SHARD_DIGESTS)
    groups = look_up(build_index(history, shards), _groups(later), shards)
    found = groups.select("digest", F.col("doc_id").alias("keep_id"), F.col("copies").alias("group_size"))
    return (digests.join(found, "digest")
            .select("doc_id", "keep_id", "group_size",
                    (F.col("doc_id") == F.col("keep_id")).alias("kept"), "digest"))


def documents_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts over the whole ``documents`` table."""
    found = exact_duplicates(read(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "keep_id", "group_size", "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"))
