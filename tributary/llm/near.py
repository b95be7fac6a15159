"""Near-duplicate classes of texts by their shared runs of five words.

A text is the multiset of its five-word shingles; two texts are linked when
the weighted Jaccard similarity of their multisets is at least 0.8. Candidates
come from BagMinHash sketches. Each shingle owns a Poisson process for every range
of its weight, [0,1), [1,2), [2,4), [4,8) and so on; a point counts for a
text if it lies below the shingle's weight there. Points come in order of time and
each falls on one register, which keeps its earliest point. Two texts then agree
on a register with a probability equal to their similarity. Processes stop once
no register can gain.

Registers are banded, and texts that agree on a band are compared exactly, each with
the first text of its bands. Where texts of a band are still in different classes, the
others are compared too, but for pairs that cannot be similar enough: they have none of their rare
shingles in common, and too few others. So a large group of copies costs a few
comparisons per text, edited copies that are not alike cost none, and no link that a band shows is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.columns import (byte_classes, hash_words, mix, read, saved, scramble, slices, text_bytes,
                                   text_slices)

SHINGLE = 5
SIMILARITY = 0.8
# Texts that share an entry which so few have are compared in any case.
RARE = 5

REGISTERS = 256
# Registers of a band. The first bands cut the registers into rows, the rest into
# other selections; 48 bands find a link of similarity 0.8 with probability 0.9998.
BAND, BANDS = 8, 48

WORDS = byte_classes("words")
SKETCH = "doc_id long, n int, digest long, shingles binary, bands array<long>"

_PLACES = scramble(SHINGLE, 11)
_RANGES = scramble(64, 13)
_BAND_SALTS = scramble(BANDS, 17)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFFFFFF)
_ROWS = np.arange(REGISTERS).reshape(-1, BAND)
_SELECTIONS = np.concatenate([_ROWS, np.arange(REGISTERS).reshape(BAND, -1).T])[:BANDS]


def shingles(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the five-word runs of some texts and the text of each.

    A text of one to four words has one shorter shingle.
    """
    words, first = hash_words(offsets, data, WORDS)
    counts = np.diff(first)
    doc = np.repeat(np.arange(len(counts)), counts)
    size = max(len(words) - SHINGLE + 1, 0)
    code = np.zeros(size, np.uint64)
    for i in range(SHINGLE):
        code += words[i:i + size] * _PLACES[i]
    inside = doc[:size] == doc[len(doc) - size:]
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    few = np.array([(words[first[d]:first[d + 1]] * _PLACES[:counts[d]]).sum() for d in short], np.uint64)
    return np.concatenate([mix(code[inside]), mix(few)]), np.concatenate([doc[:size][inside], short])


def bag_minhash(code: np.ndarray, doc: np.ndarray, weight: np.ndarray, docs: int) -> np.ndarray:
    """The winning point on each register, for texts given as distinct (shingle, text, weight)."""
    ranges = 1 + np.ceil(np.log2(weight)).astype(np.int64)
    item = np.repeat(np.arange(len(code)), ranges)
    level = np.arange(len(item)) - np.repeat(np.cumsum(ranges) - ranges, ranges)
    begin = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width = np.maximum(begin, 1.0)
    seed, weight, doc = mix(code[item] ^ _RANGES[level]), weight[item], doc[item]
    time, drawn, best = np.zeros(len(item)), 0, np.full(docs * REGISTERS, ~np.uint64(0))
    count = 1
    while len(seed):
        steps = np.arange(drawn + 1, drawn + count + 1, dtype=np.uint64) * _STEP
        point = mix(seed[:, None] + steps)
        gap = -np.log(((point >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53)
        at = time[:, None] + np.cumsum(gap, axis=1) / width[:, None]
        place = mix(point ^ _STEP)
        below = begin[:, None] + (place >> np.uint64(32)).astype(np.float64) * 2.0 ** -32 * width[:, None] \
            < weight[:, None]
        register = doc[:, None] * REGISTERS + (place & np.uint64(REGISTERS - 1)).astype(np.int64)
        key = (at.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (point & _LOW)
        np.minimum.at(best, register[below], key[below])
        last = best.reshape(docs, REGISTERS).max(axis=1) >> np.uint64(32)
        time = at[:, -1]
        more = time.astype(np.float32).view(np.uint32) < last[doc]
        seed, time, doc, begin, width, weight = (x[more] for x in (seed, time, doc, begin, width, weight))
        drawn += count
        count = int(min(2 * count, max(1, (1 << 20) // max(len(seed), 1))))
    return (best & _LOW).reshape(docs, REGISTERS)


def _sketch_slice(ids: pa.Array, offsets: np.ndarray, data: np.ndarray) -> pa.RecordBatch:
    docs = len(ids)
    code, doc = shingles(offsets, data)
    order = np.lexsort((code, doc))
    code, doc = code[order], doc[order]
    fresh = np.ones(len(code), bool)
    fresh[1:] = (code[1:] != code[:-1]) | (doc[1:] != doc[:-1])
    start = np.flatnonzero(fresh)
    weight = np.diff(np.append(start, len(code)))
    # The k-th copy of a shingle is an entry of its own, so sets of entries
    # overlap exactly as the multisets do.
    copy = np.arange(len(code)) - np.repeat(start, weight)
    entry = mix(code + copy.astype(np.uint64) * _STEP)
    first = np.searchsorted(doc, np.arange(docs + 1))
    total = np.zeros(len(entry) + 1, np.uint64)
    np.cumsum(entry, out=total[1:])
    digest = total[first[1:]] - total[first[:-1]]
    kept = (entry >> np.uint64(32)).astype("<u4")
    winners = bag_minhash(code[start], doc[start], weight, docs) if len(code) else np.zeros((docs, REGISTERS), np.uint64)
    band = np.broadcast_to(_BAND_SALTS, (docs, BANDS))
    for i in range(BAND):
        band = mix(band ^ winners[:, _SELECTIONS[:, i]])
    full = np.diff(first) > 0
    return pa.record_batch([
        ids, pa.array(np.diff(first), pa.int32()), pa.array(mix(digest).view(np.int64), mask=~full),
        pa.array([kept[a:b].tobytes() for a, b in zip(first, first[1:], strict=False)], pa.binary()),
        pa.array([b if f else [] for b, f in zip(band.view(np.int64), full, strict=True)], pa.list_(pa.int64()))],
        names=["doc_id", "n", "digest", "shingles", "bands"])


def sketches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Shingle entries and band values of every text."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = text_bytes(batch.column(1))
            for a, b in slices(offsets):
                yield _sketch_slice(batch.column(0)[a:b], offsets[a:b + 1], data)

    return (docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
            .mapInArrow(sketch, SKETCH))


def _links(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Those of the distinct pairs (a, b) whose multisets are similar enough."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2), batch.column(3), strict=True):
                a, b = np.frombuffer(a.as_buffer(), "<u4"), np.frombuffer(b.as_buffer(), "<u4")
                both = np.sort(np.concatenate([a, b]))
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(shared >= similarity * (len(both) - shared))
            yield pa.record_batch([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda name: texts.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"of_{name}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "of_a", "of_b")
            .mapInArrow(verify, "a long, b long"))


def _rare_entries(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """Entries that at most ``RARE`` of some documents have: ``entry, doc_id``."""
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, packed in text_slices(batch.column(1)):
                sizes = [len(p) // 4 for p in packed]
                doc = np.repeat(batch.column(0)[first:first + len(packed)].to_numpy(), sizes)
                yield pa.record_batch([pa.array(doc), pa.array(np.frombuffer(b"".join(packed), "<i4"))],
                                      names=["doc_id", "entry"])

    every = (texts.select("doc_id", "shingles").join(ids, "doc_id", "left_semi")
             .mapInArrow(entries, "doc_id long, entry int"))
    rare = every.groupBy("entry").agg(F.count("*").alias("docs")).where(F.col("docs") <= RARE).select("entry")
    return every.join(rare, "entry")


def components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it is connected to: ``node, class``.

    Nodes take the smallest class among their neighbours, then the class of that
    class, until nothing changes; long chains shrink by half each time.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")), "near-links")
    classes = saved(both.groupBy("a").agg(F.least("a", F.min("b")).alias("class"))
                    .withColumnRenamed("a", "node"), "near-classes")
    while True:
        near = (both.join(classes.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
                .agg(F.min("class").alias("near")))
        stepped = (classes.join(near, "node")
                   .select("node", F.col("class").alias("old"), F.least("class", "near").alias("class")))
        jump = classes.select(F.col("node").alias("class"), F.col("class").alias("further"))
        found = saved(stepped.join(jump, "class", "left")
                      .select("node", "old", F.least("class", "further").alias("class")), "near-classes")
        classes = found.select("node", "class")
        if found.where("class != old").isEmpty():
            return classes


def _apart(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose texts aren't in one class yet, with ``class_a, class_b``."""
    side = lambda name: classes.select(F.col("node").alias(name), F.col("class").alias(f"_{name}"))
    return (pairs.join(side("a"), "a", "left").join(side("b"), "b", "left")
            .select("a", "b", F.coalesce("_a", "a").alias("class_a"), F.coalesce("_b", "b").alias("class_b"))
            .where("class_a != class_b"))


def _merged(classes: DataFrame, links: DataFrame) -> DataFrame:
    """The classes after more links; many links between two classes count as one."""
    between = _apart(links, classes).select(F.least("class_a", "class_b").alias("a"),
                                            F.greatest("class_a", "class_b").alias("b")).distinct()
    found = components(between)
    moved = (classes.join(found.select(F.col("node").alias("class"), F.col("class").alias("further")), "class", "left")
             .select("node", F.coalesce("further", "class").alias("class")))
    return saved(moved.union(found.join(classes, "node", "left_anti").select("node", "class")), "near-classes")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """The near-duplicate class of every document, named by its smallest id.

    Returns ``doc_id, class_id, kept``; one document of each class is kept. Null
    texts and texts without words are alone in their class. Ids must be unique
    and not null. An empty table gives no rows; other columns are ignored.
    """
    texts = saved(sketches(docs, id_col, text_col), "near-sketches")
    # Texts with equal multisets are one from here on.
    same = texts.where("digest IS NOT NULL").groupBy("digest", "n").agg(F.min("doc_id").alias("first"))
    firsts = saved(texts.select("doc_id", "digest", "n").join(same, ["digest", "n"], "left")
                   .select("doc_id", F.coalesce("first", "doc_id").alias("first")), "near-firsts")
    distinct = texts.join(firsts.where("first = doc_id").select("doc_id"), "doc_id", "left_semi")

    rows = distinct.select(F.explode("bands").alias("band"), "doc_id", "n")
    opened = (rows.groupBy("band").agg(F.min(F.struct("doc_id", "n")).alias("pivot"), F.max("doc_id").alias("last"))
              .where("last != pivot.doc_id").select("band", "pivot"))
    members = saved(rows.join(opened, "band"), "near-members")
    alike = lambda n, m: F.least(n, m) >= similarity * F.greatest(n, m)
    starred = saved(members.where("doc_id != pivot.doc_id").where(alike(F.col("n"), F.col("pivot.n")))
                    .groupBy(F.col("pivot.doc_id").alias("a"), F.col("doc_id").alias("b")).agg(F.count("*").alias("bands")),
                    "near-pairs")
    # Most texts are linked to the one they share most bands with, which spares their other pairs.
    closest = starred.groupBy("b").agg(F.max_by("a", "bands").alias("a")).select("a", "b")
    links = saved(_links(closest, texts, similarity), "near-links")
    classes = components(links)
    rest = _apart(starred.select("a", "b"), classes).select("a", "b")
    classes = _merged(classes, saved(_links(rest, texts, similarity), "near-links"))

    # Bands whose texts are not all in one class yet.
    known = (members.select("band", "doc_id", "n").join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left")
             .withColumn("class", F.coalesce("class", "doc_id")))
    mixed = (known.groupBy("band").agg(F.min("class").alias("main"), F.max("class").alias("high"))
             .where("main != high").select("band", "main"))
    known = saved(known.join(mixed, "band"), "near-members")
    rare = saved(_rare_entries(known.select("doc_id").distinct(), texts), "near-entries")
    sharing = rare.join(rare.select("entry", F.col("doc_id").alias("b")), "entry").where("doc_id < b") \
        .select(F.col("doc_id").alias("a"), "b").distinct()
    # All other pairs share none of their rare entries, which bounds what they can have in common.
    own = rare.groupBy("doc_id").agg(F.count("*").alias("own"))
    split = (known.join(own, "doc_id", "left").withColumn("common", F.col("n") - F.coalesce("own", F.lit(0)))
             .where(F.col("common") + 1e-6 >= similarity * F.col("n")).drop("own"))
    outside = split.where("class != main").select("band", F.col("doc_id").alias("a"), F.col("n").alias("m"),
                                                  F.col("common").alias("most"), F.col("class").alias("other"))
    enough = F.least("common", "most") + 1e-6 >= similarity / (1 + similarity) * (F.col("n") + F.col("m"))
    crossed = (split.join(outside, "band").where("class != other AND (class = main OR a < doc_id)").where(enough)
               .select(F.least("a", "doc_id").alias("a"), F.greatest("a", "doc_id").alias("b")))
    sharing = _apart(sharing, classes).select("a", "b")
    classes = _merged(classes, saved(_links(sharing.union(crossed).distinct(), texts, similarity), "near-links"))
    return (firsts.join(classes.withColumnRenamed("node", "first"), "first", "left")
            .select("doc_id", F.coalesce("class", "first").alias("class_id"))
            .withColumn("kept", F.col("doc_id") == F.col("class_id")))


def documents_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of the whole ``documents`` table."""
    return near_duplicates(read(spark, folder, "documents"))
