"""Removal of byte strings that already occurred earlier in a corpus.

Of every string of a fixed length (100 bytes) that occurs more than once, only the
first occurrence stays. The order of suffixes that decides this is induced from
a sample of them, as in induced sorting, but only to the depth of that length:

1. In every window of 100 bytes, the 24-byte string with the smallest hash is its
   anchor. Equal windows have equal anchors, wherever they stand. Neighbouring
   windows with one anchor form a run; about one byte in 40 begins one.
2. Runs are sorted by anchor and content through Spark's disk-backed shuffle. Of
   equal runs all but the first are repeats as a whole.
3. A first run can still repeat in part if another run shares its anchor. Only
   those runs are sorted again, window by window.

Each batch of documents keeps one copy of equal runs and settles the rest itself,
so a passage that very many documents share stays small in the shuffle. Anchors with
many different runs are dealt out by window instead of by anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.columns import mix, read, saved, scramble, shuffle_partitions, slices, text_bytes

LENGTH = 100
ANCHOR = 24
# Different runs of one anchor from which its windows are dealt out one by one.
COMMON = 64

RUN = np.dtype([("code", "<u8"), ("anchor", "<u4"), ("doc", "<i8"), ("at", "<u4"), ("n", "u1")])
WINDOW = np.dtype([("code", "<u8"), ("doc", "<i8"), ("at", "<u4")])
# Starts at, at + 1, ... at + n - 1 of repeated windows.
MARK = np.dtype([("doc", "<i8"), ("at", "<u4"), ("n", "<u4")])

DEALT = "bucket int, kind int, payload binary"
RUNS, WINDOWS, MARKS, TEXTS = range(4)
FOUND = "doc_id long, at long, n long, common boolean"

_BASE = int(scramble(1, 23)[0])
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = scramble(256, 29)


class Prefixes:
    """Hashes of any substrings of some bytes, from running sums."""

    def __init__(self, data: np.ndarray):
        up, down = (np.full(len(data) + 1, p, np.uint64) for p in (_BASE, _INVERSE))
        up[0] = down[0] = 1
        np.cumprod(up, out=up)
        self.down = np.cumprod(down, out=down)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * up[:-1], out=self.sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])

    def all(self, length: int) -> np.ndarray:
        """The hash of every substring of ``length``."""
        return mix((self.sums[length:] - self.sums[:-length]) * self.down[:len(self.down) - length])


def find_runs(ids: np.ndarray, offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Runs of windows with one anchor, for some texts."""
    data, offsets = data[offsets[0]:offsets[-1]], offsets - offsets[0]
    long = np.diff(offsets) >= LENGTH
    if not long.any():
        return np.zeros(0, RUN)
    prefixes = Prefixes(data)
    grams = prefixes.all(ANCHOR)
    # The smallest hash, and the first place with it, of ever longer stretches.
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    width, size = LENGTH - ANCHOR + 1, 1
    while size < width:
        step = min(size, width - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    begin, end = offsets[:-1][long], offsets[1:][long] - LENGTH + 1
    change = np.zeros(len(data) + 2, np.int64)
    change[begin] += 1
    np.subtract.at(change, end, 1)
    valid = np.cumsum(change)[:len(anchor)] > 0
    starts = valid.copy()
    starts[1:] &= anchor[1:] != anchor[:-1]
    starts[begin] = True
    at = np.flatnonzero(starts)
    doc = np.searchsorted(offsets, at, "right") - 1
    last = np.minimum(np.append(at[1:], len(data)), offsets[doc + 1] - LENGTH + 1)
    runs = np.empty(len(at), RUN)
    runs["code"], runs["anchor"] = prefixes.hash(at, last - 1 + LENGTH), grams[anchor[at]] >> np.uint64(32)
    runs["doc"], runs["at"], runs["n"] = ids[doc], at - offsets[doc], last - at
    return runs


def split_first(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first occurrence of each code, and all later ones."""
    found = found[np.lexsort((found["at"], found["doc"], found["code"]))]
    again = np.zeros(len(found), bool)
    again[1:] = found["code"][1:] == found["code"][:-1]
    if "anchor" in found.dtype.names:
        again[1:] &= found["anchor"][1:] == found["anchor"][:-1]
    return found[~again], found[again]


def as_marks(found: np.ndarray) -> np.ndarray:
    """Repeated runs or windows as marks, neighbours joined."""
    found = found[np.lexsort((found["at"], found["doc"]))]
    n = found["n"].astype(np.int64) if "n" in found.dtype.names else np.ones(len(found), np.int64)
    at = found["at"].astype(np.int64)
    opens = np.ones(len(found), bool)
    opens[1:] = (found["doc"][1:] != found["doc"][:-1]) | (at[1:] != at[:-1] + n[:-1])
    first = np.flatnonzero(opens)
    marks = np.empty(len(first), MARK)
    marks["doc"], marks["at"] = found["doc"][first], at[first]
    marks["n"] = np.add.reduceat(n, first) if len(first) else 0
    return marks


def _deal(found: np.ndarray, by: np.ndarray, kind: int, buckets: int) -> pa.RecordBatch:
    """Records packed by bucket, one row each."""
    bucket = (mix(by.astype(np.uint64)) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    found, bucket = found[order], bucket[order]
    first = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(found) else np.zeros(0, np.int64)
    ends = [*first[1:].tolist(), len(found)]
    return pa.record_batch([
        pa.array(bucket[first]), pa.array(np.full(len(first), kind, np.int32)),
        pa.array([found[a:b].tobytes() for a, b in zip(first.tolist(), ends, strict=False)], pa.binary())],
        names=["bucket", "kind", "payload"])


def _found(marks: np.ndarray, common: np.ndarray | None = None) -> pa.Table:
    """Marks as rows; ``common`` is set for runs that must be looked at again."""
    return pa.table({"doc_id": marks["doc"], "at": marks["at"].astype(np.int64), "n": marks["n"].astype(np.int64),
                     "common": pa.nulls(len(marks), pa.bool_()) if common is None else pa.array(common, pa.bool_())})


def _payloads(table: pa.Table, kind: int, dtype: np.dtype) -> np.ndarray:
    packed = [p for k, p in zip(table["kind"].to_pylist(), table["payload"].to_pylist(), strict=True) if k == kind]
    return np.frombuffer(b"".join(packed), dtype)


def _sort_runs(table: pa.Table, common: int) -> pa.Table:
    first, later = split_first(_payloads(table, RUNS, RUN))
    _, place, count = np.unique(first["anchor"], return_inverse=True, return_counts=True)
    partly = count[place] > 1 if len(first) else np.zeros(0, bool)
    return pa.concat_tables([_found(as_marks(later)), _found(_payloads(table, MARKS, MARK)),
                             _found(first[partly], count[place][partly] >= common if len(first) else [])])


def _sort_windows(table: pa.Table) -> pa.Table:
    found = [_payloads(table, WINDOWS, WINDOW)]
    texts = [p for k, p in zip(table["kind"].to_pylist(), table["payload"].to_pylist(), strict=True) if k == TEXTS]
    for packed in texts:
        count = int.from_bytes(packed[:4], "little")
        runs = np.frombuffer(packed, MARK, count, 4)
        found.append(_windows(runs, np.frombuffer(packed, np.uint8, offset=4 + count * MARK.itemsize)))
    _, later = split_first(np.concatenate(found))
    return pa.concat_tables([_found(as_marks(later)), _found(_payloads(table, MARKS, MARK))])


def _windows(runs: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Every window of runs whose texts stand one after another in ``data``."""
    n = runs["n"].astype(np.int64)
    begin = np.cumsum(n + LENGTH - 1) - (n + LENGTH - 1)
    step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    place = np.repeat(begin, n) + step
    found = np.empty(len(place), WINDOW)
    found["code"] = Prefixes(data).hash(place, place + LENGTH)
    found["doc"], found["at"] = np.repeat(runs["doc"], n), np.repeat(runs["at"], n) + step
    return found


def _run_texts(runs: np.ndarray, begin: np.ndarray, data: np.ndarray) -> np.ndarray:
    """The bytes of runs, one after another; ``begin`` is where each stands in ``data``."""
    size = runs["n"].astype(np.int64) + LENGTH - 1
    step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    return data[np.repeat(begin, size) + step]


def _deal_texts(runs: np.ndarray, begin: np.ndarray, data: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Runs with their bytes, dealt by anchor."""
    anchor = _anchors(runs, begin, data)
    bucket = (mix(anchor) % np.uint64(buckets)).astype(np.int32)
    payloads, numbers = [], np.unique(bucket)
    for number in numbers:
        own = bucket == number
        payloads.append(int(own.sum()).to_bytes(4, "little") + runs[own].tobytes()
                        + _run_texts(runs[own], begin[own], data).tobytes())
    return pa.record_batch([pa.array(numbers, pa.int32()), pa.array(np.full(len(numbers), TEXTS, np.int32)),
                            pa.array(payloads, pa.binary())], names=["bucket", "kind", "payload"])


def _anchors(runs: np.ndarray, begin: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Anchor hash of each run: the smallest in its first window."""
    places = begin[:, None] + np.arange(LENGTH)
    code = np.zeros((len(runs), LENGTH - ANCHOR + 1), np.uint64)
    values, power = _VALUES[data[places]], np.uint64(1)
    for i in range(ANCHOR):
        code += values[:, i:i + code.shape[1]] * power
        power *= np.uint64(_BASE)
    return mix(code).min(axis=1) >> np.uint64(32)


def repeated_starts(texts: DataFrame, common: int = COMMON) -> DataFrame:
    """Where windows begin that occurred before: ``doc_id, at, n`` for ``doc_id, text``."""
    buckets = 4 * shuffle_partitions(texts.sparkSession)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            offsets, data = text_bytes(batch.column(1))
            found = [find_runs(ids[a:b], offsets[a:b + 1], data) for a, b in slices(offsets)]
            first, later = split_first(np.concatenate([np.zeros(0, RUN), *found]))
            yield _deal(first, first["anchor"], RUNS, buckets)
            marks = as_marks(later)
            yield _deal(marks, marks["doc"], MARKS, buckets)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = text_bytes(batch.column(1))
            listed = batch.column(2)
            number = np.repeat(np.arange(len(batch)), np.diff(listed.offsets.to_numpy()))
            rows = listed.flatten()
            at, common = rows.field("at").to_numpy(), rows.field("common").to_numpy(zero_copy_only=False).astype(bool)
            own = np.empty(len(at), MARK)
            own["doc"], own["at"], own["n"] = batch.column(0).to_numpy()[number], at, rows.field("n").to_numpy()
            begin = offsets[number] + at
            for some in np.array_split(np.flatnonzero(~common), max(1, len(at) // 5000)):
                yield _deal_texts(own[some], begin[some], data, buckets)
            windows = _windows(own[common], _run_texts(own[common], begin[common], data))
            first, later = split_first(windows)
            yield _deal(first, first["code"], WINDOWS, buckets)
            marks = as_marks(later)
            yield _deal(marks, marks["doc"], MARKS, buckets)

    found = saved(texts.mapInArrow(runs, DEALT).groupBy("bucket")
                  .applyInArrow(lambda table: _sort_runs(table, common), FOUND), "repeat-runs")
    again = (found.where("common IS NOT NULL").groupBy("doc_id")
             .agg(F.collect_list(F.struct("at", "n", "common")).alias("runs")))
    partly = (texts.join(again, "doc_id").select("doc_id", "text", "runs").mapInArrow(parts, DEALT)
              .groupBy("bucket").applyInArrow(_sort_windows, FOUND))
    return found.where("common IS NULL").union(partly).select("doc_id", "at", "n")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   whole_characters: bool = False, carry: tuple[str, ...] = (),
                   common: int = COMMON) -> DataFrame:
    """Texts without the bytes of any 100-byte string that also starts earlier.

    Earlier means in a document with a smaller id, or before in the same document;
    overlaps count. Strings are judged on the input, not on what is left. Returns
    ``doc_id, n_bytes, n_removed, n_spans, kept`` with the bytes that stay; with
    ``whole_characters``, those of cut characters go too. Columns named in
    ``carry`` come back in the struct ``carried``, others are ignored. Null counts as
    empty; short texts stay as they are. Ids must be unique and not null. An
    empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                        *([F.struct(*carry).alias("carried")] if carry else []))
    marks = (repeated_starts(texts.select("doc_id", "text"), common).groupBy("doc_id").agg(F.collect_list(F.struct("at", "n")).alias("marks")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = text_bytes(batch.column(1))
            for a, b in slices(offsets):
                result = _cut(batch.column(0)[a:b], offsets[a:b + 1], data, batch.column(2)[a:b], whole_characters)
                yield result.append_column("carried", batch.column(3)[a:b]) if carry else result

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    if carry:
        schema += f", carried {texts.schema['carried'].dataType.simpleString()}"
    return (texts.join(marks, "doc_id", "left").select("doc_id", "text", "marks", *texts.columns[2:])
            .mapInArrow(cut, schema))


def _cut(ids: pa.Array, offsets: np.ndarray, data: np.ndarray, marks: pa.Array, whole: bool) -> pa.RecordBatch:
    data, offsets = data[offsets[0]:offsets[-1]], offsets - offsets[0]
    sizes = np.array([len(m) if m.is_valid else 0 for m in marks], np.int64)
    rows = marks.flatten()
    begin = np.repeat(offsets[:-1], sizes) + rows.field("at").to_numpy()
    change = np.zeros(len(data) + 1, np.int64)
    np.add.at(change, begin, 1)
    np.add.at(change, begin + rows.field("n").to_numpy() + LENGTH - 1, -1)
    gone = np.cumsum(change)[:-1] > 0
    opens = gone.copy()
    opens[1:] &= ~gone[:-1]
    filled = offsets[:-1][offsets[:-1] < offsets[1:]]
    opens[filled] = gone[filled]
    removed, spans = (np.concatenate([[0], np.cumsum(x)]) for x in (gone, opens))
    left = data[~gone].tobytes()
    ends = (offsets - removed[offsets]).tolist()
    kept = [left[a:b] for a, b in zip(ends, ends[1:], strict=False)]
    if whole:
        kept = [k.decode(errors="ignore").encode() for k in kept]
    return pa.record_batch([ids, pa.array(np.diff(offsets)), pa.array(np.diff(removed[offsets])),
                            pa.array(np.diff(spans[offsets])), pa.array(kept, pa.binary())],
                           names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table without repeated strings, with a digest of what stays."""
    return (remove_repeats(read(spark, folder, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
