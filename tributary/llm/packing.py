"""Fixed-length training sequences filled with lexically related documents.

Documents are first brought together by content, wherever they stand in the table.
Each has a few most telling tokens: those with the highest BM25 weight, which
counts how rare a token is in the whole table. Of these it follows the one that is
telling for most documents, as long as they fit in a group, so documents that share
telling tokens mostly choose the same one. Where all are too common, the
documents of the least common one are dealt out over several groups.

Groups are put into shards of bounded size, each with an inverted index of BM25
weights. The document that opens a sequence is the seed: its most telling tokens
query the index, and the best documents not yet used follow it until the
sequence is full. A document that doesn't fit is cut, and its rest opens the next
sequence. What is left at the end of a shard goes into shorter sequences whose
lengths are powers of two, so nothing needs padding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.columns import mix, read, saved, shuffle_partitions, text_slices
from tributary.llm.tokens import ENCODED_BYTES, WordTokenizer, tokenizer_file

SEQUENCE = 4096
# Tokens from which a shard of the index is full; its last group may go beyond.
SHARD_TOKENS = 1 << 20
# Groups that fill a shard, at least.
SHARD_GROUPS = 4
# Shards of one task, on average: at least, where the table has as many, and at most.
FEW_SHARDS, MANY_SHARDS = 4, 64
# Most telling tokens of a document, which query the index and choose its group.
QUERY_TOKENS = 16
# Saturation of repeated tokens and weight of document length.
K1, B = 1.2, 0.75

TOKENS = "doc_id long, n long, ids binary"
GROUPED = "topic int, part long, row long, doc_id long, n long, ids binary"
PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


class Corpus(NamedTuple):
    """What BM25 weights take from all documents together."""
    docs: int
    tokens: int
    having: np.ndarray  # documents with each token

    def rarity(self) -> np.ndarray:
        """Inverse document frequency; 0 for tokens that no two documents share."""
        return np.where(self.having > 1, np.log(1 + (self.docs - self.having + 0.5) / (self.having + 0.5)), 0)


def _counts(docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every distinct token of each document: document, token and how often it occurs."""
    keys = np.repeat(np.arange(len(docs), dtype=np.uint64) << np.uint64(32), [len(d) for d in docs])
    keys |= np.concatenate(docs)
    keys.sort()
    start = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    counts, keys = np.diff(np.append(start, len(keys))), keys[start]
    return (keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(0xFFFFFFFF)).astype(np.int64), counts


class Weights:
    """BM25 weights of the tokens of some documents, by document."""

    def __init__(self, docs: list[np.ndarray], rarity: np.ndarray, mean_length: float):
        doc, self.token, counts = _counts(docs)
        norm = K1 * (1 - B + B * np.array([len(d) for d in docs]) / mean_length)
        self.weight = rarity[self.token] * counts * (K1 + 1) / (counts + norm[doc])
        self.doc, self.doc_first = doc, np.searchsorted(doc, np.arange(len(docs) + 1))

    def telling(self, doc: int) -> np.ndarray:
        """The tokens of ``doc`` with the highest weights."""
        own = slice(self.doc_first[doc], self.doc_first[doc + 1])
        token, weight = self.token[own], self.weight[own]
        if len(token) > QUERY_TOKENS:
            token = token[np.argpartition(-weight, QUERY_TOKENS)[:QUERY_TOKENS]]
        return token


class Index(Weights):
    """The weights of one shard also by token."""

    def __init__(self, docs: list[np.ndarray], rarity: np.ndarray, mean_length: float):
        super().__init__(docs, rarity, mean_length)
        self.n = len(docs)
        order = np.argsort(self.token, kind="stable")
        self.posting_docs, self.posting_weights = self.doc[order], self.weight[order]
        self.token_first = np.concatenate([[0], np.cumsum(np.bincount(self.token))])

    def neighbours(self, doc: int) -> np.ndarray:
        """Documents that share telling tokens with ``doc``, best first."""
        lists = [slice(self.token_first[t], self.token_first[t + 1]) for t in self.telling(doc)]
        scores = np.bincount(np.concatenate([self.posting_docs[s] for s in lists]),
                             np.concatenate([self.posting_weights[s] for s in lists]), minlength=self.n)
        found = np.flatnonzero(scores)
        return found[np.argsort(-scores[found], kind="stable")]


def pack(docs: list[np.ndarray], length: int = SEQUENCE,
         corpus: Corpus | None = None) -> list[list[tuple[int, int, int]]]:
    """Sequences of (document, start, tokens) pieces that hold every token once.

    All but the last few have ``length`` tokens; those have powers of two. ``corpus``
    describes the table that ``docs`` are from; without it they are all there is.
    """
    corpus = corpus or Corpus(len(docs), sum(map(len, docs)), np.bincount(_counts(docs)[1]))
    index, used = Index(docs, corpus.rarity(), corpus.tokens / corpus.docs), np.zeros(len(docs), bool)
    sequences: list[list[tuple[int, int, int]]] = []
    open_, room, ranked, next_ = [], length, iter(()), 0
    for _ in range(len(docs)):
        if open_ and ranked is None:
            ranked = iter(index.neighbours(open_[0][0]).tolist())
        doc = next((d for d in ranked or () if not used[d]), None) if open_ else None
        if doc is None:
            while used[next_]:
                next_ += 1
            doc = next_
        used[doc] = True
        start, size = 0, len(docs[doc])
        while start < size:
            take = min(room, size - start)
            if not open_:
                ranked = None
            open_.append((doc, start, take))
            start, room = start + take, room - take
            if not room:
                sequences.append(open_)
                open_, room = [], length
    return sequences + _powers_of_two(open_, length - room)


def _powers_of_two(pieces: list[tuple[int, int, int]], total: int) -> list[list[tuple[int, int, int]]]:
    """The pieces cut into sequences whose lengths are the binary digits of ``total``."""
    sequences, waiting = [], list(reversed(pieces))
    for size in (1 << b for b in range(total.bit_length() - 1, -1, -1) if total >> b & 1):
        sequence = []
        while size:
            doc, start, length = waiting.pop()
            take = min(size, length)
            sequence.append((doc, start, take))
            size -= take
            if take < length:
                waiting.append((doc, start + take, length - take))
        sequences.append(sequence)
    return sequences


def _token_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Rows that end with ``n, ids``, some at a time, with the token ids of each."""
    for batch in batches:
        for first, packed in text_slices(batch.column(batch.num_columns - 1)):
            rows = batch.slice(first, len(packed))
            sizes = rows.column(batch.num_columns - 2).to_pylist()
            yield rows, [np.frombuffer(ids, f"<u{len(ids) // n}") for ids, n in zip(packed, sizes, strict=True)]


def _sums(tokens: DataFrame, count: Callable[[list[np.ndarray]], np.ndarray]) -> np.ndarray:
    """The sum of what ``count`` gives for some documents at a time, over all of them.

    One number per token of the vocabulary reaches the driver.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for _, docs in _token_slices(batches):
            found = count(docs).astype(np.int64)
            total, found = (total, found) if len(total) >= len(found) else (found, total)
            total[:len(found)] += found
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at), pa.array(total[at])], names=["at", "n"])

    rows = tokens.select("n", "ids").mapInArrow(add, "at long, n long").groupBy("at").agg(F.sum("n")).collect()
    sums = np.zeros(max((at for at, _ in rows), default=-1) + 1, np.int64)
    for at, n in rows:
        sums[at] = n
    return sums


def _with_telling(tokens: DataFrame, corpus: Corpus) -> DataFrame:
    """Documents with their most telling tokens."""
    rarity = tokens.sparkSession.sparkContext.broadcast(corpus.rarity())
    mean_length = corpus.tokens / max(corpus.docs, 1)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, docs in _token_slices(batches):
            weights = Weights(docs, rarity.value, mean_length)
            telling = [np.sort(weights.telling(d)).astype(np.int32) for d in range(len(docs))]
            offsets = np.cumsum([0, *map(len, telling)]).astype(np.int32)
            yield pa.record_batch([pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(telling))),
                                   *rows.columns], names=["telling", *rows.schema.names])

    return tokens.mapInArrow(find, f"telling array<int>, {TOKENS}")


def _group(tokens: DataFrame, group_tokens: int) -> DataFrame:
    """Documents with the telling token that they follow and, where that is common, a part of its documents."""
    sums = tokens.select(F.explode("telling").alias("token"), "n").groupBy("token").agg(F.sum("n").alias("n")).collect()
    size = np.zeros(max((token for token, _ in sums), default=-1) + 1, np.int64)
    for token, n in sums:
        size[token] = n
    size = tokens.sparkSession.sparkContext.broadcast(size)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            topics = []
            for telling in batch.column(0):
                found = telling.values.to_numpy()
                of = size.value[found]
                fits = of <= group_tokens
                topics.append(found[np.where(fits, of, -1).argmax() if fits.any() else of.argmin()])
            topics, number = np.array(topics, np.int64), np.arange(row, row + len(batch))
            row += len(batch)
            part = mix(number.astype(np.uint64)) % (-(-size.value[topics] // group_tokens)).astype(np.uint64)
            yield pa.record_batch([pa.array(topics, pa.int32()), pa.array(part.astype(np.int64)), pa.array(number),
                                   *batch.columns[1:]], names=["topic", "part", "row", *batch.schema.names[1:]])

    return tokens.mapInArrow(choose, GROUPED)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int = SEQUENCE,
                   id_col: str = "doc_id", text_col: str = "text", shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Pieces of documents with their place in sequences of ``length`` tokens.

    Returns ``doc_id, start, length, doc_tokens, sequence_id, offset, ids``, ids
    being 32 bits each. A document's tokens end with ``end_id``; null and empty texts
    have no other. Repeated rows are packed like different documents. An empty
    table gives no pieces; other columns are ignored.
    """
    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordTokenizer(tokenizer)
        end = np.array([end_id], encoder.dtype).tobytes()
        for batch in batches:
            for first, texts in text_slices(batch.column(1), ENCODED_BYTES):
                ids = [found + end for found in encoder.encode(texts)]
                yield pa.record_batch([batch.column(0)[first:first + len(texts)],
                                       pa.array([len(i) // len(end) for i in ids], pa.int64()),
                                       pa.array(ids, pa.binary())], names=["doc_id", "n", "ids"])

    tokens = saved(docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
                   .mapInArrow(tokenise, TOKENS), "packing-tokens")
    n_docs, n_tokens = tokens.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    corpus = Corpus(n_docs, n_tokens, _sums(tokens, lambda some: np.bincount(_counts(some)[1])))
    held = docs.sparkSession.sparkContext.broadcast(corpus)

    def pack_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Sequence numbers of one task never meet those of another.
        number, waiting, total, group = TaskContext.get().partitionId() << 40, [], 0, None

        def packed() -> pa.RecordBatch:
            names, ids = zip(*waiting, strict=True)
            rows = [(names[d], s, n, len(ids[d]), number + i, ids[d][s:s + n].astype("<u4").tobytes())
                    for i, sequence in enumerate(pack(list(ids), length, held.value)) for d, s, n in sequence]
            doc, start, size, tokens, sequence, raw = zip(*rows, strict=True)
            at, size = np.array(sequence), np.array(size)
            before = np.cumsum(size) - size
            opens = np.searchsorted(at, at)
            return pa.record_batch([pa.array(x, pa.int64()) for x in (
                doc, start, size, tokens, at, before - before[opens])] + [pa.array(raw, pa.binary())],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        for rows, found in _token_slices(batches):
            for *own, doc, ids in zip(*(rows.column(c).to_pylist() for c in ("topic", "part", "doc_id")), found,
                                      strict=True):
                if total >= shard_tokens and own != group:
                    ready = packed()
                    yield ready
                    number = ready.column(4)[-1].as_py() + 1
                    waiting, total = [], 0
                group = own
                waiting.append((doc, ids))
                total += len(ids)
        if waiting:
            yield packed()

    tasks = min(n_tokens // (FEW_SHARDS * shard_tokens),
                max(shuffle_partitions(docs.sparkSession), n_tokens // (MANY_SHARDS * shard_tokens))) + 1
    telling = saved(_with_telling(tokens, corpus), "packing-telling")
    return (_group(telling, shard_tokens // SHARD_GROUPS).repartition(tasks, "topic", "part")
            .sortWithinPartitions("topic", "part", "row").mapInArrow(pack_task, PIECES))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All of ``documents`` packed into sequences of 4096 tokens, with a checksum per piece."""
    pieces = pack_documents(read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
