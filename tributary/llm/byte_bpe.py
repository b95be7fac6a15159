"""Byte-level BPE encoding of whole texts, long ones in parallel chunks, and decoding.

A byte-level encoder first cuts a text into pre-tokens by a pattern, then merges
bytes inside each. A long text is cut into overlapping chunks that are
pre-tokenised in parallel. A chunk that starts in the middle of a word is wrong
at first and soon falls into step with its neighbour: where both see the same
boundary inside their overlap, the text can be cut. The pieces between these cuts
are encoded in parallel and their ids put together. Where two chunks never agree,
as in a word longer than the overlap, their texts stay one piece.

Decoding looks up the bytes of every id and joins them.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.columns import read, saved, text_slices
from tributary.llm.tokens import tokenizer_file

# The pattern that the rank files are made for. Only its white-space part looks
# ahead, and no match has white space after another character.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Characters of a chunk, and how far it runs into the next one.
CHUNK, OVERLAP = 32_768, 512

ENCODED = "doc_id long, start long, ids binary"


def load_ranks(path: str) -> dict[bytes, int]:
    """Rank of every token of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _encoding(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=load_ranks(path), special_tokens={})


def _encode_pieces(pieces: DataFrame, ranks: str) -> DataFrame:
    """``doc_id, start, ids`` of ``doc_id, start, text``; ids are little-endian, 32 bits each."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        for batch in batches:
            for first, texts in text_slices(batch.column(2)):
                rows = slice(first, first + len(texts))
                ids = [np.array(encoding.encode_ordinary(text.decode()), "<u4").tobytes() for text in texts]
                yield pa.record_batch([batch.column(0)[rows], batch.column(1)[rows], pa.array(ids, pa.binary())],
                                      names=["doc_id", "start", "ids"])

    return pieces.mapInArrow(encode, ENCODED)


def _boundaries(chunks: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """For each chunk, the safe cuts it sees in the overlaps at its start and end.

    A cut is safe between a visible character and white space: what follows
    doesn't depend on what came before, and nothing before looks past it.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = regex.compile(SPLIT_PATTERN)
        for batch in batches:
            heads, tails = [], []
            for number, text in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                ends = [m.end() for m in pattern.finditer(text)]
                safe = [e for e in ends if (e < overlap or e >= chunk) and e < len(text)
                        and text[e] in " \t\r\n" and not text[e - 1].isspace()]
                heads.append([number * chunk + e for e in safe if e < overlap])
                tails.append([number * chunk + e for e in safe if e >= chunk])
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(heads, pa.list_(pa.int64())),
                                   pa.array(tails, pa.list_(pa.int64()))], names=["row", "chunk", "head", "tail"])

    return chunks.mapInArrow(cut, "row long, chunk long, head array<long>, tail array<long>")


def encode_texts(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text",
                 chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Token ids of every text as ``doc_id, ids`` (little-endian, 32 bits each).

    ``ranks`` is the path of a ``.tiktoken`` file that executors can open. Null
    and empty texts have no ids. Repeated rows each get a row, and ids may be null.
    An empty table gives no rows; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    size = F.length("text")
    short = _encode_pieces(texts.where(size <= chunk).select("doc_id", F.lit(0).cast("long"), "text"), ranks)
    # The pieces of a long text are put together by a number that no other row has.
    long = saved(texts.where(size > chunk).withColumn("row", F.monotonically_increasing_id()), "encode-long")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    number = F.explode(F.sequence(F.lit(0), F.floor((size - 1) / chunk))).alias("chunk")
    chunks = (long.select("row", number, "text")
              .select("row", "chunk", F.substring("text", F.col("chunk") * chunk + 1, F.lit(chunk + overlap))
                      .alias("text")).repartition(partitions))
    seen = _boundaries(chunks, chunk, overlap)
    next_head = seen.select("row", (F.col("chunk") - 1).alias("chunk"), F.col("head").alias("next"))
    cuts = (seen.join(next_head, ["row", "chunk"])
            .select("row", F.array_min(F.array_intersect("tail", "next")).alias("cut"))
            .groupBy("row").agg(F.sort_array(F.collect_list("cut")).alias("cuts")))
    edges = F.concat(F.array(F.lit(0).cast("long")), F.coalesce("cuts", F.array().cast("array<long>")))
    pieces = (long.join(cuts, "row", "left").select("row", "text", edges.alias("edges"))
              .select("row", "text", "edges", F.posexplode("edges").alias("i", "start"))
              .select(F.col("row").alias("doc_id"), "start", F.substring(
                  "text", F.col("start") + 1,
                  F.coalesce(F.try_element_at("edges", F.col("i") + 2), F.length("text")) - F.col("start"))
                  .alias("text")).repartition(partitions))
    joined = (_encode_pieces(pieces, ranks).groupBy(F.col("doc_id").alias("row"))
              .agg(F.expr("listagg(ids) within group (order by start)").alias("ids")))
    return short.select("doc_id", "ids").unionByName(
        joined.join(long.select("row", "doc_id"), "row").select("doc_id", "ids"))


def decode_ids(encoded: DataFrame, ranks: str) -> DataFrame:
    """``encoded`` with the bytes of its ``ids`` as ``decoded``: ``doc_id, ids, decoded``."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in load_ranks(ranks).items()}
        table = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        for batch in batches:
            for first, packed in text_slices(batch.column(1)):
                rows = slice(first, first + len(packed))
                decoded = [b"".join(map(table.__getitem__, np.frombuffer(ids, "<u4").tolist())) for ids in packed]
                yield pa.record_batch([batch.column(0)[rows], batch.column(1)[rows], pa.array(decoded, pa.binary())],
                                      names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, decoded binary")


def documents_encoded(spark: SparkSession, folder: str) -> DataFrame:
    """Every text of the ``documents`` table encoded and decoded again, as digests of both."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    texts = decode_ids(encode_texts(read(spark, folder, "documents"), ranks), ranks)
    return texts.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
