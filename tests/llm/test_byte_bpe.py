import numpy as np
import tiktoken

from tributary.llm.byte_bpe import SPLIT_PATTERN, decode_ids, documents_encoded, encode_texts, load_ranks
from tributary.llm.tokens import tokenizer_file

RANKS = tokenizer_file("byte_bpe_multi_50k.tiktoken")


def expected(rows):
    encoding = tiktoken.Encoding("t", pat_str=SPLIT_PATTERN, mergeable_ranks=load_ranks(RANKS), special_tokens={})
    return {i: encoding.encode_ordinary(t or "") for i, t in rows}


def test_chunked_encoding_equals_whole(spark, documents, odd_texts):
    more = [(30, "abc  \n\n  def " * 40), (31, " " * 500), (32, "a" * 150 + " tail"), (33, "don't 'll " * 60)]
    docs = documents.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    found = encode_texts(docs, RANKS, chunk=100, overlap=20).collect()
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in found} == expected(odd_texts + more)


def test_long_texts_with_one_id_stay_apart(spark):
    rows = [(1, "one two " * 40), (1, "three four " * 40), (1, "one two " * 40), (None, "five " * 60), (None, "six " * 60)]
    found = encode_texts(spark.createDataFrame(rows, "doc_id long, text string"), RANKS, chunk=100, overlap=20).collect()
    order = lambda row: (row[0] or 0, row[1])
    assert sorted([(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in found], key=order) == sorted(
        [(i, expected([(i, t)])[i]) for i, t in rows], key=order)


def test_round_trip(spark, documents, odd_texts):
    found = decode_ids(encode_texts(documents, RANKS), RANKS).collect()
    assert {r.doc_id: bytes(r.decoded) for r in found} == {i: (t or "").encode() for i, t in odd_texts}


def test_empty_table(spark):
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), RANKS).count() == 0


def test_whole_table(spark, folder):
    docs = dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    found = documents_encoded(spark, folder).collect()
    assert {r.doc_id: r.n_tokens for r in found} == {i: len(ids) for i, ids in expected(docs.items()).items()}
