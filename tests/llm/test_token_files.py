import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tributary.llm import token_files
from tributary.llm.tokens import WordTokenizer, tokenizer_file
from tributary.session import new_run_dir

FILE = tokenizer_file("word_bpe_49k.json")


def encoded(rows, end):
    tokenizer = Tokenizer.from_file(FILE)
    tokenizer.encode_special_tokens = True
    return {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, end] for i, t in rows}


def test_words_encode_like_whole_texts(odd_texts):
    rows = odd_texts + [(50, "Don't STOP, it's… <|endoftext|> a.b.c, 'S é Σας İ ́x 3.14,. ...,,\x85y z."),
                        (51, "J\u030c j\u030c T\u0308T E\u0301 I\u0307 ABCj\u030c"), (52, "J\u030cABC STOP Stop ÉCOLE")]
    encoder = WordTokenizer(FILE, cached_words=3)
    for _ in range(2):
        found = encoder.encode([(t or "").encode() for _, t in rows])
        assert [np.frombuffer(ids, encoder.dtype).tolist() for ids in found] == [
            ids[:-1] for ids in encoded(rows, 1).values()]


def test_marks_after_a_word_make_no_new_word():
    words = ["tree", "École", "b2", "don't", "x@y.org", "слово", "abİ", "rock'", "…", "e\u0301", "漢字"]
    marks = ["", ",", ".", "...", '!"', ")", "$$$"]
    encoder = WordTokenizer(FILE)
    rows = [(i, " ".join(word + mark for word in words)) for i, mark in enumerate(marks)]
    found = encoder.encode([text.encode() for _, text in rows])
    assert [np.frombuffer(ids, encoder.dtype).tolist() for ids in found] == [ids[:-1] for ids in encoded(rows, 1).values()]
    learnt = len(encoder.numbers)
    encoder.encode([" ".join(word + mark for word in ["tree", "b2", "don't", "слово"] for mark in marks).encode()])
    assert len(encoder.numbers) == learnt
    encoder.encode([" ".join("house" + mark for mark in marks).encode()])
    assert len(encoder.numbers) == learnt + 1


@pytest.mark.parametrize("n", [0, 1, 1023, 1024, 300_000])
def test_block_round_trip_from_any_checkpoint(n):
    rng = np.random.default_rng(n)
    ids = np.minimum(rng.zipf(1.3, n), 40_000).astype(np.uint32)
    docs = [(5, ids[:n // 3]), (9, ids[n // 3:n // 3]), (11, ids[n // 3:])]
    table = token_files.frequencies(token_files.scaled(np.bincount(ids, minlength=2)))
    payload = token_files.encode_block(docs, table)
    block = token_files.Block(payload)
    assert block.doc_ids.tolist() == [5, 9, 11] and block.lengths.sum() == n
    for i in reversed(range(block.checkpoints)):
        part = slice(i * 256 * 1024, (i + 1) * 256 * 1024)
        assert (block.decode(i, table) == ids[part]).all()
    if n == 300_000:
        assert len(payload) < 2 * n
        broken = bytearray(payload)
        broken[-12_000] ^= 1
        with pytest.raises(ValueError, match="checksum"):
            token_files.Block(bytes(broken)).decode(1, table)


def test_files_round_trip(spark, documents, odd_texts):
    path = new_run_dir(spark, "test")
    token_files.write_token_files(documents, path, FILE, end_id=1)
    found = token_files.read_token_files(spark, path).collect()
    start, expected = 0, []
    for i, ids in sorted(encoded(odd_texts, 1).items()):
        expected.append((i, start, ids))
        start += len(ids)
    assert sorted((r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in found) == expected


def test_empty_table(spark):
    path = new_run_dir(spark, "test")
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, FILE, 1)
    assert token_files.read_token_files(spark, path).count() == 0


def test_whole_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    found = {r.doc_id: (r.n_tokens, r.ids_crc32) for r in token_files.documents_in_token_files(spark, folder).collect()}
    assert found == {i: (len(ids), zlib.crc32(np.array(ids, "<u4"))) for i, ids in encoded(docs, 1).items()}
