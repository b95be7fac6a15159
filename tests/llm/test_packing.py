import numpy as np
from tests.llm.test_token_files import FILE, encoded

from tributary.llm.packing import pack, pack_documents, packed_documents


def check(pieces, expected):
    """Every token in exactly one piece, sequences gapless and without padding."""
    docs, sequences = {}, {}
    for p in pieces:
        docs.setdefault(p.doc_id, []).append(p)
        sequences.setdefault(p.sequence_id, []).append(p)
    for i, ids in expected.items():
        own = sorted(docs[i], key=lambda p: p.start)
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)]).tolist()[:-1]
        assert sum(p.length for p in own) == len(ids) == own[0].doc_tokens
        if hasattr(own[0], "ids"):
            assert np.frombuffer(b"".join(bytes(p.ids) for p in own), "<u4").tolist() == ids
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        ends = np.cumsum([p.length for p in own])
        assert [p.offset for p in own] == [0, *ends[:-1]]
        assert ends[-1] <= 4096 and ends[-1] & (ends[-1] - 1) == 0


def test_odd_texts(spark, documents, odd_texts):
    check(pack_documents(documents, FILE, end_id=2).collect(), encoded(odd_texts, 2))


def test_related_documents_share_sequences():
    rng = np.random.default_rng(1)
    topics = [rng.integers(1000 * t, 1000 * t + 60, (20, 100)) for t in range(8)]
    docs = [topics[i % 8][i // 8].astype(np.uint32) for i in range(160)]
    shared = [len({d % 8 for d, _, _ in s}) for s in pack(docs, 512)]
    assert np.mean(shared) < 3  # six documents a sequence, of 8 topics in turn


def test_related_documents_meet_from_all_partitions(spark):
    # Made-up texts of eight topics; every partition has one document of each.
    rng = np.random.default_rng(2)
    words = ["".join(w) for w in rng.choice(list("abcdefghijklmnopqrstuvwxyz"), (8 * 40, 7))]
    rows = [(i, " ".join(rng.choice(words[i % 8 * 40:i % 8 * 40 + 40], 60))) for i in range(320)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 40), "doc_id long, text string")
    for shard in (1 << 20, 20_000):
        pieces = pack_documents(docs, FILE, end_id=2, length=1024, shard_tokens=shard).collect()
        check(pieces, encoded(rows, 2))
        full = {p.sequence_id for p in pieces if p.offset + p.length == 1024}
        topics = {(p.sequence_id, p.doc_id % 8) for p in pieces if p.sequence_id in full}
        assert len(topics) < 2.5 * len(full)


def test_copies_are_dealt_out(spark):
    rows = [(i, "one text that very many documents share") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    pieces = pack_documents(docs, FILE, end_id=2, shard_tokens=1000).collect()
    check(pieces, encoded(rows, 2))
    tasks = {}
    for p in pieces:
        tasks[p.sequence_id >> 40] = tasks.get(p.sequence_id >> 40, 0) + p.length
    assert max(tasks.values()) < sum(tasks.values()) / 2


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), FILE, 2).count() == 0


def test_whole_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    check(packed_documents(spark, folder).collect(), encoded(docs, 2))
