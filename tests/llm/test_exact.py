import hashlib
import re

import numpy as np

from tributary.llm import exact
from tributary.llm.columns import scramble


def expected(rows):
    groups = {}
    for i, text in rows:
        bare = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups.setdefault(bare, []).append((-len(text or ""), i))
    return {i: (min(members)[1], len(members), hashlib.sha256(bare.encode()).hexdigest())
            for bare, members in groups.items() for _, i in members}


def result(df):
    return {r.doc_id: (r.keep_id, r.group_size, r.digest.hex()) for r in df.collect()}


def test_groups_equal_brute_force(spark, documents, odd_texts):
    found = exact.exact_duplicates(documents)
    assert result(found) == expected(odd_texts)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in found.collect())


def test_known_documents_take_part_without_rows(spark, odd_texts):
    schema = "doc_id long, text string"
    known, new = odd_texts[:6], odd_texts[6:]
    found = exact.exact_duplicates(spark.createDataFrame(new, schema), spark.createDataFrame(known, schema))
    every = expected(odd_texts)
    assert result(found) == {i: every[i] for i, _ in new}


def test_empty_table(spark):
    assert exact.exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_perfect_hash_is_minimal_and_rejects_strangers():
    digests = scramble(20_000, 3).reshape(-1, 4)
    levels, slots = exact.perfect_hash(digests)
    assert sorted(slots) == list(range(len(digests)))
    assert (exact.find_slots(levels, digests) == slots).all()
    held = np.empty_like(digests)
    held[slots] = digests
    strangers = scramble(4000, 10**6).reshape(-1, 4)
    at = exact.find_slots(levels, strangers)
    assert not ((at >= 0) & (held[at] == strangers).all(axis=1)).any()


def test_whole_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    found = exact.documents_exact_duplicates(spark, folder)
    assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in found.collect()} == expected(docs)
