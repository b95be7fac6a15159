import random
import re
from collections import Counter

import numpy as np

from tributary.llm import near

SCHEMA = "doc_id long, text string, class string, band int"


def bag(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return Counter(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1))))


def expected(rows):
    """Classes by comparing all pairs."""
    bags, parent = {i: bag(t) for i, t in rows}, {i: i for i, _ in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in bags:
        for j in bags:
            if i < j and bags[i] and bags[j]:
                shared = (bags[i] & bags[j]).total()
                if shared >= 0.8 * (bags[i].total() + bags[j].total() - shared):
                    a, b = sorted((root(i), root(j)))
                    parent[b] = a
    return {i: root(i) for i in bags}


def edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_classes_equal_all_pairs(spark, odd_texts):
    rng, rows = random.Random(4), list(odd_texts)
    for group in range(12):
        base = " ".join(f"w{rng.randrange(400)}" for _ in range(rng.choice([3, 40, 150, 600])))
        rows += [(100 * group + 100 + k, edited(rng, base, rng.randrange(5))) for k in range(12)]
    found = near.near_duplicates(spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)).collect()
    assert {r.doc_id: r.class_id for r in found} == expected(rows)
    assert all(r.kept == (r.doc_id == r.class_id) for r in found)


def test_registers_estimate_weighted_similarity():
    rng = np.random.default_rng(0)
    items, first, second = np.arange(1, 400, dtype=np.uint64), rng.integers(1, 20, 399), rng.integers(1, 20, 399)
    second[:200] = first[:200]
    winners = near.bag_minhash(np.tile(near.mix(items), 2), np.repeat([0, 1], 399), np.concatenate([first, second]), 2)
    true = np.minimum(first, second).sum() / np.maximum(first, second).sum()
    assert abs((winners[0] == winners[1]).mean() - true) < 0.1


def test_components_of_chains(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 102), (101, 102)]
    found = dict(near.components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 1 for i in range(1, 41)}, 100: 100, 101: 100, 102: 100}


def test_empty_table(spark):
    assert near.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_whole_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    found = near.documents_near_duplicates(spark, folder).collect()
    assert {r.doc_id: r.class_id for r in found} == expected(docs)
