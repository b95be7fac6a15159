import random

import numpy as np

from tributary.llm import repeats


def expected(rows, length=100):
    seen, result = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for p in range(len(data) - length + 1):
            window = data[p:p + length]
            if window in seen:
                gone[p:p + length] = True
            seen.add(window)
        spans = int((gone[1:] & ~gone[:-1]).sum()) + int(gone[0])
        result[i] = (len(data), int(gone.sum()), spans, bytes(b for b, g in zip(data, gone, strict=False) if not g))
    return result


def result(df):
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in df.collect()}


def corpus(seed, n):
    rng = random.Random(seed)
    prose = lambda size: "".join(rng.choice("abcdé ,") for _ in range(size))
    shared = [prose(rng.randrange(90, 400)) for _ in range(5)]
    rows = []
    for i in range(n):
        parts = [prose(rng.randrange(150)), rng.choice(shared)[rng.randrange(30):], prose(20), rng.choice(shared)]
        rows.append((3 * i + 100, "".join(parts[:rng.randrange(5)])))
    return rows + [(1, "ab" * 400), (2, "ab" * 300), (10**12, rows[3][1]), (5, "x" * 99), (6, "x" * 100), (7, "x" * 101)]


def test_equals_brute_force(spark, odd_texts):
    rows = [(i + 5000, t) for i, t in odd_texts] + corpus(1, 60)
    docs = spark.createDataFrame([(i, t, 1, "n") for i, t in rows], "doc_id long, text string, at int, marks string")
    assert result(repeats.remove_repeats(docs.repartition(7))) == expected(rows)


def test_common_anchors_give_the_same(spark):
    rows = corpus(2, 60)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert result(repeats.remove_repeats(docs, common=3)) == expected(rows)


def test_whole_characters(spark):
    rows = [(1, "é" * 80), (2, "aé" * 70 + "é" * 80)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), whole_characters=True)
    assert all(set(bytes(r.kept).decode()) <= set("aé") for r in found.collect())


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_whole_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    assert result(repeats.remove_repeats(docs)) == expected([tuple(r) for r in docs.collect()])
