import random
import re
from collections import Counter, defaultdict

import pytest

import tributary.llm.collocations as module
from tributary.llm.collocations import LONGEST, collocations, document_collocations

SCHEMA = "lang string, text string, n int, words string"
COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def expected(rows, min_count=30, top=2000):
    """The ranking by counting every phrase."""
    counts = defaultdict(Counter)
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 5):
                counts["und" if lang is None else lang].update(
                    tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inner = {q[i:i + size] for q, b in often.items() for size in range(2, len(q)) for i in range(len(q) - size + 1)
                 if 100 * b >= 80 * f[q[i:i + size]]}
        ranked = []
        for p, a in often.items():
            if p not in inner:
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        total = sum(c for p, c in f.items() if len(p) == 1)
        found += [(lang, rank, phrase.decode(), -a, left, right, total, -score)
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(found)


def texts(rng, count):
    """Texts made up for the test from few words, some of which stand together."""
    words = ["new", "New York", "the", "the quick brown fox", "a", "é", "x\x00y", "of", "一 二", " ", "q" * 300]
    ends = [" ", "  ", "\t", ", ", ".", "\n", " ", " "]
    return [(rng.choice(["en", "en", "en", None, "und", ""]),
             "".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randrange(60)))) for _ in range(count)]


@pytest.mark.parametrize("slots", [64, 1 << 18])
def test_equals_counting_every_phrase(spark, odd_texts, slots):
    rows = texts(random.Random(5), 400) + [("odd", text) for _, text in odd_texts] + [(None, None)]
    docs = spark.createDataFrame([(lang, text, 1, "x") for lang, text in rows], SCHEMA)
    for min_count, top in ((30, 2000), (2, 25)):
        found = collocations(docs, min_count, top, slots)
        assert found.columns == COLUMNS
        assert sorted(map(tuple, found.collect())) == expected(rows, min_count, top)


def test_longest_phrases_are_not_grouped_again(spark, monkeypatch):
    plans, saved = {}, module.saved

    def noted(df, job):
        plans[job] = df._jdf.queryExecution().executedPlan().toString()
        return saved(df, job)

    monkeypatch.setattr(module, "saved", noted)
    rows = texts(random.Random(7), 50)
    docs = spark.createDataFrame([(lang, text, 1, "x") for lang, text in rows], SCHEMA)
    assert sorted(map(tuple, collocations(docs, 2, 50, 64).collect())) == expected(rows, 2, 50)
    assert plans["phrases"].count("Exchange hashpartitioning") == LONGEST - 1


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_whole_table(spark, folder):
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("lang", "text").collect()
    found = sorted(map(tuple, document_collocations(spark, folder).collect()))
    assert found == expected(rows) and found
