import numpy as np
from tests.llm.test_near import bag

import corpus_pipeline
from tributary.llm.columns import read, saved


def test_each_stage_takes_effect(spark, folder):
    docs = read(spark, folder.replace("sf0.001", "sf0.01"), "documents")
    columns, kept = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.count()
        docs = saved(stage(spark, docs, folder.replace("sf0.001", "sf0.01")), "test")
        assert docs.dtypes == columns
        kept[name] = docs.count()
        assert 0 < kept[name] <= before
    assert kept["exact"] < kept["quality"] and kept["near"] < kept["exact"]
    rows = docs.collect()
    assert all(r.n_chars == len(r.text) for r in rows)
    seen = set()
    for r in sorted(rows, key=lambda r: r.doc_id):
        own = {run for run, n in bag(r.text).items() if sum(map(len, run)) > 100}
        assert not own & seen
        seen |= own


def test_repeated_rows_and_null_ids_keep_their_text(spark):
    # Made-up texts without anything in common, each long enough to count as a repeat.
    rng = np.random.default_rng(3)
    a, b, c, d = (" ".join("".join(w) for w in rng.choice(list("abcdefghijklmnop"), (40, 6))) for _ in range(4))
    rows = [(1, a), (1, a), (1, b), (None, c), (None, d), (None, d), (2, a)]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        docs = saved(stage(spark, docs, ""), "test")
    key = lambda row: row[1]
    assert sorted([(r.doc_id, r.text) for r in docs.collect()], key=key) == sorted(
        [(1, a), (1, b), (None, c), (None, d)], key=key)


def test_run_packs_everything_left(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    totals = {}
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        totals[p.sequence_id] = totals.get(p.sequence_id, 0) + p.length
    assert max(totals.values()) <= 4096
    assert all(n & (n - 1) == 0 for n in totals.values())
    assert np.frombuffer(pieces[0].ids, "<u4").max() < 49_408
