import math
import random
from collections import Counter

import numpy as np

from tributary.llm.packing import B, K1, Corpus, Index, _counts


def test_neighbours_are_in_bm25_order():
    """Scores of all documents for the telling tokens of each, computed one by one."""
    rng = random.Random(11)
    docs = [np.array([min(int(rng.expovariate(0.05)), 199) for _ in range(rng.randrange(1, 60))], np.uint16) for _ in range(80)]
    having = np.bincount(_counts(docs)[1])
    corpus = Corpus(len(docs), sum(map(len, docs)), having)
    index, mean = Index(docs, corpus.rarity(), corpus.tokens / corpus.docs), corpus.tokens / corpus.docs
    counts = [Counter(doc.tolist()) for doc in docs]

    def weight(token, doc):
        n = counts[doc][token]
        rarity = math.log(1 + (len(docs) - having[token] + 0.5) / (having[token] + 0.5)) if having[token] > 1 else 0
        return rarity * n * (K1 + 1) / (n + K1 * (1 - B + B * len(docs[doc]) / mean))

    for doc in range(len(docs)):
        telling = index.telling(doc).tolist()
        assert min((weight(t, doc) for t in telling), default=0) >= max(
            (weight(t, doc) for t in counts[doc] if t not in telling), default=0) - 1e-9
        scores = [sum(weight(t, other) for t in telling) for other in range(len(docs))]
        found = index.neighbours(doc).tolist()
        assert set(found) == {other for other, score in enumerate(scores) if score > 0}
        assert all(scores[a] >= scores[b] - 1e-9 for a, b in zip(found, found[1:]))
