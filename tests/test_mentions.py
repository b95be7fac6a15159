"""Replies to mentions and the influence of authors."""

from __future__ import annotations

import datetime as dt
import os
import re

import numpy as np
import pytest
from tributary.operators.graph import page_rank
from tributary.sources.files import read_table


def mentioned(piece):
    found = re.match("@([A-Za-z0-9_]+)", piece)
    return found[1].lower() if found else None


def exact_scores(links, names):
    """Visits of the walk as the solution of its linear equations."""
    names = sorted(names)
    place = {name: i for i, name in enumerate(names)}
    moves = np.zeros((len(names), len(names)))
    for source, target in links:
        moves[place[target], place[source]] = 1
    out = moves.sum(axis=0)
    moves[:, out == 0], out[out == 0] = 1, len(names)
    share = np.linalg.solve(np.eye(len(names)) - 0.85 * moves / out, np.full(len(names), 0.15 / len(names)))
    return dict(zip(names, share))


def check(found, links, names):
    exact = exact_scores(links, names)
    assert set(found) == set(exact) and abs(sum(found.values()) - 1) < 1e-9
    assert max(abs(found[name] / score - 1) for name, score in exact.items()) < 1e-3


@pytest.mark.parametrize("links", [[("a", "b"), ("b", "a"), ("c", "a")], [("a", "b"), ("b", "c"), ("c", "d")],
                                   [(str(i), str((i + 1) % 9)) for i in range(9)] + [("0", "5")], []])
def test_rank_of_small_graphs(spark, links):
    """Circles, chains and no links at all."""
    names = {name for link in links for name in link} | {"alone"}
    found = page_rank(spark.createDataFrame(links, "source string, target string"),
                      spark.createDataFrame([(name,) for name in names], "name string"))
    check({r.name: r.score for r in found.collect()}, links, names)
