"""Hard negatives against a comparison of all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelens.llm import cover_tree
from pricelens.llm.hard_negatives import mine_hard_negatives

COLUMNS = "vec_id long, embedding array<float>, label int, cell int, query string, rank int"


def by_all_pairs(rows, anchors):
    rows = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label, *_ in rows
            if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, vector, label in (r for r in rows if r[0] % anchors == 0):
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, own) for i, v, own in rows)
        for minus, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:5]:
            hard = [s for s in scored if s[2] != label and -30 * minus <= -100 * s[0] <= -90 * minus][:10]
            out += [(anchor, positive, k, i, -minus, -s) for k, (s, i, _) in enumerate(hard, 1)]
    return sorted(out)


@pytest.fixture
def vectors():
    rng = np.random.default_rng(3)
    near = rng.normal(size=(6, 5))
    rows = [(i, (near[i % 6] + rng.normal(size=5) * 0.4).tolist(), i % 4) for i in range(400)]
    rows += [(1000 + i, [0.5, 0.25, 0.0, 0.0, 1.0], i % 2) for i in range(150)]  # one vector many times
    rows += [(2000, None, 1), (2001, [0.1] * 5, None), (None, [0.1] * 5, 1), (2002, [0.1, None, 0.1, 0.1, 0.1], 1), (2003, [float("nan")] * 5, 1),
             (2004, [float("inf")] * 5, 2), (2005, [], 2), (2006, [0.9, 0.8], 2), (-50, [0.3] * 5, 3)]
    return [(*r, 7, "q", 1) for r in rows]


def test_equals_all_pairs(spark, vectors, monkeypatch):
    found = mine_hard_negatives(spark.createDataFrame(vectors, COLUMNS), F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, found.collect())) == by_all_pairs(vectors, 50)


def test_no_rows(spark):
    assert mine_hard_negatives(spark.createDataFrame([], COLUMNS), F.lit(True)).count() == 0


@pytest.mark.parametrize("spread", [0.0, 0.05, 3.0])
def test_tree_search_equals_a_scan(monkeypatch, spread):
    monkeypatch.setattr(cover_tree, "LEAF_ROWS", 8)
    rng = np.random.default_rng(5)
    vectors = np.floor(40 * (rng.normal(size=(12, 6))[rng.integers(0, 12, 900)] + spread * rng.normal(size=(900, 6))))
    ids, labels = rng.permutation(900), rng.integers(0, 3, 900)
    tree = cover_tree.CoverTree(vectors, ids, labels)
    for query in vectors[:40]:
        scores = vectors @ query
        for low, high in ((-math.inf, math.inf), (0, 900), (500, 501)):
            want = sorted((-s, i) for s, i, own in zip(scores, ids, labels) if own != 1 and low <= s <= high)[:7]
            assert tree.search(query, [(low, high)], 7, lambda i, own: own != 1) == [[(int(-s), int(i)) for s, i in want]]


def test_tight_groups_are_skipped():
    rng = np.random.default_rng(1)
    groups = np.repeat(np.eye(20) * 1000, 300, axis=0) + rng.integers(-3, 3, (6000, 20))
    tree = cover_tree.CoverTree(groups, np.arange(6000), np.zeros(6000, int))
    looked_at = []
    tree.search(groups[0], [(-math.inf, math.inf)], 5, lambda ids, _: looked_at.append(len(ids)) or ids >= 0)
    assert sum(looked_at) < 1500


def test_queries_together_read_few_blocks():
    """600 queries against 20 groups and many copies: the same rows as a scan, in a handful of steps."""
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.integers(-90, 90, (20, 16)), 300, axis=0) + rng.integers(0, 2, (6000, 16)) * (np.arange(6000) % 3 > 0)[:, None]
    ids, steps = rng.permutation(6000), []
    tree = cover_tree.CoverTree(vectors.astype(float), ids, np.zeros(6000, int))
    queries = vectors[::10].astype(float)
    windows = np.tile([[-math.inf, math.inf], [0.0, 9000.0]], (600, 1, 1))
    found = {}
    for query, window, score, number in zip(*tree.search_all(queries, windows, 4, lambda i, _: steps.append(len(i)) or i >= 0)):
        found.setdefault((query, window), []).append((-score, number))
    for k in range(0, 600, 7):
        scores = vectors @ queries[k]
        for w, (low, high) in enumerate(windows[k]):
            assert found.get((k, w), []) == sorted((-s, i) for s, i in zip(scores, ids) if low <= s <= high)[:4]
    assert len(steps) < 10
