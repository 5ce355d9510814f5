"""Mined negatives and cover-tree searches against all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandcast.llm import cover_tree, hard_negatives
from demandcast.llm.cover_tree import NO_LIMIT, CoverTree, Wanted

DIMENSIONS = 8


def made_up_vectors(seed: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors in tight groups, a third of them equal, with one label in each group but for a few strays."""
    pick = np.random.default_rng(seed)
    group = pick.integers(0, 12, n)
    vectors = pick.normal(size=(12, DIMENSIONS))[group] + pick.normal(scale=0.05, size=(n, DIMENSIONS))
    vectors[::3] = vectors[0]
    labels = np.where(pick.random(n) < 0.2, pick.integers(0, 5, n), group % 5)
    return vectors.round(3), labels


def mined_by_all_pairs(ids, labels, vectors, anchors) -> set[tuple]:
    whole, found = np.floor(256 * vectors).astype(int), set()
    for a in np.flatnonzero(np.isin(ids, anchors)):
        scores = whole @ whole[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            found |= {(ids[a], ids[p], rank, ids[i], scores[p], scores[i]) for rank, i in enumerate(fits[:10], 1)}
    return found


@pytest.mark.parametrize("tree_rows", [60, 8192])
def test_same_negatives_as_all_pairs(spark, monkeypatch, tree_rows):
    monkeypatch.setattr(hard_negatives, "TREE_ROWS", tree_rows)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 10)
    vectors, labels = made_up_vectors(1, 500)
    rows = [(i, [float(x) for x in v], int(label), "own") for i, (v, label) in enumerate(zip(vectors, labels))]
    odd = [(None, rows[0][1], 1, "own"), (1000, None, 1, "own"), (1020, [], None, "own"), (1040, [None] * DIMENSIONS, 1, "own"),
           (1060, [float("nan")] * DIMENSIONS, 1, "own"), (1080, [float("inf")] * DIMENSIONS, 1, "own"), rows[20], rows[21]]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, rank string")
    found = hard_negatives.hard_negatives(frame, F.col("vec_id") % 20 == 0).collect()
    expected = mined_by_all_pairs(np.arange(500), labels, vectors, np.arange(0, 500, 20))
    assert len(found) == len(expected) > 100
    assert {tuple(row) for row in found} == expected
    assert hard_negatives.hard_negatives(frame.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_search_skips_far_nodes(monkeypatch):
    monkeypatch.setattr(cover_tree, "LEAF_ROWS", 20)
    vectors, labels = made_up_vectors(2, 3000)
    whole = np.floor(256 * vectors).astype(int)
    tree = CoverTree(np.arange(3000), labels, whole)
    assert sorted(tree.ids) == list(range(3000))
    compared = []
    meet = Wanted.meet
    monkeypatch.setattr(Wanted, "meet", lambda self, queries, tree, rows: (compared.append(len(queries) * (rows.stop - rows.start)), meet(self, queries, tree, rows)))
    asked = np.arange(1, 3000, 30)
    no_limit = np.full(len(asked), NO_LIMIT)
    wanted = Wanted(asked, labels[asked], whole[asked], -no_limit, no_limit, 5, True)
    tree.search(wanted)
    scores = whole[asked] @ whole.T
    for i, a in enumerate(asked):
        order = [x for x in np.lexsort((np.arange(3000), -scores[i])) if labels[x] == labels[a] and x != a][:5]
        assert wanted.found[i].tolist() == order
    assert sum(compared) < 0.5 * len(asked) * 3000
