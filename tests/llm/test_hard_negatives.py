"""Hard negatives against a plain ranking of all rows, on random vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from candela.llm import hard_negatives as hard

SCHEMA = "vec_id long, embedding array<float>, label int, score string, anchor_id int"


def ranked(vectors: np.ndarray, labels: np.ndarray, anchors: range, count: int, percent: int) -> set:
    steps, found = np.floor(256 * vectors.astype(np.float32).astype(float)).astype(int), set()
    for anchor in anchors:
        scores = steps @ steps[anchor]
        order = [int(n) for n in np.lexsort((np.arange(len(labels)), -scores))]
        for positive in [n for n in order if labels[n] == labels[anchor] and n != anchor][:count]:
            top = scores[positive]
            close = [n for n in order if labels[n] != labels[anchor] and percent * top <= 100 * scores[n] <= 100 * top]
            found |= {(anchor, positive, rank, n, int(top), int(scores[n])) for rank, n in enumerate(close[:count], 1)}
    return found


@pytest.mark.parametrize("spread, scale, count", [(0.2, 1.0, 5), (2.0, 1.0, 2), (0.3, 5000.0, 3)])
def test_equals_a_ranking_of_all_rows(spark, monkeypatch, spread, scale, count):
    # Small blocks and groups, so that the best rows of an anchor come from several of them.
    monkeypatch.setattr(hard, "LEAST_ROWS", 150)
    monkeypatch.setattr(hard, "ANCHORS", 20)
    chance = np.random.default_rng(3)
    vectors = scale * (chance.standard_normal((12, 16))[chance.integers(0, 12, 700)] + spread * chance.standard_normal((700, 16)))
    vectors[100:200] = vectors[100]  # ties
    labels = chance.integers(0, 4, 700)
    labels[:5] = 9  # one label with five rows
    rows = [(n, vector.tolist(), int(label), "x", 0) for n, (vector, label) in enumerate(zip(vectors, labels))]
    odd = [
        (None, [1.0] * 16, 1, "x", 0), (700, None, 1, "x", 0), (800, [1.0] * 16, None, "x", 0), (900, [None] * 16, 1, "x", 0),
        (1000, [float("nan")] * 16, 1, "x", 0), (1100, [float("inf")] * 16, 1, "x", 0), (1200, [1e30] * 16, 1, "x", 0),
    ]
    frame = spark.createDataFrame(rows + odd + rows[:30], SCHEMA)
    found = hard.hard_negatives(frame, F.col("vec_id") % 20 == 0, count, count, 80)
    assert sorted(map(tuple, found.collect())) == sorted(ranked(vectors, labels, range(0, 700, 20), count, 80))


def test_empty_and_zero_vectors(spark):
    assert hard.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0
    rows = [(n, [0.0, 0.0] if n else [], n % 2, None, None) for n in range(4)]
    found = hard.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0)
    assert sorted(map(tuple, found.collect())) == [(0, 2, 1, 1, 0, 0), (0, 2, 2, 3, 0, 0)]


def test_bounds_hold_for_every_pair():
    chance = np.random.default_rng(5)
    vectors = np.floor(100 * chance.standard_normal((300, 8)) * chance.uniform(0, 3, (300, 1)))
    references = hard.reference_directions(vectors)
    norms = np.linalg.norm(vectors, axis=1)
    angles = np.arccos(np.clip(vectors @ references.T / np.maximum(norms, 1e-300)[:, None], -1, 1))
    for start in range(0, 300, 7):
        part = slice(start, start + 7)
        low, high = hard.score_bounds(norms, angles, norms[part], angles[part])
        scores = vectors @ vectors[part].T
        assert (low <= scores.min(axis=1)).all() and (scores.max(axis=1) <= high).all()
