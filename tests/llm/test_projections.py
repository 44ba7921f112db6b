"""Links and groups of similar vectors against all pairs, on random vectors."""

from __future__ import annotations

import numpy as np

from candela.llm.projections import similar_vectors


def test_links_and_groups_equal_all_pairs(spark):
    chance = np.random.default_rng(7)
    centres = chance.standard_normal((40, 24))
    vectors = np.concatenate([centres, centres[chance.integers(0, 12, 200)] + 0.12 * chance.standard_normal((200, 24))])
    vectors[5] = vectors[45]
    rows = [(n, vector.tolist(), "x") for n, vector in enumerate(vectors)]
    odd = [(500, None, "x"), (501, [], "x"), (502, [0.0] * 24, "x"), (503, [float("nan")] * 24, "x"), (504, [None, 1.0], "x"), (505, [1.0, 2.0], "x")]
    found = {r.vec_id: r for r in similar_vectors(spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<double>, label string")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    least = np.arange(len(vectors))
    for _ in range(len(vectors)):
        least = np.where(linked, least, len(least)).min(axis=1)
    assert [found[n].n_links for n in range(len(vectors))] == (linked.sum(axis=1) - 1).tolist()
    assert [found[n].component_id for n in range(len(vectors))] == least.tolist()
    assert all(found[n].n_links == 0 and found[n].component_id == n and found[n].kept for n in range(500, 506))
    assert similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_crowded_vectors_keep_all_links(spark):
    # Around one centre almost all pairs have a cosine near 0.9, and few reach 0.95.
    chance = np.random.default_rng(11)
    vectors = 1.0 + chance.standard_normal((5000, 64)) / 3
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    frame = spark.createDataFrame([(n, vector.tolist()) for n, vector in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {row.vec_id: row.n_links for row in similar_vectors(frame).collect()}
    assert links.sum() > 500 and [found[n] for n in range(len(links))] == links.tolist()
