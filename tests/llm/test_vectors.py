"""Vector operators against brute force, on small made-up vectors with odd rows among them."""

import hashlib

import numpy as np
import pytest

from tillscore.llm.clustering import approach, cluster_vectors
from tillscore.llm.exact_search import cell_ends, cells, exact_nearest
from tillscore.llm.whitening import (characteristic_polynomial, directions, largest_roots, roots_above, whiten)

SCHEMA = "vec_id long, embedding array<double>, size string, whole string, cluster string"


def table(spark, vectors):
    """vectors: pairs of id and components; the other columns clash with names the operators use."""
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], "a", "b", "c") for i, v in vectors]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def made_up(count, size=64, seed=5):
    rng = np.random.default_rng(seed)
    vectors = rng.standard_normal((count, size)) / 8
    vectors[count // 3: count // 2] = vectors[0]  # many copies of one vector
    vectors[-3:] *= 1000
    return [(3 * i + 1, v) for i, v in enumerate(vectors.tolist())]


ODD = [(100_000, None), (100_020, []), (100_040, [None] * 64), (100_060, [float("nan")] * 64),
       (100_080, [float("inf")] + [0.0] * 63)]


@pytest.mark.parametrize("made", [made_up, lambda count: [(i, [x // 3, -x // 5]) for i, x in enumerate(range(count))]])
def test_exact_search_finds_what_brute_force_finds(spark, made):
    vectors = made(400)
    got = exact_nearest(table(spark, vectors + ODD), 5, k=7).collect()
    ids, whole = np.array([i for i, _ in vectors]), np.floor(64 * np.array([v for _, v in vectors])).astype(np.int64)
    expected = []
    for i in np.flatnonzero(ids % 5 == 0):
        scores = whole @ whole[i]
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:7]
        expected += [(ids[i], rank, ids[j], scores[j]) for rank, j in enumerate(order, 1)]
    assert sorted(map(tuple, got)) == sorted(expected)


def test_exact_search_of_few_rows(spark):
    assert exact_nearest(table(spark, []), 5).count() == 0
    assert exact_nearest(table(spark, [(5, [1, 2])]), 5).count() == 0
    got = exact_nearest(table(spark, [(5, [1, 0]), (6, [0, 0]), (7, [-1, 0])]), 5).collect()
    assert sorted(map(tuple, got)) == [(5, 1, 6, 0), (5, 2, 7, -4096)]


def test_cells_hold_their_components():
    powers = [2 ** i + d for i in range(50) for d in (-1, 0, 1)]
    whole = np.array([*range(-300, 300), *powers, *(-p for p in powers)], np.int64)
    middle, half = cell_ends(cells(whole))
    assert (np.abs(whole - middle) <= half).all()
    assert (half <= np.abs(whole) / 8).all()


def brute_clusters(vectors, k, rounds):
    ids, whole = [i for i, _ in vectors], np.floor(1024 * np.array([v for _, v in vectors])).astype(np.int64)
    start = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest())[:k]
    centroids = whole[start]
    for step in range(rounds + 1):
        squared = ((whole[:, None] - centroids[None]) ** 2).sum(2)
        cluster = squared.argmin(1)
        if step < rounds:
            centroids = np.array([whole[cluster == c].sum(0) // (cluster == c).sum() if (cluster == c).any() else old
                                  for c, old in enumerate(centroids)])
    sums = [squared[cluster == c, c].sum() for c in range(len(centroids))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return {i: (c, squared[row, c], sums[c], sum(sums), digests[c]) for row, (i, c) in enumerate(zip(ids, cluster))}


@pytest.mark.parametrize("count", [300, 5])
def test_clusters_match_plain_rounds(spark, count):
    vectors = made_up(count)
    got = {r["vec_id"]: tuple(r)[1:] for r in cluster_vectors(table(spark, vectors + ODD + [(9, [1.0])]), rounds=4).collect()}
    assert got == brute_clusters(vectors, 8, 4)


def test_clusters_of_an_empty_table(spark):
    assert cluster_vectors(table(spark, ODD)).count() == 0


def test_no_vector_comes_nearer_than_the_bound():
    rng = np.random.default_rng(2)
    for _ in range(200):
        old = rng.integers(-50, 50, (4, 3))
        new = old + rng.integers(-20, 20, (4, 3)) * rng.integers(0, 2, (4, 1))
        radius = rng.uniform(0, 40, 4)
        points = rng.standard_normal((4, 200, 3))
        points = old[:, None] + points / np.linalg.norm(points, axis=2, keepdims=True) * radius[:, None, None]
        gain = (np.linalg.norm(points[:, :, None] - old, axis=3) - np.linalg.norm(points[:, :, None] - new, axis=3)).max(1)
        bound = approach(old, new, radius)
        assert (gain <= bound + 1e-6).all()
        assert (bound <= np.linalg.norm(new - old, axis=1) + 1e-9).all()


def test_whitening_matches_a_direct_decomposition(spark):
    rng = np.random.default_rng(4)
    vectors = [(i, v) for i, v in enumerate((rng.standard_normal((200, 6)) * [9, 7, 5, 3, 2, 1]).tolist())]
    rows = whiten(table(spark, vectors + ODD), components=4).collect()
    whole = np.floor(64 * np.array([v for _, v in vectors]))
    centred = whole - whole.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(whole))
    values, axes = values[::-1], axes[:, ::-1]
    expected = centred @ axes / np.sqrt(values)
    got = np.zeros((200, 4))
    for r in rows:
        got[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["n"] == 200 and r["identity_error"] < 1e-9
        assert r["explained"] == pytest.approx(values[r["component"] - 1] / values.sum(), rel=1e-9)
        assert r["deviation"] == round(((200 * whole[r["vec_id"]] - whole.sum(0)) ** 2).sum())
    assert len(rows) == 800
    assert np.abs(np.abs((got * expected[:, :4]).mean(0)) - 1).max() < 1e-9


def test_whitening_of_equal_flat_and_missing_vectors(spark):
    assert whiten(table(spark, ODD)).count() == 0
    assert whiten(table(spark, [(1, [1, 2]), (2, [1, 2])])).count() == 0
    square = table(spark, [(1, [1, 1, 5]), (2, [1, -1, 5]), (3, [-1, 1, 5]), (4, [-1, -1, 5])])
    rows = whiten(square).collect()  # two equal variances, and a direction without any
    assert sorted((r["vec_id"], r["component"]) for r in rows) == [(i, c) for i in range(1, 5) for c in (1, 2)]
    assert {round(r["explained"], 12) for r in rows} == {0.5}
    assert max(r["identity_error"] for r in rows) < 1e-9


def test_polynomial_roots_and_directions(spark):
    matrix = [[2, 1, 0], [1, 2, 0], [0, 0, 3]]
    terms = characteristic_polynomial(spark, matrix)
    assert terms == [-9, 15, -7, 1]
    assert [roots_above(terms, x) for x in (0, 1, 2, 3)] == [3, 2, 2, 0]
    (three, twice), (one, once) = largest_roots(terms, 3)
    assert (twice, once) == (2, 1) and three == 3 << 64 and one == 1 << 64
    found = directions(matrix, three, 2)
    assert np.allclose(found @ np.array(matrix), 3 * found) and np.allclose(found @ found.T, np.eye(2))
