"""Vector clusters against brute force, on vectors made up for the test."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from silverline.llm.centroids import Tournament, cluster_vectors

SIZE, CLUSTERS, ROUNDS = 6, 4, 3
SCHEMA = "vec_id long, embedding array<float>, cluster string"


def vectors() -> list[tuple]:
    rng = random.Random(3)
    rows = [(i, [rng.choice((-1.5, 0.25, 2.0)) + rng.gauss(0, 0.2) for _ in range(SIZE)], "x")
            for i in range(150)]
    rows += [(200 + i, rows[7][1], None) for i in range(60)]  # one very common vector
    odd = [None, [], [1.0] * (SIZE - 1), [1.0] * (SIZE + 1), [None] + [0.0] * (SIZE - 1),
           [float("nan")] * SIZE, [float("inf")] + [0.0] * (SIZE - 1)]
    return rows + [(300 + i, x, "odd") for i, x in enumerate(odd)]


def expected(rows: list[tuple]) -> dict[int, tuple]:
    sound = {i: np.floor(np.array(x, np.float32).astype(float) * 1024).astype(int)
             for i, x, note in rows if note != "odd"}
    order = sorted(sound, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    centroids = [sound[i] for i in order[:CLUSTERS]]
    away = lambda x: [int(((x - c) ** 2).sum()) for c in centroids]
    for _ in range(ROUNDS):
        groups = {i: away(x).index(min(away(x))) for i, x in sound.items()}
        centroids = [sum(own) // len(own) if (own := [sound[i] for i in groups if groups[i] == k]) else c
                     for k, c in enumerate(centroids)]
    found = {i: (away(x).index(min(away(x))), min(away(x))) for i, x in sound.items()}
    spread = [sum(d for k, d in found.values() if k == cluster) for cluster in range(CLUSTERS)]
    return {i: (k, d, spread[k], sum(spread), list(centroids[k])) for i, (k, d) in found.items()}


def cluster(df):
    return cluster_vectors(df, size=SIZE, clusters=CLUSTERS, rounds=ROUNDS)


def test_clusters_equal_brute_force(spark):
    df = spark.createDataFrame(vectors(), SCHEMA).repartition(5)
    got = cluster(df)
    assert got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"]
    assert {row[0]: tuple(row)[1:] for row in got.collect()} == expected(vectors())


@pytest.mark.parametrize("kept", [0, 1, 2])
def test_fewer_vectors_than_clusters(spark, kept):
    rows = [(None if i else 5, [float(i)] * SIZE, None) for i in range(kept)]
    got = cluster(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(row["distance"] for row in got) == [0] * kept
    assert len({row["cluster"] for row in got}) == kept


def test_far_components_are_clipped(spark):
    rows = [(1, [3e38] * SIZE, None), (2, [-3e38] * SIZE, None), (3, [0.0] * SIZE, None)]
    got = cluster_vectors(spark.createDataFrame(rows, SCHEMA), size=SIZE, clusters=1, rounds=0)
    assert all(0 <= row["distance"] < 2**63 for row in got.collect())


def test_ties_go_to_the_smaller_number():
    planes = Tournament(np.array([[2, 0], [-2, 0], [2, 0], [0, 1]]))
    best, distance = planes.nearest(np.array([[0, -9], [2, 0], [0, 0], [-2, 0]]))
    assert best.tolist() == [0, 0, 3, 1] and distance.tolist() == [85, 0, 1, 0]
