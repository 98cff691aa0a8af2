"""Heap-bounded k-means against one that measures every vector in every round."""

from __future__ import annotations

import hashlib
import math
import os
import random

import numpy as np
import pytest

from statpanel.llm.centroids import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>"


def brute_force(rows, k=8, rounds=10, width=64):
    kept = [
        (key, [math.floor(1024 * x) for x in v])
        for key, v in rows
        if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)
    ]
    lots = sorted((key is None, hashlib.sha256(f"3:{key}".encode()).hexdigest() if key is not None else "", v) for key, v in kept)
    centroids = [v for _, _, v in lots[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for _, v in kept:
            groups[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(g) for x in zip(*g, strict=True)] if g else c for g, c in zip(groups, centroids, strict=True)]
    last = [(key, *nearest(v)) for key, v in kept]
    inertia = [sum(d for _, d, c in last if c == n) for n in range(len(centroids))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted(((key, c, d, inertia[c], sum(inertia), digests[c]) for key, d, c in last), key=str)


def found(frame, **options):
    return sorted((tuple(r) for r in cluster_vectors(frame, **options).collect()), key=str)


@pytest.mark.parametrize("rounds", [1, 12])
def test_equals_measuring_every_vector(spark, rounds):
    rng = random.Random(rounds)
    rows = [(k, [float(np.float32(rng.gauss(k % 5, 0.7))) for _ in range(4)]) for k in range(900)]
    rows += [(1000 + k, [float(k % 3)] * 4) for k in range(60)]  # ties
    rows += [(2000, None), (2001, [1.0] * 3), (2002, [1.0, None, 1.0, 1.0]), (2003, [float("inf")] * 4), (2004, []), rows[3], rows[3]]
    rows += [(None, [0.5] * 4), (2005, [2e4, -2e4, 0.0, 1.0])]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert found(frame, width=4, rounds=rounds) == brute_force(rows, 8, rounds, 4)


def test_few_rows_and_none(spark):
    assert found(spark.createDataFrame([], SCHEMA)) == []
    rows = [(1, [1.0] * 64), (2, [1.0] * 64), (3, [2.0] * 64)]
    assert found(spark.createDataFrame(rows, SCHEMA)) == brute_force(rows)
    assert found(spark.createDataFrame(rows[:1], SCHEMA)) == brute_force(rows[:1])


def test_embeddings(spark, data_root):
    table = spark.read.parquet(os.path.join(data_root, "sf0.01", "embeddings.parquet")).select("vec_id", "embedding")
    assert found(table) == brute_force([tuple(r) for r in table.collect()])
