"""Graph search against exact search."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from statpanel.llm.neighbours import beam_search, build_graph, nearest_neighbours


def exact(rows, queries, k=10):
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], dtype=float)
    out = {}
    for key, vector in queries:
        score = np.sqrt(((vectors - np.array(vector, dtype=float)) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((ids, score)) if ids[i] != key][:k]
        out[key] = [(int(ids[i]), score[i]) for i in order]
    return out


def by_query(frame, name="vec_id"):
    out = {}
    for r in frame.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r[name], r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def test_graph_reaches_clusters():
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(20, 16)) * 10)[rng.integers(0, 20, 3000)] + rng.normal(size=(3000, 16))
    vectors = vectors.astype(np.float32)
    graph, entry = build_graph(vectors)
    near, _ = beam_search(vectors, graph, entry, vectors[:200], 64)
    truth = ((vectors[:200, None] - vectors[None]) ** 2).sum(axis=2).argsort(axis=1)[:, :10]
    assert np.mean([len(set(a[:10]) & set(b)) / 10 for a, b in zip(near, truth, strict=True)]) > 0.95


def test_recall_on_embeddings(spark, data_root):
    table = spark.read.parquet(os.path.join(data_root, "sf0.1", "embeddings.parquet"))
    queries = table.where(F.col("vec_id") % 20 == 0)
    pairs = lambda frame: [(r.vec_id, r.embedding) for r in frame.collect()]
    want, got = exact(pairs(table), pairs(queries)), by_query(nearest_neighbours(table, queries))
    assert want.keys() == got.keys()
    recall = np.mean([len({i for i, _ in want[q]} & {i for i, _ in got[q]}) / 10 for q in want])
    print("recall", recall)
    assert recall >= 0.9


def test_small_and_odd_tables(spark):
    rows = [(k, [float(k % 7), 1.0, 0.0]) for k in range(60)] + [(100, [0.0, 1.0, -0.0])]
    odd = [(200, None), (201, [0.0, 0.0, 0.0]), (202, [1.0, None, 2.0]), (203, [float("nan"), 1.0, 1.0]),
           (204, [float("inf"), 1.0, 1.0]), (None, [1.0, 1.0, 1.0]), (205, []), (206, [1.0, 2.0]), rows[3]]
    frame = lambda r: spark.createDataFrame([(*x, 0) for x in r], "vec_id long, embedding array<float>, rank int")
    got = by_query(nearest_neighbours(frame(rows + odd), frame(rows + odd)))
    want = exact(rows, rows)
    assert got == want
    assert nearest_neighbours(frame(rows), frame([])).count() == 0
    assert nearest_neighbours(frame([]), frame(rows)).count() == 0
    few = by_query(nearest_neighbours(frame(rows[:3]), frame(rows[:3])))
    assert {k: len(v) for k, v in few.items()} == {0: 2, 1: 2, 2: 2}


@pytest.mark.parametrize("size", [1e20, 1e-25])
def test_very_large_and_small_vectors(spark, size):
    rows = [(k, [size * (k + 1), size * (k % 3), -size]) for k in range(8)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = by_query(nearest_neighbours(frame, frame))
    want = exact(rows, rows)
    assert {q: [i for i, _ in found] for q, found in got.items()} == {q: [i for i, _ in found] for q, found in want.items()}
