"""Hard negatives against a full ranking of all rows for each anchor."""

from __future__ import annotations

import math
import os
import random

from pyspark.sql import functions as F

from statpanel.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>"


def brute_force(rows, step):
    whole = {}
    for key, label, vector in rows:
        if key is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * x) for x in vector])
        whole[key] = min(row, whole.get(key, row))
    out = []
    for anchor, (own, a) in whole.items():
        if anchor % step:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(a, b, strict=False)), key, label) for key, (label, b) in whole.items() if key != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == own][:5]:
            fits = [r for r in ranked if r[2] != own and 50 * -score <= 100 * -r[0] <= 95 * -score]
            out += [(anchor, positive, rank, key, -score, -s) for rank, (s, key, _) in enumerate(fits[:3], 1)]
    return sorted(out)


def found(frame, step):
    return sorted(tuple(r) for r in mine_hard_negatives(frame, F.col("vec_id") % step == 0).collect())


def test_equals_a_full_ranking(spark):
    rng = random.Random(4)
    rows = [(k, rng.randint(0, 3), [float(rng.randint(-4, 4)) / 16 for _ in range(6)]) for k in range(400)]
    rows += [(1000 + k, k % 3, [0.25] * 6) for k in range(50)]  # ties
    rows += [(2000, None, [1.0] * 6), (2010, 1, None), (2020, 1, [float("nan")] * 6), (2030, 1, [1.0, None, 1.0]), (None, 1, [1.0] * 6)]
    rows += [(2040, 2, [0.5, 0.5]), (2050, 2, []), (2060, 9, [0.5] * 6), (2070, 1, [float("inf")] * 6)]
    rows += [rows[10], (20, 3, [0.1] * 6), (2080, 1, [3.3e4] * 6), (2081, 1, [3e4] * 6), (2082, 2, [2e4] * 6)]
    frame = spark.createDataFrame(rows, SCHEMA)
    assert found(frame.repartition(3), 10) == [r for r in brute_force(rows, 10)]


def test_empty_table_and_extra_columns(spark):
    assert found(spark.createDataFrame([], SCHEMA), 1) == []
    rows = [(0, 1, [1.0], 5), (1, 1, [1.0], 5), (2, 2, [0.75], 5)]
    frame = spark.createDataFrame(rows, SCHEMA + ", score int").withColumn("vector", F.lit("x"))
    assert found(frame, 2) == [(0, 1, 1, 2, 65536, 49152)]


def test_embeddings(spark, data_root):
    table = spark.read.parquet(os.path.join(data_root, "sf0.01", "embeddings.parquet")).select("vec_id", "label", "embedding")
    assert found(table, 50) == brute_force([tuple(r) for r in table.collect()], 50)
