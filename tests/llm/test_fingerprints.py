"""Fingerprint likeness against exact Jaccard similarity."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from statpanel.llm.fingerprints import fingerprint, fingerprint_text, likeness


def jaccard(a, b):
    sets = [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} for w in (a, b)]
    return len(sets[0] & sets[1]) / len(sets[0] | sets[1])


def test_likeness_estimates_jaccard_similarity(spark):
    rng = random.Random(2)
    rows = []
    for k in range(400):
        n = rng.choice((6, 20, 60, 200, 800))
        a = [f"w{rng.randrange(10**6)}" for _ in range(n)]
        b = a[: int(n * rng.random())] + [f"v{rng.randrange(10**6)}" for _ in range(n // 4)]
        rows.append((k, " ".join(a), "  ".join(b).upper(), jaccard(a, b)))
    frame = spark.createDataFrame(rows, "id int, a string, b string, exact double")
    frame = frame.select("exact", fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    got = frame.select("exact", likeness(F.col("a"), F.col("b")).alias("near")).collect()
    error = np.array([r.near - r.exact for r in got])
    assert abs(error.mean()) < 0.01 and error.std() < 0.05 and abs(error).max() < 0.2


def test_odd_texts(spark):
    texts = [None, "", " \n", "a", "A", "a b", "a b c d e f", "a\tb c d  e f ", "x " * 100000]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r[0] for r in frame.select(fingerprint_text(fingerprint(F.col("text")))).collect()]
    assert all(len(x) == 256 for x in got)
    assert got[0] == got[1] == got[2] and got[3] == got[4] and got[6] == got[7] and len(set(got)) == 5
    assert frame.limit(0).select(fingerprint(F.col("text"))).count() == 0
