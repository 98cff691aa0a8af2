"""Cross-entropy difference against direct counting, and on labelled texts."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from statpanel.llm import domain_score
from statpanel.llm.domain_score import PRIOR, score_domain


@pytest.mark.parametrize("common", [1, 30, 250_000])
def test_equals_direct_counting_in_the_other_half(spark, monkeypatch, common):
    monkeypatch.setattr(domain_score, "COMMON", common)
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["a", "b", "c", "D", "d", "e", f"x{k}"]) for _ in range(rng.randint(1, 9))) for k in range(40)]
    texts += [None, "", " \n", texts[0], texts[0]]
    rows = [(k, text, None if k % 5 == 0 else k % 3 == 0, "clash") for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean, score string").repartition(3)
    half = {r.doc_id: r.half for r in docs.select("doc_id", (F.xxhash64("text") % 2 != 0).alias("half")).collect()}
    vocabulary = {w for t in texts if t for w in t.lower().split()}

    def loss(corpus, text):
        one = Counter(w for t in corpus for w in t)
        two = Counter(p for t in corpus for p in zip(t, t[1:], strict=False))
        total = 0.0
        for k, w in enumerate(text):
            p = (one[w] + 1) / (sum(one.values()) + len(vocabulary) + 1)
            if k:
                p = (two[text[k - 1], w] + PRIOR * p) / (one[text[k - 1]] + PRIOR)
            total -= math.log(p)
        return total / len(text)

    found = score_domain(docs, F.col("good")).orderBy("doc_id").collect()
    assert [r.doc_id for r in found] == [k for k, *_ in rows]
    for r, (k, text, _, _) in zip(found, rows, strict=True):
        words = (text or "").lower().split()
        if not words:
            assert (r.n_words, r.score) == (0, None)
            continue
        other = [(t.lower().split(), good) for n, t, good, _ in rows if t and half[n] != half[k]]
        assert r.n_words == len(words)
        assert r.target_loss == pytest.approx(loss([t for t, good in other if good], words))
        assert r.background_loss == pytest.approx(loss([t for t, _ in other], words))
        assert r.score == pytest.approx(r.target_loss - r.background_loss)


def test_empty_table_and_empty_target(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert [r.score for r in score_domain(docs, F.lit(False)).collect()] == [0.0]
    assert score_domain(docs.limit(0), F.lit(True)).count() == 0


def test_target_may_be_a_table_of_ids_and_no_text_is_joined_for_it(spark):
    texts = [f"a b c{k % 4} d e{k % 7}" for k in range(60)]
    rows = [(k, text, k % 3 == 0) for k, text in enumerate(texts)] + [(None, "a b", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    ids = docs.where("good").select("doc_id").union(spark.createDataFrame([(3,), (None,), (999,)], "doc_id long"))
    by_id, by_flag = score_domain(docs, ids), score_domain(docs, F.col("good"))
    assert sorted(by_id.collect(), key=str) == sorted(by_flag.collect(), key=str)
    assert "Join" not in by_id._jdf.queryExecution().optimizedPlan().toString()


def test_quality_shows_whether_or_not_a_text_is_in_the_target(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    labelled = docs.join(labels, "doc_id", "left")
    scores = score_domain(labelled, F.expr("quality = 1 and doc_id % 2 = 0"))
    rows = scores.join(labels, "doc_id").where("score is not null").collect()
    score, quality, even = (np.array([f(r) for r in rows]) for f in (lambda r: r.score, lambda r: r.quality, lambda r: r.doc_id % 2 == 0))
    rank = score[~even].argsort().argsort()
    good = quality[~even] == 1
    n = good.sum()
    assert 1 - (rank[good].sum() - n * (n - 1) / 2) / (n * (len(rank) - n)) > 0.6
    inside, outside, bad = (score[x].mean() for x in ((quality == 1) & even, (quality == 1) & ~even, quality == 0))
    assert abs(inside - outside) < 0.2 * (bad - outside)
