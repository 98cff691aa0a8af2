"""Removal of repeated word windows against a count of every window."""

from __future__ import annotations

import collections
import os
import random

import pytest

from statpanel.llm.repeats import without_repeats


def brute_force(rows, window):
    texts = [(text or "").encode().split() for _, text in rows]
    seen = collections.Counter(tuple(t[k : k + window]) for t in texts for k in range(len(t) - window + 1))
    out = []
    for (key, _), words in zip(rows, texts, strict=True):
        gone = set()
        for k in range(len(words) - window + 1):
            if seen[tuple(words[k : k + window])] > 1:
                gone.update(range(k, k + window))
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        out.append((key, kept, len(words), len(gone)))
    return sorted(out, key=str)


def found(spark, rows, window):
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    return sorted((tuple(r) for r in without_repeats(frame, window).collect()), key=str)


@pytest.mark.parametrize("window", [2, 7, 35])
def test_equals_a_count_of_all_windows(spark, window):
    rng = random.Random(window)
    passages = [[f"p{k}w{j}" for j in range(n)] for k, n in enumerate((1, 6, 34, 35, 36, 60, 200))]
    rows = []
    for k in range(120):
        words = [f"w{rng.randint(0, 300 if k % 2 else 10**6)}" for _ in range(rng.choice((0, 1, 30, 60, 300)))]
        at = rng.randint(0, len(words))
        words[at:at] = rng.choice(passages)
        if k % 10 == 0:
            words += ["same"] * rng.randint(1, 90)
        if k % 11 == 0:
            words += ["to", "and"] * rng.randint(1, 60)
        rows.append((k, rng.choice(" \n\t").join(words)))
    rows += [rows[3], rows[3], (500, rows[5][1]), (None, rows[7][1]), (501, None), (502, ""), (503, "é ü " * 50)]
    assert found(spark, rows, window) == brute_force(rows, window)


def test_passages_of_one_window_in_few_different_words(spark):
    rng = random.Random(8)
    rows = []
    for k in range(3000):
        # Few words make doubled symbols common; no word occurs in two pairs of texts.
        words = [f"v{k}w{j}" for j in range(12)]
        passage = rng.choices(words, k=35)
        for copy in (0, 1):
            around = [rng.choices(words, k=20) for _ in range(2)]
            rows.append((2 * k + copy, " ".join(around[0] + passage + around[1])))
    assert found(spark, rows, 35) == brute_force(rows, 35)


def test_empty_table_and_carried_columns(spark):
    assert found(spark, [], 35) == []
    frame = spark.createDataFrame([(1, "a b a b", "x", 2)], "doc_id long, text string, kept string, row int")
    got = without_repeats(frame.withColumnRenamed("kept", "lang"), 2, carry=("lang", "row")).collect()
    assert [tuple(r) for r in got] == [(1, "x", 2, "", 4, 4)]


def test_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "text")
    rows = [tuple(r) for r in docs.collect()]
    assert sorted((tuple(r) for r in without_repeats(docs).collect()), key=str) == brute_force(rows, 35)
