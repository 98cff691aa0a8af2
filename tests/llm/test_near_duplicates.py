"""The near-duplicate join against a comparison of every pair."""

from __future__ import annotations

import os
import random

import pytest

from statpanel.llm.near_duplicates import near_duplicate_groups, one_of_each_group

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def shingles(text):
    words = (text or "").encode().translate(LOWER).split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = [shingles(text) for _, text in rows]
    label = list(range(len(rows)))

    def top(i):
        while label[i] != i:
            i = label[i]
        return i

    holders = {}
    for i, s in enumerate(sets):
        met = {j for x in s for j in holders.get(x, ())}
        for j in met:
            if 100 * len(s & sets[j]) >= 75 * len(s | sets[j]):
                label[top(i)] = top(j)
        for x in s:
            holders.setdefault(x, []).append(i)
    smallest = {}
    for i, (key, _) in enumerate(rows):
        if key is not None:
            smallest[top(i)] = min(key, smallest.get(top(i), key))
    return sorted(
        ((key, len(sets[i]), smallest.get(top(i)) if sets[i] else key) for i, (key, _) in enumerate(rows)), key=str
    )


def found(spark, rows, **columns):
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    return sorted((tuple(r) for r in near_duplicate_groups(frame, **columns).collect()), key=str)


def edited(rng, words, share):
    return [rng.choice("abcdefgh") * rng.randint(3, 9) if rng.random() < share else w for w in words]


def test_links_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    texts = []
    passage = [f"p{k}" for k in range(60)]
    for n in (1, 2, 3, 4, 5, 6, 7, 8, 9, 12, 20, 60, 70, 90, 250, 260, 1020, 1100, 5000):
        base = [f"w{rng.randint(0, 10**6)}" for _ in range(n)]
        texts += [base, base, [w.upper() for w in base], base + ["tail"], base[1:], base + base]
        texts += [edited(rng, base, share) for share in (0.01, 0.03, 0.05, 0.05, 0.1)]
        texts += [base[: int(n * cut)] for cut in (0.7, 0.75, 0.8, 0.9)]
        texts += [passage + base, base[:20] + passage]
    rows = [(k, " ".join(t)) for k, t in enumerate(texts)]
    rng.shuffle(rows)
    rows += [(10**6, None), (10**6 + 1, ""), (10**6 + 2, " \t\n"), (None, "no id at all in this row"), rows[0], rows[0]]
    assert found(spark, rows) == brute_force(rows)


def test_large_group_of_copies_joins_through_one_text(spark):
    rng = random.Random(6)
    base = [f"w{k}" for k in range(120)]
    rows = [(k, " ".join(edited(rng, base, rng.random() * 0.06))) for k in range(150)]
    assert found(spark, rows) == brute_force(rows)


def test_empty_table_and_clashing_column(spark):
    assert found(spark, []) == []
    frame = spark.createDataFrame([(1, "a b c", 9), (2, "a b c", 9)], "doc_id long, text string, component_id int")
    assert sorted(map(tuple, near_duplicate_groups(frame).collect())) == [(1, 1, 1), (2, 1, 1)]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_documents(spark, data_root, folder):
    docs = spark.read.parquet(os.path.join(data_root, folder, "documents.parquet")).select("doc_id", "text")
    rows = [tuple(r) for r in docs.collect()]
    got = sorted((tuple(r) for r in near_duplicate_groups(docs).collect()), key=str)
    assert got == brute_force(rows)


def test_one_of_each_group_stays(spark):
    long = " ".join(f"w{k}" for k in range(40))
    rows = [(4, long, "d"), (2, long + " x", "b"), (2, long + " x", "b"), (7, "other text of few words", "o"), (None, long, "n"),
            (8, None, "e"), (9, "", "f"), (9, "", "f"), (None, "alone and without id here", "m")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _label string")
    got = sorted((tuple(r) for r in one_of_each_group(docs).collect()), key=str)
    assert got == sorted([rows[1], rows[3], rows[5], rows[6], rows[8]], key=str)
    assert one_of_each_group(docs.limit(0)).count() == 0


@pytest.mark.parametrize("sizes", [(12, 11), (200, 180), (800, 720)])
def test_pairs_on_both_sides_of_a_size_band(spark, sizes):
    words = [f"w{k}" for k in range(sizes[0] + 4)]
    rows = [(1, " ".join(words)), (2, " ".join(words[: sizes[1] + 4]))]
    assert found(spark, rows) == [(1, sizes[0], 1), (2, sizes[1], 1)]


def test_chain_of_texts_that_each_resemble_only_the_next(spark):
    words = [f"w{k}" for k in range(900)]
    rows = [(k, " ".join(words[k * 10 : k * 10 + 100])) for k in range(80)]
    rows += [(100 + k, " ".join(words[k * 10 : k * 10 + 100] + ["end", str(k)])) for k in range(0, 80, 7)]
    got = found(spark, rows)
    assert got == brute_force(rows)
    assert {component for _, _, component in got} == {0}
