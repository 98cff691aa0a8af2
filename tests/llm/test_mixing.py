"""Mixing weights and their realisation on small made-up sources."""

from __future__ import annotations

import math

import pytest

from statpanel.llm.mixing import mix_sources, mixing_weights


def sources(spark, sizes):
    return spark.createDataFrame(list(sizes.items()), "source string, tokens long")


def test_repetition_limit(spark):
    got = {r.source: r for r in mixing_weights(sources(spark, {"a": 1000, "b": 100, "c": 10}), max_repeats=4).collect()}
    assert got["a"].repeats == pytest.approx(1) and got["c"].repeats == pytest.approx(4, rel=1e-4)
    assert got["b"].repeats == pytest.approx(2, rel=1e-4)
    assert sum(r.weight for r in got.values()) == pytest.approx(1)
    assert got["b"].weight / got["a"].weight == pytest.approx(100 * 2 / 1000, rel=1e-4)


@pytest.mark.parametrize("entropy", [0.2, 0.5, 0.9, 1.05])
def test_entropy(spark, entropy):
    got = [r.weight for r in mixing_weights(sources(spark, {"a": 1000, "b": 100, "c": 10}), entropy=entropy).collect()]
    assert -sum(w * math.log(w) for w in got) == pytest.approx(entropy, abs=1e-3)


def test_one_target_is_needed(spark):
    with pytest.raises(ValueError):
        mixing_weights(sources(spark, {"a": 1}))


def test_every_row_is_read_and_budgets_hold(spark):
    rows = [(k, f"text number {k} of a", "a") for k in range(4000)] + [(10**5 + k, f"small {k} b c", "b") for k in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    read = mix_sources(docs, max_repeats=2.5).collect()
    of_b = [r for r in read if r.doc_id >= 10**5]
    assert {r.doc_id for r in read} == {r[0] for r in rows}
    assert len(read) - len(of_b) == 4000 and len({(r.doc_id, r.read_pass) for r in read}) == len(read)
    assert len(of_b) == pytest.approx(2.5 * 1200, rel=0.01)
    orders = [[r.doc_id for r in sorted(of_b, key=lambda r: r.read_order) if r.read_pass == p] for p in (0, 1)]
    assert sorted(orders[0]) == sorted(orders[1]) and orders[0] != orders[1]


def test_every_part_of_the_order_has_the_mix(spark):
    rows = [(k, "five words in each text", "a" if k < 8000 else "b") for k in range(9000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    read = mix_sources(docs, max_repeats=2.5, carry=("doc_id", "source")).orderBy("read_order").collect()
    assert 0 <= read[0].read_order and read[-1].read_order <= 1
    whole = sum(r.source == "b" for r in read) / len(read)
    for k in range(10):
        part = read[k * len(read) // 10 : (k + 1) * len(read) // 10]
        assert sum(r.source == "b" for r in part) / len(part) == pytest.approx(whole, rel=0.2)


def test_odd_rows(spark):
    rows = [(1, None, None), (1, None, None), (2, "", ""), (3, "a b", "x"), (None, "c", "x")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, source string, read_pass int")
    got = mix_sources(docs, carry=("doc_id", "source")).collect()
    first = [(r.doc_id, r.source) for r in got if r["read_pass"] == 0]
    assert sorted(first, key=str) == sorted([(1, None), (1, None), (2, ""), (3, "x"), (None, "x")], key=str)
    assert mix_sources(docs.limit(0)).count() == 0
