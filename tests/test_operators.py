"""Generic keyed-table operators over small hand-made tables."""

from __future__ import annotations

import random

from statpanel.operators.graph import link_components
from statpanel.operators.keys import (
    append_subtotals,
    cross_section,
    distinct_keys,
    filter_not_equal,
    first_appearance_ordinal,
    group_sum,
    rollup_key_prefix,
    sort_by_keys,
    sorted_periods,
)
from statpanel.operators.reshape import pivot_sum, unstack_key

SCHEMA = "year int, place string, kind string, n bigint"
ROWS = [
    (2021, "B", "x", 1),
    (2020, "A", "x", 2),
    (2020, "A", None, 3),
    (2020, None, "y", 4),
    (None, "A", "y", 5),
    (2021, "A", "y", None),
]


def test_sort_puts_nulls_last(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = [(r.year, r.place) for r in sort_by_keys(df, ["year", "place"]).select("year", "place").collect()]
    assert got == [(2020, "A"), (2020, "A"), (2020, None), (2021, "A"), (2021, "B"), (None, "A")]


def test_periods_and_keys(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert [r.year for r in sorted_periods(df).collect()] == [2020, 2021]
    assert sorted(r.place or "" for r in distinct_keys(df, "place").collect()) == ["", "A", "B"]


def test_cross_section_and_not_equal(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert cross_section(df, "place", "B").columns == ["year", "kind", "n"]
    assert cross_section(df, "place", "absent").count() == 0
    kept = filter_not_equal(df, "kind", "x").collect()
    assert sorted(r.n or 0 for r in kept) == [0, 3, 4, 5]  # the null kind stays


def test_group_sum_drops_null_keys_and_zero_fills(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {(r.year, r.place): r.n for r in group_sum(df, ["year", "place"], ["n"]).collect()}
    assert got == {(2020, "A"): 5, (2021, "A"): 0, (2021, "B"): 1}
    rolled = {r.year: r.n for r in rollup_key_prefix(df, ["year", "place", "kind"], 1, ["n"]).collect()}
    assert rolled == {2020: 2, 2021: 1}


def test_append_subtotals(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    out = append_subtotals(df, ["year", "place"], "kind", "TOTAL", "n")
    totals = {(r.year, r.place): r.n for r in out.where("kind = 'TOTAL'").collect()}
    assert totals == {(2020, "A"): 5, (2021, "A"): 0, (2021, "B"): 1}
    assert out.count() == len(ROWS) + 3


def test_first_appearance_ordinal(spark):
    df = spark.createDataFrame(
        [(2021, "A", "b"), (2020, "A", "c"), (2021, "A", "a"), (2022, "A", None), (2020, "B", "z")],
        "year int, place string, task string",
    )
    got = {(r.place, r.task): (r.ordinal, r.categories) for r in first_appearance_ordinal(df, "place", "task").collect()}
    assert got == {("A", "c"): (0, 4), ("A", "a"): (1, 4), ("A", "b"): (2, 4), ("A", None): (3, 4), ("B", "z"): (0, 1)}


def test_pivot_and_unstack(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    wide = pivot_sum(df.where("year is not null and place is not null"), ["year", "place"], "kind", "n", {"x": "x"}, other="rest")
    got = {(r.year, r.place): (r.x, r.rest) for r in wide.collect()}
    assert got == {(2020, "A"): (2, 0), (2021, "A"): (0, 0), (2021, "B"): (1, 0)}
    matrix = unstack_key(df.where("year = 2021"), ["year"], "place", "n", ["A", "B", "C"]).first()
    assert (matrix.A, matrix.B, matrix.C) == (None, 1, None)


def test_long_chain_of_links_is_one_component(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(300)] + [(1000, 1001), (7, None)], "a int, b int")
    got = {r.node: r.component for r in link_components(links, "a", "b").collect()}
    assert got == {k: 0 for k in range(301)} | {1000: 1000, 1001: 1000}


def test_components_of_long_chains_with_mixed_numbers(spark):
    order = random.Random(3).sample(range(10**6), 600)
    # Two chains of 300 nodes whose numbers rise and fall along the way.
    pairs = [(order[k], order[k + 1]) for k in range(599) if k != 299]
    got = {r.node: r.component for r in link_components(spark.createDataFrame(pairs, "a bigint, b bigint"), "a", "b").collect()}
    assert got == {n: min(order[:300]) for n in order[:300]} | {n: min(order[300:]) for n in order[300:]}
