"""Rows delivered more than once are found without shuffling or keeping their long text. All rows are made up."""

from __future__ import annotations

from collections import Counter

from statpanel.operators.keys import distinct_rows
from statpanel.plans import enrollment as E
from statpanel.plans import lineage_panel as LP
from statpanel.plans.municipality_analyses import school_track_separation
from tests.test_datasets import CODES, PRIMARY, secondary_rows
from tests.test_lineage_panel import LOCATIONS
from tests.test_plans import physical_plan

SCHOOL = [(1, 2020, "OUD", "HAVO lj 4-5", 4, 20), (2, 2020, "OUD", "HAVO lj 4-5", 4, 20), (3, 2020, "OUD", "HAVO lj 4-5", 4, 21)]


def keeps_names(df) -> bool:
    """Whether school names are shuffled, sorted or grouped by."""
    steps = ("Exchange", "Sort", "Aggregate", "Window")
    return any("instellingsnaam" in line for line in physical_plan(df).splitlines() if any(s in line for s in steps))


def test_distinct_rows_compare_every_column_and_tell_nulls_apart(spark):
    rows = [(1, "a", None), (1, None, "a"), (1, "a", None), (1, "a", "b"), (1, "a", "c"), (None, None, None), (None, None, None)]
    found = distinct_rows(spark.createDataFrame(rows, "k int, x string, y string"), ("k",), ("k",))
    assert Counter(r.k for r in found.collect()) == {1: 4, None: 1}


def test_facts_of_schools_leave_names_behind(spark):
    primary = spark.createDataFrame([(2020, "01AA", "00", "School", 1, "OUD", "Bo", 4, 10)] * 2, PRIMARY)
    secondary = LP.secondary_facts(secondary_rows(spark, SCHOOL), spark.createDataFrame([(1, "01AA00", "OUD", 3)], LOCATIONS))
    assert not keeps_names(LP.primary_facts(primary)) and not keeps_names(secondary)
    assert [r.havo for r in secondary.collect()] == [41]


def test_track_separation_leaves_names_behind(spark):
    codes = spark.createDataFrame([(3, "Oud", 2020, "P", "Provincie", None, None)], CODES)
    locations = spark.createDataFrame([(1, "01AA00", "OUD", 3)], LOCATIONS)
    found = school_track_separation(secondary_rows(spark, SCHOOL), locations, codes)
    assert not keeps_names(found)
    assert [(r.schools, r.pupils) for r in found.collect()] == [(1, 41)]


def test_repeated_deliveries_are_found_without_names(spark):
    found = E.secondary_duplicate_deliveries(secondary_rows(spark, [*SCHOOL, (9, *SCHOOL[0][1:])]))
    assert not keeps_names(found)
    assert [(r.keep_id, r.dropped_ids, r.copies, r.pupils) for r in found.collect()] == [(1, [2, 9], 3, 20)]


def test_deduplicated_rows_are_found_without_names(spark):
    found = E.secondary_deduplicated(secondary_rows(spark, SCHOOL))
    assert not keeps_names(found)
    assert sorted((r.row_id, r.pupils) for r in found.collect()) == [(1, 20), (3, 21)]
