"""Cohorts, school registrations, revised poverty figures, profile series and raw files, on made-up rows."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest

from statpanel.plans import enrollment as E
from statpanel.plans.poverty import provisional_revisions
from statpanel.plans.reports import municipality_reports
from statpanel.sources.tables import write_table
from tests.lines import report_lines, spending_file
from tests.test_datasets import secondary_rows


def test_cohorts_are_followed_into_the_next_grade(spark):
    rows = [
        (1, 2020, "DELFT", "HAVO lj 4-5", 4, 10),
        (2, 2020, "DELFT", "HAVO lj 4-5", 4, 10),
        (3, 2021, "DELFT", "HAVO lj 4-5", 5, 15),
        (4, 2022, "DELFT", "HAVO lj 4-5", 5, 99),
        (5, 2021, "DELFT", "VWO lj 4-6", 5, None),
        (6, 2022, "DELFT", "VWO lj 4-6", 6, 3),
    ]
    found = {tuple(r) for r in E.grade_progression(secondary_rows(spark, rows)).collect()}
    assert found == {
        (2020, "Delft", "HAVO", 4, 20, 15, 0.75),
        (2021, "Delft", "HAVO", 5, 15, None, None),
        (2022, "Delft", "HAVO", 5, 99, None, None),
        (2021, "Delft", "VWO", 5, 0, 3, None),
        (2022, "Delft", "VWO", 6, 3, None, None),
    }


def test_latest_registration_places_a_school(spark):
    rows = [
        (1, 2020, "DELFT", "HAVO lj 4-5", 4, 10),
        (2, 2020, "GOUDA", "VWO lj 4-6", 4, 5),
        (3, 2020, "HOORN", "VWO lj 4-6", 4, 2),
        (4, 2020, "EDE", None, 4, 1),
    ]
    schema = "registratie_id bigint, brinvestigingsnummer string, plaatsnaam string, gemeentenummer bigint"
    register = [(1, "01AA00", "DELFT", 7), (2, "01AA00", "DELFT", 8), (3, "01AA00", "GOUDA", 9), (4, "01AA00", "GOUDA", None), (5, None, "HOORN", 3)]
    found = E.secondary_by_code(secondary_rows(spark, rows), spark.createDataFrame(register, schema))
    assert {(r.municipality_code, r.havo, r.vwo) for r in found.collect()} == {(8, 10, 0), (None, 0, 7)}
    assert sum(r.havo + r.vwo for r in E.enrollment_secondary(secondary_rows(spark, rows)).collect()) == 17


def test_provisional_figures_meet_the_newest_final_one(spark):
    files = {
        "a/2022.csv": spending_file("t", ["k", "r"], [["2020*", "Delft", "laag", "1,5", "7,0"], ["2021*", "Delft", "laag", "2,0", "8,0"]]),
        "a/2023.csv": spending_file("t", ["k", "r"], [["2020", "Delft", "laag", "2,0", None]]),
        "a/2024.csv": spending_file("t", ["k", "r"], [["2020", "Delft", "laag", "2,5", "6,5"], ["2020*", "Ede", "laag", "1,0", "1,0"]]),
    }
    modified = {path: datetime(int(path[2:6]), 1, 1, tzinfo=timezone.utc) for path in files}
    found = [tuple(r) for r in provisional_revisions(report_lines(spark, files, modified)).collect()]
    assert found == [("a/2022.csv", 7, 2020, "Delft", "laag", 1.5, 2.5, 1.0, 7.0, 6.5, -0.5)]


def test_profile_series_are_numbered_per_municipality(spark):
    schema = (
        "year int, municipality string, primary_total bigint, secondary_total bigint, mbo_total bigint, hbo bigint, "
        "wo bigint, education_expenses decimal(18,3), child_poverty_rate double"
    )
    rest = [None] * 6
    rows = [(None, "Ede", 1, *rest), (2021, "Ede", None, *rest), (2021, "Ede", 4, *rest), (2020, "Delft", 2, *rest), (2020, None, 9, *rest)]
    panel = spark.createDataFrame(rows, schema)
    ede = [("Ede", 1, 2021, 4), ("Ede", 2, 2021, None), ("Ede", 3, None, 1)]
    assert sorted(tuple(r)[:4] for r in municipality_reports(panel, ["Ede", "Ede", "Nowhere"]).collect()) == ede
    assert sorted(tuple(r)[:4] for r in municipality_reports(panel).collect()) == [("Delft", 1, 2020, 2), *ede]


def test_a_second_write_leaves_earlier_results_readable(spark, scratch_dir):
    first = write_table(spark, spark.range(3), f"{scratch_dir}/table")
    second = write_table(spark, spark.range(5), f"{scratch_dir}/table")
    assert (first.count(), second.count()) == (3, 5)
