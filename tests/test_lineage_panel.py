"""The panel by current municipality, its analyses, the knowledge graph and the datasheet, on made-up rows."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from statpanel.plans import lineage_panel as LP
from statpanel.plans.datasheet import datasheet, report_values, table_values
from statpanel.sources.reports import SPENDING
from tests.lines import report_lines, spending_file
from tests.test_datasets import CODES, PRIMARY, secondary_rows

LOCATIONS = "registratie_id bigint, brinvestigingsnummer string, plaatsnaam string, gemeentenummer bigint"


@pytest.fixture(scope="module")
def codes(spark):
    # Oud was renamed and then merged into Nieuw; the code 3 stayed behind under its old name.
    rows = [(1, "Oud", 2015), (2, "Oud", 2018), (2, "Nieuw", 2020), (3, "Nieuw", 2016), (500, "Utrecht", 2020), (7, "Leeg", 2020)]
    return spark.createDataFrame([(c, n, y, "P", f"Provincie {c}", None, None) for c, n, y in rows], CODES)


def placed(codes, *facts):
    return LP.place_facts(LP.stack_facts(*facts), codes)


def all_facts(spark, codes):
    primary = [
        (2020, "01AA", "00", "School", 1, "OUD", "Bo", 4, 10),
        (2020, "01AA", "00", "School", 1, "OUD", "Bo", 4, 10),  # delivered twice
        (2020, "01AA", "01", "School", 3, "NIEUW", "Bo", 4, -1),  # suppressed
        (2020, "01AA", "02", "School", 2, "NIEUW", "Bo", 5, 5),
        (2020, "01AA", "03", "School", 99, "ERGENS", "Bo", 5, 8),  # unknown code
        (2020, "01AA", "04", "School", None, None, "Bo", 5, 9),
    ]
    secondary = [(1, 2020, "OUD", "HAVO lj 4-5", 4, 20), (2, 2020, "OUD", "HAVO lj 4-5", 4, 20), (3, 2021, "DORP", "VWO lj 4-6", 4, 6)]
    locations = spark.createDataFrame([(1, "01AA00", "OUD", 3)], LOCATIONS)
    regional = spark.createDataFrame(
        [(2020, "Oud", 1, 2, 3, None), (2020, "Oud", 1, 2, 3, None), (2020, "Nieuw", 4, None, 5, None), (None, "Nieuw", 1, 1, 1, 1)],
        "year int, municipality string, mbo1 bigint, mbo2 bigint, hbo bigint, wo bigint",
    )
    rates = spark.createDataFrame(
        [(2020, "Oud", 5.0), (2020, "Nieuw", 7.5), (2020, "Utrecht (gemeente)", 9.0), (2022, "utrecht", 1.0)],
        "year int, municipality string, child_poverty_rate double",
    )
    spending = spark.createDataFrame(
        [(2020, "Nieuw", "Begroting", Decimal("1.5")), (2020, "Nieuw", "Begroting", Decimal("2")), (2020, "Nieuw", "Jaarrekening", Decimal("9"))],
        "year int, municipality string, report_type string, total decimal(18,3)",
    )
    return placed(
        codes,
        LP.primary_facts(spark.createDataFrame(primary, PRIMARY)),
        LP.secondary_facts(secondary_rows(spark, secondary), locations),
        LP.named_facts("regional", regional),
        LP.budget_facts(spending),
        LP.named_facts("poverty", rates),
    )


def test_facts_of_dissolved_codes_and_old_names_meet(spark, codes):
    facts = all_facts(spark, codes)
    rows = {(r.year, r.current_code): r for r in LP.clean_panel(facts, codes).collect()}
    assert set(rows) == {(2020, 2), (2020, 500)}
    merged = rows[2020, 2]
    assert (merged.municipality, merged.primary_total, merged.havo, merged.vwo) == ("Nieuw", 15, 20, 0)
    assert (merged.mbo1, merged.mbo2, merged.mbo_total, merged.hbo, merged.wo) == (5, 2, 7, 8, None)
    assert (merged.secondary_total, merged.total_enrollment) == (20, 50)
    assert (merged.education_expenses, merged.child_poverty_rate) == (Decimal("3.500"), 7.5)
    city = rows[2020, 500]
    assert (city.municipality, city.total_enrollment, city.havo, city.child_poverty_rate) == ("Utrecht (gemeente)", None, None, 9.0)


def test_facts_that_fit_nowhere_are_set_apart(spark, codes):
    apart = LP.unplaced_facts(all_facts(spark, codes)).collect()
    found = {(r.source, r.year, r.municipality_code, r.municipality) for r in apart}
    assert found == {
        ("primary", 2020, 99, None),
        ("primary", 2020, None, None),
        ("secondary", 2021, None, "DORP"),
        ("regional", None, None, "Nieuw"),
        ("poverty", 2022, None, "utrecht"),
    }
    assert len(apart) == len(found)


def test_a_town_that_only_sends_pupils(spark, codes):
    schools = secondary_rows(spark, [(1, 2020, "OUD", "HAVO lj 4-5", 4, 30), (2, 2021, "OUD", "HAVO lj 4-5", 4, 3)])
    locations = spark.createDataFrame([(1, "01AA00", "OUD", 1)], LOCATIONS)
    homes = [(2020, "Nieuw", 10), (2020, "Nieuw", 10), (2020, "Oud", 5), (2020, "Leeg", 15), (2021, "Nieuw", 0)]
    residents = spark.createDataFrame(homes, "year int, municipality string, resident_pupils bigint")
    facts = placed(codes, LP.named_facts("regional", residents), LP.secondary_facts(schools, locations))
    # Leeg has no school, so it has no count of attending pupils and no row.
    found = sorted(tuple(r) for r in LP.secondary_commuter_balance(facts, codes).collect())
    assert found == [(2020, 2, "Nieuw", 15, 30, 15, 2.0), (2021, 2, "Nieuw", 0, 3, 3, None)]


def panel_rows(spark, rows):
    schema = (
        "year int, current_code bigint, child_poverty_rate double, education_expenses decimal(18,3), total_enrollment bigint, "
        "praktijk bigint, havo_vwo bigint, vmbo bigint, havo bigint, vwo bigint"
    )
    return spark.createDataFrame(rows, schema)


def test_groups_by_child_poverty(spark):
    rows = [(2020, k, 5.0 if k < 8 else 9.0, Decimal(k), 10, None, 0, k, 0, 1) for k in range(1, 12)]
    rows += [(2020, 50, None, Decimal(1), 1, 1, 1, 1, 1, 1)]  # no rate: in no group
    rows += [(2021, 1, 3.0, None, 10, None, None, None, None, None), (2021, 2, 4.0, Decimal(2), 0, 0, 0, 0, 0, 0), (2021, 3, 4.0, None, None, 1, 1, 1, 1, 0)]
    found = {(r.year, r.poverty_group): r for r in LP.poverty_group_outcomes(panel_rows(spark, rows)).collect()}
    # Eleven municipalities; equal rates are ordered by code, so the first group holds the codes 1 to 3.
    assert [found[2020, g].municipalities for g in range(1, 6)] == [3, 2, 2, 2, 2]
    first = found[2020, 1]
    assert (first.min_rate, first.max_rate, first.euros_per_pupil) == (5.0, 5.0, 200.0)
    assert (first.vmbo_share, first.vwo_share, first.praktijk_share) == (6 / 9, 3 / 9, 0.0)
    assert {g for y, g in found if y == 2021} == {1, 2, 4}
    assert found[2021, 1].euros_per_pupil is None and found[2021, 1].vmbo_share is None
    assert found[2021, 2].euros_per_pupil is None and found[2021, 4].vmbo_share == 0.25


def test_triples_are_distinct_and_whole(spark, codes):
    facts = all_facts(spark, codes)
    schools = secondary_rows(spark, [(1, 2020, "OUD", None, None, 1), (2, 2021, "OUD", "x", 1, 2), (3, 2021, None, "x", 1, 2)])
    locations = spark.createDataFrame([(1, "01AA00", "OUD", 3)], LOCATIONS)
    graph = LP.knowledge_graph(LP.clean_panel(facts, codes), schools, locations, codes).collect()
    triples = {tuple(r) for r in graph}
    assert len(triples) == len(graph)
    assert {t for t in triples if t[0].startswith("school")} == {
        ("school:01AA00", "run_by", "board:B1", None),
        ("school:01AA00", "in_municipality", "municipality:2", None),
    }
    assert {t[2] for t in triples if t[1] == "name"} == {"Nieuw", "Utrecht (gemeente)", "Leeg"}
    assert ("municipality:2", "in_province", "province:Provincie 2", None) in triples
    assert {t for t in triples if t[0] == "observation:500:2020"} == {
        ("observation:500:2020", "of", "municipality:500", None),
        ("observation:500:2020", "year", None, 2020.0),
        ("observation:500:2020", "child_poverty_rate", None, 9.0),
    }


def test_datasheet_counts_ties_nulls_and_short_rows(spark):
    table = spark.createDataFrame([(1, "b", None), (2, "a", None), (2, "B", None), (None, "a", None), (10, "b", None)], "n int, t string, e string")
    found = {r.column: tuple(r)[2:] for r in datasheet(table_values("x", table)).collect()}
    assert found == {"n": (5, 1, 3, "2", 2), "t": (5, 0, 3, "a", 2), "e": (5, 5, 0, None, 0)}
    body = [["Aa", "Begroting", "4.1", "1"], ["Aa", "Begroting", "4.1", "1", ".", "beyond"]]
    files = {"a.csv": spending_file("t", ["Lonen", "Rente"], body), "b.csv": spending_file("t", ["Rente"], [["Bb", "Begroting", None, "3"]])}
    found = {r.column: tuple(r)[2:] for r in datasheet(report_values(SPENDING, report_lines(spark, files))).collect()}
    assert found["Lonen"] == (2, 0, 1, "1", 2)
    assert found["Rente"] == (3, 2, 1, "3", 1)
    assert found["municipality"] == (3, 0, 2, "Aa", 2)
    assert found["task"] == (3, 1, 1, "4.1", 2)
    assert set(found) == {"municipality", "report_type", "task", "Lonen", "Rente"}


def test_datasheet_deals_out_long_columns_of_different_values(spark, monkeypatch):
    monkeypatch.setattr("statpanel.plans.datasheet.VALUES_IN_PART", 100, raising=False)
    table = spark.range(1000).coalesce(1).selectExpr("id", "id % 3 as few")
    values = table_values("x", table)
    ids = values.where("column = 'id'").groupBy(F.spark_partition_id()).count()
    assert max(r["count"] for r in ids.collect()) < 200
    found = {r.column: tuple(r)[2:] for r in datasheet(values).collect()}
    assert found == {"id": (1000, 0, 1000, "0", 1), "few": (1000, 0, 3, "0", 334)}
