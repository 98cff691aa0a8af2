"""Dataset plans over small hand-made inputs with the awkward cases each one must keep."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from statpanel.operators.joins import align_panels, join_full_outer
from statpanel.plans import enrollment as E
from statpanel.plans import panel as P
from statpanel.plans import spending as S
from statpanel.plans.reports import report_enrollment_matrix
from tests.lines import report_lines, spending_file

PRIMARY = (
    "peiljaar int, brin_nummer string, vestigingsnummer string, instellingsnaam_vestiging string, "
    "gemeentenummer bigint, gemeentenaam string, soort_po string, leeftijd int, aantal_leerlingen bigint"
)
CODES = (
    "gemeente_code bigint, gemeente_name string, jaar int, provincie_code string, provincie_name string, "
    "geo_point_2d string, geo_shape string"
)
SECONDARY_COLUMNS = (
    "_id", "schooljaar", "bevoegd_gezag", "naam_bevoegd_gezag", "denominatie_bg", "brin_nummer",
    "vestigingsnummer", "brinvestigingsnummer", "instellingsnaam_vestiging", "plaatsnaam_vestiging",
    "provincie_vestiging", "denominatie_vestiging", "indicatie_vo_vavo", "onderwijstype_vo_en_leer_of_verblijfsjaar",
    "vmbo_sector", "afdeling", "leerjaar", "aantal_leerlingen",
)
SECONDARY = ", ".join(
    f"{c} {'bigint' if c in ('_id', 'aantal_leerlingen') else 'int' if c in ('schooljaar', 'leerjaar') else 'string'}"
    for c in SECONDARY_COLUMNS
)


def secondary_rows(spark, rows):
    """rows: (id, year, place, label, grade, pupils); other columns are filler."""
    full = [
        (i, y, "B1", "Board", "x", "01AA", "00", "01AA00", "School", place, "UTRECHT", "x", "VO", label, "", "", g, n)
        for i, y, place, label, g, n in rows
    ]
    return spark.createDataFrame(full, SECONDARY)


def spending(spark, files):
    return report_lines(spark, files)


def test_spending_totals_and_subtotals(spark):
    files = {
        "iv3/2020/Gemeenten_2020_a.csv": spending_file(
            "t",
            ["1.1 Wages", "3.8 Goods"],
            [
                ["Aa", "Begroting", "4.1 x", "100", "20"],
                ["Aa", "Begroting", "4.1 x", "100", "20"],  # repeated detail rows stay separate
                ["Aa", "Begroting", None, ".", "5"],  # a null task still counts in the subtotal
                ["Aa", "Jaarrekening", "4.1 x", "90", "."],
                ["Bb", "Begroting", "4.1 x", ".", "."],  # all missing: total 0, and present
                [None, "Begroting", "4.2 y", "1", "1"],  # no municipality: detail only
            ],
        ),
        "iv3/herzien/Gemeenten_2020_herzien.csv": spending_file(
            "t", ["3.8 Goods", "1.1 Wages"], [["Aa", "Begroting", "4.3 z", "-3", "1"]]
        ),
    }
    detail = S.expenses_detail(spending(spark, files))
    rows = {(r.municipality, r.report_type, r.task): r for r in detail.where("task = '4.T TOTAL'").collect()}
    assert rows[("Aa", "Begroting", "4.T TOTAL")].total == Decimal("243.000")
    assert rows[("Aa", "Jaarrekening", "4.T TOTAL")].total == Decimal("90.000")
    assert rows[("Bb", "Begroting", "4.T TOTAL")].total == Decimal("0.000")
    assert rows[("Aa", "Begroting", "4.T TOTAL")].amounts is None
    assert len(rows) == 3
    assert detail.where("task <> '4.T TOTAL' or task is null").count() == 7
    revised = detail.where("task = '4.3 z'").first()
    assert revised.amounts == {"3.8 Goods": Decimal("-3.000"), "1.1 Wages": Decimal("1.000")}
    budget = {(r.year, r.municipality): r.total for r in S.expenses_budget_totals(spending(spark, files)).collect()}
    assert budget == {(2020, "Aa"): Decimal("243.000"), (2020, "Bb"): Decimal("0.000")}


def test_spending_file_without_year_fails(spark):
    files = {"iv3/Gemeenten_latest.csv": spending_file("t", ["1.1 Wages"], [["Aa", "Begroting", "4.1", "1"]])}
    with pytest.raises(PySparkException):
        S.expenses_totals(spending(spark, files)).collect()


def test_spending_bad_amount_fails(spark):
    files = {"iv3/Gemeenten_2021_a.csv": spending_file("t", ["1.1 Wages"], [["Aa", "Begroting", "4.1", "1.234,5"]])}
    with pytest.raises(PySparkException):
        S.expenses_totals(spending(spark, files)).collect()


def test_primary_is_summed_per_code_then_named(spark):
    primary = spark.createDataFrame(
        [
            (2020, "01AA", "00", "s", 344, "UTRECHT", "bo", 5, 10),
            (2020, "01AA", "00", "s", 344, "UTRECHT", "bo", 6, -1),  # suppressed counts as 0
            (2020, "02BB", "00", "s", 7, "X", "bo", 5, 4),
            (2020, "03CC", "00", "s", 8, "X", "bo", 5, 6),
            (2020, "04DD", "00", "s", None, "X", "bo", 5, 99),  # null code: not placed
            (2020, "05EE", "00", "s", 999, "X", "bo", 5, 99),  # unknown code: not placed
        ],
        PRIMARY,
    )
    codes = spark.createDataFrame(
        [
            (344, "Utrecht", 2020, "p", "P", "", ""),
            (7, "Twee", 2020, "p", "P", "", ""),
            (7, "Twee", 2019, "p", "P", "", ""),  # repeated code: repeated output row
            (8, "Twee", 2020, "p", "P", "", ""),  # second code with the same name: its own row
        ],
        CODES,
    )
    got = sorted(tuple(r) for r in E.enrollment_primary(primary, codes).collect())
    assert got == [(2020, "Twee", 4), (2020, "Twee", 4), (2020, "Twee", 6), (2020, "Utrecht (gemeente)", 10)]


def test_secondary_pivot_rules(spark):
    df = secondary_rows(
        spark,
        [
            (1, 2020, "UTRECHT", "VMBO BL lj 3-4", 3, 10),
            (2, 2020, "UTRECHT", "HAVO lj 4-5", 4, None),  # null pupils count as 0
            (3, 2020, "UTRECHT", "VAVO lj 1", 1, 7),  # an unlisted track goes to other_tracks
            (4, 2020, "UTRECHT", "HAVO lj 4-5", None, 50),  # null grade: row dropped
            (5, 2020, None, "HAVO lj 4-5", 4, 50),  # null place: row dropped
            (6, 2020, "DEN HELDER", "VO lj", 1, 50),  # no track: row dropped
            (7, 2020, "DEN HELDER", "vwo lj 4", 4, 2),  # lower-case vwo is not VWO
        ],
    )
    got = {r.municipality: tuple(r)[2:] for r in E.enrollment_secondary(df).collect()}
    assert got == {"Utrecht (gemeente)": (0, 0, 10, 0, 0, 7), "Den helder": (0, 0, 0, 0, 0, 2)}
    split = E.enrollment_secondary_split(df).where("municipality = 'Utrecht (gemeente)'").first()
    assert (split.vmbo, split.vmbo_bl, split.vmbo_all) == (0, 10, 10)


def test_full_outer_join_matches_null_keys_and_multiplies_repeats(spark):
    left = spark.createDataFrame([(2020, None, 1), (2020, "A", 2), (2020, "A", 3)], "year int, municipality string, a int")
    right = spark.createDataFrame([(2020, None, 10), (2020, "A", 20), (2021, "B", 30)], "year int, municipality string, b int")
    got = sorted(join_full_outer(left, right, ["year", "municipality"]).collect(), key=lambda r: (r.year, r.municipality or "", r.a or 0))
    assert [tuple(r) for r in got] == [(2020, None, 1, 10), (2020, "A", 2, 20), (2020, "A", 3, 20), (2021, "B", None, 30)]
    third = spark.createDataFrame(
        [(2020, "A", 5, None), (2020, "A", None, None), (None, "B", 6, 1), (2020, None, 7, 1), (None, None, 8, 1)],
        "year int, municipality string, c int, d int",
    )
    keys = ["year", "municipality"]
    aligned = align_panels([left.union(left), right, third, right.withColumnRenamed("b", "e")], keys)
    chain = join_full_outer(join_full_outer(left.union(left), right, keys), third, keys)
    chain = join_full_outer(chain, right.withColumnRenamed("b", "e"), keys)
    assert aligned.columns == chain.columns
    assert sorted(map(tuple, aligned.collect()), key=str) == sorted(map(tuple, chain.collect()), key=str)


def test_enrollment_matrix_adds_codes_with_equal_pupils(spark):
    schools = [(2020, "01AA", "00", "School", code, "X", "Bo", 4, 30) for code in (363, 364)]
    codes = [(363, "Amsterdam", 2020), (363, "Amsterdam", 2021), (364, "Amsterdam", 2015), (772, "Eindhoven", 2020)]
    lookup = spark.createDataFrame([(c, n, y, None, None, None, None) for c, n, y in codes], CODES)
    regional = spark.createDataFrame(
        [(2020, "Amsterdam", 1, 1, 1, 1), (2020, "Amsterdam", 1, 1, 1, 1), (2021, "Eindhoven", 2, None, None, None)],
        "year int, municipality string, mbo1 bigint, mbo2 bigint, hbo bigint, wo bigint",
    )
    primary = E.primary_by_name(spark.createDataFrame(schools, PRIMARY), lookup)
    panel = E.enrollment_panel(regional, primary, E.enrollment_secondary(secondary_rows(spark, [])))
    assert sorted(map(tuple, report_enrollment_matrix(panel).collect())) == [(2020, 64, None, None), (2021, None, 2, None)]


def test_enrollment_panel_totals(spark):
    regional = spark.createDataFrame(
        [(2020, "A", 1, 2, 3, 4), (2020, "B", 1, None, None, None)],
        "year int, municipality string, mbo1 bigint, mbo2 bigint, hbo bigint, wo bigint",
    )
    primary = spark.createDataFrame([(2020, "A", 100), (2020, "C", 5)], "year int, municipality string, primary_total bigint")
    secondary = spark.createDataFrame(
        [(2020, "A", 1, 2, 3, 4, 5, 6)],
        "year int, municipality string, praktijk bigint, havo_vwo bigint, vmbo bigint, havo bigint, vwo bigint, "
        "other_tracks bigint",
    )
    got = {r.municipality: r for r in E.enrollment_panel(regional, primary, secondary).collect()}
    assert (got["A"].total, got["A"].secondary_total, got["A"].mbo_total) == (131, 15, 3)
    assert (got["B"].total, got["B"].mbo_total, got["B"].praktijk) == (1, None, None)
    assert (got["C"].total, got["C"].secondary_total) == (5, None)


def test_complete_means_every_measure_in_one_row(spark):
    cols = ", ".join(f"{m} double" for m in P.PANEL_MEASURES)
    full = tuple(1.0 for _ in P.PANEL_MEASURES)
    gap = (None,) + full[1:]
    panel = spark.createDataFrame(
        [(2020, "A", *full), (2021, "A", *gap), (2020, "B", *gap), (2021, "B", *gap)],
        f"year int, municipality string, {cols}",
    )
    complete = P.merged_panel_complete(panel)
    assert [(r.year, r.municipality) for r in complete.collect()] == [(2020, "A")]
    assert [tuple(r) for r in P.complete_municipalities(complete).collect()] == [("A", 1, 2020, 2020)]


def test_openings_and_closings(spark):
    primary = spark.createDataFrame(
        [
            (2019, "A", "00", "s", 1, "X", "bo", 5, 1),
            (2020, "A", "00", "s", 1, "X", "bo", 5, 1),
            (2020, "A", "00", "s", 1, "X", "bo", 6, 1),  # two rows of one location in one year
            (2021, "A", "00", "s", 1, "X", "bo", 5, 1),
            (2020, "B", "00", "s", 1, "X", "bo", 5, 1),
            (2021, "C", "00", "s", 1, "X", "bo", 5, 1),
        ],
        PRIMARY,
    )
    secondary = secondary_rows(spark, [])
    got = sorted(tuple(r) for r in E.school_openings_closings(primary, secondary).collect())
    assert got == [("primary", 2019, 1, 0, 0), ("primary", 2020, 2, 1, 1), ("primary", 2021, 2, 1, 0)]


def test_budget_matrix_round_trips_to_budget_totals(spark, sf_small):
    from statpanel import jobs

    matrix = jobs.report_budget_matrix(spark, sf_small)
    long = matrix.unpivot(["municipality"], matrix.columns[1:], "year", "total").where("total is not null")
    got = sorted((int(r.year), r.municipality, r.total) for r in long.collect())
    expected = sorted(tuple(r) for r in jobs.expenses_budget_totals(spark, sf_small).collect())
    assert got == expected


def test_expense_matrix_round_trips_to_subtotals(spark, sf_small):
    from statpanel import jobs

    matrix = jobs.report_expense_matrix(spark, sf_small)
    keys = ["municipality", "report_type"]
    long = matrix.unpivot(keys, matrix.columns[2:], "year", "total").where("total is not null")
    got = sorted((int(r.year), r.municipality, r.report_type, r.total) for r in long.collect())
    expected = sorted(tuple(r) for r in jobs.expenses_totals(spark, sf_small).collect())
    assert got == expected


def test_category_wide_round_trips_to_cells(spark, sf_small):
    from statpanel import jobs

    wide = jobs.spending_category_wide(spark, sf_small)
    keys = ["year", "path", "line_number", "municipality", "report_type", "task"]
    names = [c for c in wide.columns if c not in (*keys, "total")]
    assert names == sorted(names)
    # Category names hold dots, so the unpivot quotes them.
    values = [wide[f"`{n}`"] for n in names]
    long = wide.unpivot(keys, values, "category", "amount").where("amount is not null")
    got = sorted(tuple(r) for r in long.collect())
    cells = jobs.spending_cells(spark, sf_small).where("amount is not null")
    expected = sorted(tuple(r) for r in cells.select(*keys, "category", "amount").collect())
    assert got == expected
    assert wide.count() == jobs.expenses_detail(spark, sf_small).where("amounts is not null").count()


def test_split_panel_keeps_the_merged_panel(spark, sf_small):
    from statpanel import jobs
    from statpanel.plans.panel import PANEL_COLUMNS

    # In the split panel vmbo keeps only VMBO without a learning path; vmbo_all is the whole of VMBO.
    shared = [c if c != "vmbo" else "vmbo_all" for c in PANEL_COLUMNS]
    split = jobs.merged_panel_split(spark, sf_small)
    got = sorted(split.select(*shared).collect(), key=tuple)
    expected = sorted(jobs.merged_panel(spark, sf_small).select(*PANEL_COLUMNS).collect(), key=tuple)
    assert [tuple(r) for r in got] == [tuple(r) for r in expected]
