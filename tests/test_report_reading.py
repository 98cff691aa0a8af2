"""Reading report files: layout, cell splitting, missing markers and strict numbers."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from statpanel.functions.cells import split_cells, unquote
from statpanel.functions.numbers import parse_decimal_comma, parse_flagged_year, parse_money
from statpanel.plans import poverty as PV
from statpanel.sources.reports import POVERTY, SPENDING, body_rows, report_headers
from tests.lines import report_lines, spending_file


def test_split_cells_handles_quotes_separators_and_empty_cells(spark):
    line = '"a;b";"say ""hi""";;.;"";plain'
    got = spark.range(1).select(split_cells(F.lit(line)).alias("c")).first().c
    assert got == ["a;b", 'say "hi"', "", ".", "", "plain"]


def test_unquote_keeps_unbalanced_text(spark):
    got = spark.range(1).select(unquote(F.lit('"')).alias("c")).first().c
    assert got == '"'


def test_body_rows_drop_preamble_headers_footer_and_empty_lines(spark):
    lines = spending_file("Invented title", ["1.1 Wages"], [["A", "Begroting", "4.1 x", "1"], ["B", "Begroting", "4.2 y", "."]])
    lines.insert(7, "")  # an empty line inside the body is skipped
    df = report_lines(spark, {"iv3/2020/Gemeenten_2020_a.csv": [line + "\r" for line in lines]})
    rows = body_rows(df, SPENDING).orderBy("line_number").collect()
    assert [r.cells for r in rows] == [["A", "Begroting", "4.1 x", "1"], ["B", "Begroting", "4.2 y", None]]
    assert [r.line_number for r in rows] == [7, 9]


def test_missing_markers_depend_on_dataset(spark):
    poverty = [
        "\ufeff\"title\"", '"sub"', '""', '"unit"',
        '"";"";"";"Minderjarige kinderen";"Minderjarige kinderen relatief"',
        '"Perioden";"Regio\'s";"Inkomensgrens huishouden";"x 1 000";"%"',
        '"2022*";"Aa";"Inkomen tot lage-inkomensgrens";"NA";"."',
        '"Bron"',
    ]
    df = report_lines(spark, {"stat/Laag_en_langdurig_laag_inkomen_x.csv": poverty})
    cells = body_rows(df, POVERTY).first().cells
    assert cells == ["2022*", "Aa", "Inkomen tot lage-inkomensgrens", None, "."]


def test_headers_name_the_key_positions(spark):
    lines = spending_file("t", ["1.1 Wages", "3.8 Goods"], [["A", "Begroting", "4.1", "1", "2"]])
    df = report_lines(spark, {"iv3/2020/Gemeenten_2020_a.csv": lines})
    got = [(r.position, r.raw_name, r.name) for r in report_headers(df, SPENDING).orderBy("position").collect()]
    assert got[:3] == [(0, "", "municipality"), (1, "", "report_type"), (2, "Categorie", "task")]
    assert got[3:] == [(3, "1.1 Wages", "1.1 Wages"), (4, "3.8 Goods", "3.8 Goods")]


def test_filter_on_a_parsed_value_never_parses_the_footer(spark):
    poverty = [
        '"title"', '"sub"', '""', '"unit"',
        '"";"";"";"Minderjarige kinderen";"Minderjarige kinderen relatief"',
        '"Perioden";"Regio\'s";"Inkomensgrens huishouden";"x 1 000";"%"',
        '"2021";"Aa";"Inkomen tot lage-inkomensgrens";"1,5";"7,25"',
        '"Bron: a footer that is not a year"',
    ]
    df = report_lines(spark, {"stat/Laag_en_langdurig_laag_inkomen_x.csv": poverty})
    rows = PV.poverty_detail(df).where(F.col("year").isNotNull()).collect()
    assert [(r.year, r.children, r.child_poverty_rate) for r in rows] == [(2021, 1.5, 7.25)]


def test_numbers_parse_strictly(spark):
    row = spark.range(1).select(
        parse_flagged_year(F.lit("2022*")).alias("year"),
        parse_decimal_comma(F.lit("12,5")).alias("rate"),
        parse_money(F.lit("-7")).alias("money"),
        parse_money(F.lit(None).cast("string")).alias("missing"),
    ).first()
    assert (row.year, row.rate, str(row.money), row.missing) == (2022, 12.5, "-7.000", None)
    with pytest.raises(PySparkException):
        spark.range(1).select(parse_decimal_comma(F.lit("1.234,5"))).collect()
    with pytest.raises(PySparkException):
        spark.range(1).select(parse_money(F.lit("12 k"))).collect()


def test_parse_errors_are_quarantined(spark):
    from statpanel.plans import files as FL

    # Made-up report lines with bad cells: text in an amount, a thousands
    # separator, a '.' in a poverty rate, and a row wider than its header.
    spending = report_lines(
        spark,
        {
            "iv3/Gemeenten_2020_a.csv": spending_file(
                "t",
                ["1.1 Wages", "3.8 Goods"],
                [["Aa", "Begroting", "4.1", "12 k", "1"], ["Bb", "Begroting", "4.1", "1.234,5", "."],
                 ["Cc", "Begroting", "4.1", "1", "2", "3"]],
            )
        },
    )
    poverty = report_lines(
        spark,
        {
            "stat/Laag_en_langdurig_laag_inkomen_x.csv": [
                '"t"', '"s"', '""', '"u"',
                '"";"";"";"Minderjarige kinderen";"Minderjarige kinderen relatief"',
                '"Perioden";"Regio\'s";"Inkomensgrens huishouden";"x 1 000";"%"',
                '"2022*";"Aa";"Inkomen tot lage-inkomensgrens";"1,5";"."',
                '"Bron"',
            ]
        },
    )
    errors = FL.parse_errors({"spending": spending, "poverty": poverty})
    got = sorted((r.dataset, r.line_number, r.position, r.value, r.reason) for r in errors.collect())
    assert got == [
        ("poverty", 7, 4, ".", "not_a_number"),
        ("spending", 7, 3, "12 k", "not_a_number"),
        ("spending", 8, 3, "1.234,5", "not_a_number"),
        ("spending", 9, None, None, "width"),
    ]
    clean = FL.rows_without_errors(spending, "spending", errors)
    assert clean.count() == spending.count() - 3
