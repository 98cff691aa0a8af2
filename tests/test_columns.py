"""Column functions: the three row sums, track rules and name cleaning."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from statpanel.functions.cells import split_cells
from statpanel.functions.numbers import parse_count
from statpanel.functions.rowsum import row_sum_min_count, row_sum_strict, row_sum_zero
from statpanel.functions.text import capitalize_name, municipality_from_place
from statpanel.functions.tracks import classify_subtrack, classify_track


def test_three_row_sums_differ_only_in_nulls(spark):
    df = spark.createDataFrame([(2, 3), (2, None), (None, None)], "a int, b int")
    got = df.select(
        row_sum_zero("a", "b").alias("zero"),
        row_sum_min_count("a", "b").alias("min_count"),
        row_sum_strict("a", "b").alias("strict"),
    ).collect()
    assert [tuple(r) for r in got] == [(5, 5, 5), (2, 2, None), (0, None, None)]


def test_track_rules_first_match_wins(spark):
    labels = [
        ("Praktijkonderwijs alle vj", "PRAKTIJK", "PRAKTIJK"),
        ("Brugjaar 1-2", "HAVO/VWO", "HAVO/VWO"),
        ("HAVO/VWO lj 3", "HAVO/VWO", "HAVO/VWO"),
        ("VMBO BL lj 3-4", "VMBO", "VMBO BL"),
        ("HAVO lj 4-5", "HAVO", "HAVO"),
        ("VWO lj 4-6", "VWO", "VWO"),
        ("HAVO uitbesteed aan VAVO", "HAVO", "HAVO"),
        ("VAVO GL lj 1", "VAVO", "VAVO GL"),
        ("vwo lj 4", "vwo", "vwo"),
        ("ÉCOL ab", "ÉCOL", "ÉCOL"),
        ("VMBO BL lj 3-4 ", "VMBO", "VMBO BL"),
        ("VO lj 1", None, None),
        ("Brugjaar 1-2 ", None, None),
        (None, None, None),
    ]
    df = spark.createDataFrame([(label,) for label, _, _ in labels], "label string")
    got = df.select(classify_track(F.col("label")).alias("t"), classify_subtrack(F.col("label")).alias("s")).collect()
    assert [(r.t, r.s) for r in got] == [(t, s) for _, t, s in labels]


def test_capitalize_lowercases_every_later_letter(spark):
    df = spark.createDataFrame([("DEN HELDER",), ("UTRECHT",), ("'S-HERTOGENBOSCH",), ("ÉÉN",), (None,)], "p string")
    got = df.select(capitalize_name(F.col("p")).alias("c"), municipality_from_place(F.col("p")).alias("m")).collect()
    assert [r.c for r in got] == ["Den helder", "Utrecht", "'s-hertogenbosch", "Één", None]
    assert [r.m for r in got] == ["Den helder", "Utrecht (gemeente)", "'s-hertogenbosch", "Één", None]


def test_cells_keep_all_text(spark):
    # Made-up lines for the test: inner quotes, an unclosed quote, a very long quoted cell.
    long = "x;" * 10000
    lines = {
        'a;"b;c";;"d ""e"" f"': ["a", "b;c", "", 'd "e" f'],
        'Hof "De Es";5': ['Hof "De Es"', "5"],
        'a;"open;3;4': ["a", '"open;3;4'],
        f'"{long}";1': [long, "1"],
        "": [""],
    }
    got = spark.createDataFrame([(x,) for x in lines], "line string").select(split_cells(F.col("line"))).collect()
    assert [r[0] for r in got] == list(lines.values())


def test_fractions_are_no_counts(spark):
    counts = spark.createDataFrame([("12",), ("12.0",), (None,)], "text string").select(parse_count(F.col("text")))
    assert [r[0] for r in counts.collect()] == [12, 12, None]
    with pytest.raises(PySparkException):
        spark.createDataFrame([("12.5",)], "text string").select(parse_count(F.col("text"))).collect()
