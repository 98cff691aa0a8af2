"""Reading real files: report files into lines tables, and CSV exports into typed tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from statpanel.functions.cells import clean_line
from statpanel.sources.reports import read_report_lines
from statpanel.sources.tables import read_table


def test_report_files_round_trip_with_exact_line_numbers(spark, data_root, scratch_dir):
    """Lines written to files come back with the same numbers, even when a file spans many splits."""
    source = read_table(spark, os.path.join(data_root, "sf0.001"), "spending_report_lines").collect()
    files: dict[str, list[tuple[int, str]]] = {}
    for row in source:
        files.setdefault(row.path, []).append((row.line_number, row.line))
    for path, lines in files.items():
        target = os.path.join(scratch_dir, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as out:
            for _, line in sorted(lines):
                out.write(line.rstrip("\r") + "\r\n")
    # A made-up non-report file in the tree must be ignored by the name filter.
    with open(os.path.join(scratch_dir, "notes.txt"), "w") as out:
        out.write("not a report\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        read = read_report_lines(spark, scratch_dir, "Gemeenten_*.csv")
        got = {
            (r.path.split(scratch_dir.rstrip("/") + "/", 1)[1], r.line_number, r.text)
            for r in read.select("path", "line_number", clean_line(F.col("line")).alias("text")).collect()
        }
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    expected = {(path, n, line.lstrip("\ufeff").rstrip("\r")) for path, lines in files.items() for n, line in lines}
    got = {(p, n, t.lstrip("\ufeff")) for p, n, t in got}
    assert got == expected
