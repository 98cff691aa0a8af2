"""File-level views of the three report datasets: body rows, headers, inventory, parse errors."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statpanel.functions.numbers import decimal_comma, is_plain_number
from statpanel.sources.reports import (
    LAYOUTS,
    body_rows,
    file_inventory,
    file_name,
    report_headers,
)


def _union(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def all_body_rows(lines: Mapping[str, DataFrame]) -> DataFrame:
    """Body rows of every dataset: dataset, path, line_number, cells."""
    return _union(
        [body_rows(df, LAYOUTS[name]).select("dataset", "path", "line_number", "cells") for name, df in lines.items()]
    )


def all_report_headers(lines: Mapping[str, DataFrame]) -> DataFrame:
    """Declared column names of every file, by position."""
    return _union([report_headers(df, LAYOUTS[name]) for name, df in lines.items()])


def all_file_inventory(lines: Mapping[str, DataFrame]) -> DataFrame:
    """Audit facts for every report file."""
    return _union([file_inventory(df, LAYOUTS[name]) for name, df in lines.items()])


def file_by_prefix(lines: DataFrame, prefix: str) -> DataFrame:
    """The file a dataset prefix resolves to: the smallest matching path; no match fails the job."""
    matching = lines.where(file_name(F.col("path")).startswith(prefix))
    found = matching.agg(F.min("path").alias("path"), F.count_distinct("path").alias("matches"))
    return found.select(
        F.lit(prefix).alias("prefix"),
        F.when(F.col("matches") > 0, F.col("path"))
        .otherwise(F.raise_error(F.lit(f"no file matches prefix '{prefix}'")).cast("string"))
        .alias("path"),
        "matches",
    )


# Which cell positions hold numbers, per dataset.
_MEASURE_POSITIONS = {
    "spending": lambda pos: pos >= 3,
    "regional": lambda pos: (pos == 0) | (pos >= 2),
    "poverty": lambda pos: pos.isin(0, 3, 4),
}


def _edited(dataset: str, pos, value):
    if dataset == "poverty":
        return F.when(pos == 0, F.replace(value, F.lit("*"), F.lit(""))).otherwise(decimal_comma(value))
    return value


def parse_errors(lines: Mapping[str, DataFrame]) -> DataFrame:
    """Body cells the strict numeric parse rejects, and rows whose width differs from the header."""
    frames = []
    for name, df in lines.items():
        layout = LAYOUTS[name]
        body = body_rows(df, layout)
        width = body.where(F.size("cells") != F.size("header_cells")).select(
            "dataset",
            "path",
            "line_number",
            F.lit(None).cast("int").alias("position"),
            F.lit(None).cast("string").alias("value"),
            F.lit("width").alias("reason"),
        )
        cells = body.select("dataset", "path", "line_number", F.posexplode("cells").alias("position", "value"))
        measure = _MEASURE_POSITIONS[name](F.col("position"))
        bad = cells.where(
            measure & F.col("value").isNotNull() & ~is_plain_number(_edited(name, F.col("position"), F.col("value")))
        ).select(
            "dataset",
            "path",
            "line_number",
            F.col("position").cast("int").alias("position"),
            "value",
            F.lit("not_a_number").alias("reason"),
        )
        frames += [bad, width]
    return _union(frames)


def rows_without_errors(lines: DataFrame, dataset: str, errors: DataFrame) -> DataFrame:
    """The lines of ``dataset`` minus the body lines that have a parse error."""
    bad_lines = errors.where(F.col("dataset") == F.lit(dataset)).select("path", "line_number").distinct()
    return lines.join(bad_lines, ["path", "line_number"], "left_anti")
