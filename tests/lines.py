"""Build small report-lines tables from text, as the jobs receive them."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

LINE_SCHEMA = "path string, line_number int, line string, file_modified timestamp"


def report_lines(spark: SparkSession, files: dict[str, list[str]], modified: dict[str, datetime] | None = None) -> DataFrame:
    """One row per line of each file: path, 1-based line number, raw text, modification time."""
    rows = []
    for path, lines in files.items():
        when = (modified or {}).get(path, datetime(2024, 1, 1, tzinfo=timezone.utc))
        for i, line in enumerate(lines, start=1):
            rows.append((path, i, line, when))
    return spark.createDataFrame(rows, LINE_SCHEMA)


def spending_file(title: str, categories: list[str], body: list[list[str]]) -> list[str]:
    """A spending report: four preamble lines, two header rows, body rows, one footer line."""

    def row(cells):
        return ";".join('"' + c.replace('"', '""') + '"' if c is not None else "" for c in cells)

    return [
        "\ufeff" + row([title]),
        row(["Bedragen x 1000 euro"]),
        row([""]),
        row(["Invented note"]),
        row(["", "", "Categorie", *categories]),
        row(["Gemeenten", "Verslagsoort", "Taakveld/balanspost", *["1000 euro"] * len(categories)]),
        *[row(r) for r in body],
        row(["Bron: invented footer"]),
    ]
