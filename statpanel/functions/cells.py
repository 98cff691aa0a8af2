"""Column expressions that turn one raw report line into its list of cells.

Everything here is a native Spark expression (regex, higher-order array
functions), so parsing runs inside whole-stage code generation on the
executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that the statistical exports treat as missing by default
# (the default missing-value markers of the pandas CSV reader).
DEFAULT_NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The statistics office writes '.' for a suppressed or unknown figure.
DOT_MARKER = "."

# Stands for a separator outside quotes while a line is split; it occurs in no text.
_SEPARATOR = "\x1f"


def clean_line(line: Column) -> Column:
    """Drop a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), "\r$", "")


def split_cells(line: Column) -> Column:
    """Split a cleaned ';'-separated line into unquoted cell texts (array<string>).

    Between quotes, which are every second part of the line when it is cut at
    its quotes, ';' does not separate. After an unclosed quote the rest of the
    line is one cell, so no text is lost.
    """
    parts = F.transform(
        F.split(line, '"', -1), lambda part, k: F.when(k % 2 == 0, F.replace(part, F.lit(";"), F.lit(_SEPARATOR))).otherwise(part)
    )
    return F.transform(F.split(F.array_join(parts, '"'), _SEPARATOR, -1), unquote)


def unquote(cell: Column) -> Column:
    """Remove enclosing double quotes and undouble inner quotes."""
    quoted = cell.startswith('"') & cell.endswith('"') & (F.length(cell) >= 2)
    body = cell.substr(F.lit(2), F.length(cell) - 2)
    return F.when(quoted, F.replace(body, F.lit('""'), F.lit('"'))).otherwise(cell)


def null_markers(cells: Column, markers: tuple[str, ...]) -> Column:
    """Replace every cell equal to one of ``markers`` by null."""
    marker_array = F.array(*[F.lit(m) for m in markers])
    return F.transform(cells, lambda c: F.when(F.array_contains(marker_array, c), F.lit(None)).otherwise(c))
