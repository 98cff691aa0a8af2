"""The datasheet: how full, how varied and how repetitive every column of every source is.

Rows are laid out as (column, value) and counted per distinct value first. Equal
values are combined before the shuffle, and the figures of a column then come from
those counts by sums and maxima that combine as well, so no column, however long,
gathers in one task. Columns in which hardly any value repeats, such as row ids,
are shuffled first and counted in parts of a fixed size: combining them earlier
would only keep all their values in memory.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statpanel.sources.reports import ReportLayout, body_rows, header_names


VALUES_IN_PART = 4_000_000


def table_values(dataset: str, table: DataFrame) -> DataFrame:
    """Each cell of a table as (dataset, column, value), with the value as text.

    Cells of columns with mostly different values are dealt out by value.
    """
    rows, *distinct = table.agg(F.count("*"), *[F.approx_count_distinct(c) for c in table.columns]).first()
    varied = [c for c, n in zip(table.columns, distinct) if rows > VALUES_IN_PART and 2 * n > rows]
    if not varied:
        return _cells(dataset, table)
    parts = 1 + rows * len(varied) // VALUES_IN_PART
    dealt = _cells(dataset, table.select(*varied)).repartition(parts, "column", "value")
    return _cells(dataset, table.drop(*varied)).union(dealt) if len(varied) < len(table.columns) else dealt


def _cells(dataset: str, table: DataFrame) -> DataFrame:
    texts = table.select(*[F.col(c).cast("string").alias(c) for c in table.columns])
    return texts.unpivot([], table.columns, "column", "value").select(F.lit(dataset).alias("dataset"), "column", "value")


def report_values(layout: ReportLayout, lines: DataFrame) -> DataFrame:
    """Each body cell of report files as (dataset, column, value), under its file's own column names.

    Cells missing at the end of a row are null; cells beyond the header are ignored.
    """
    rows = body_rows(lines, layout).select("cells", header_names(layout).alias("names"))
    cells = F.transform("names", lambda name, i: F.struct(name.alias("column"), F.get("cells", i).alias("value")))
    return rows.select(F.explode(cells).alias("cell")).select(F.lit(layout.dataset).alias("dataset"), "cell.*")


def datasheet(values: DataFrame) -> DataFrame:
    """One row per dataset and column: rows, missing, distinct_values, top_value and top_rows.

    ``top_value`` is the commonest value that is not null (ties: the smallest
    text); ``top_rows`` is how often it occurs, 0 when all are null.
    """
    counts = values.groupBy("dataset", "column", "value").agg(F.count("*").alias("n"))
    present = F.col("value").isNotNull()
    return counts.groupBy("dataset", "column").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(present, 0).otherwise(F.col("n"))).alias("missing"),
        F.count("value").alias("distinct_values"),
        F.min_by("value", F.when(present, F.struct(-F.col("n"), "value"))).alias("top_value"),
        F.coalesce(F.max(F.when(present, F.col("n"))), F.lit(0)).alias("top_rows"),
    )


def source_datasheet(tables: Mapping[str, DataFrame], reports: Mapping[ReportLayout, DataFrame]) -> DataFrame:
    """The datasheet of several tables and report datasets together."""
    values = [table_values(name, table) for name, table in tables.items()]
    values += [report_values(layout, lines) for layout, lines in reports.items()]
    everything = values[0]
    for more in values[1:]:
        everything = everything.union(more)
    return datasheet(everything)
