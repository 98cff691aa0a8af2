"""Published figures with the time in which each was the latest one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statpanel.functions.numbers import parse_decimal_comma, parse_flagged_year
from statpanel.plans.spending import detail_rows
from statpanel.sources.reports import POVERTY, body_rows, cell

KEYS = ("dataset", "year", "municipality", "report_type", "item")


def published_figure_history(spending: DataFrame, poverty_releases: DataFrame) -> DataFrame:
    """Spending totals and child poverty rates with ``valid_from`` and ``valid_to``.

    A figure is valid from the time of the file that first has it until a later
    file has another one for its key; the latest has no end. Files that repeat a
    figure change nothing, nor does a file without the key. Of several rows for
    one key and time the last one counts (by path, then line). Rows without a
    year, municipality or item are left out, and so is spending without a report
    type; poverty rates have none.
    """

    def figures(rows: DataFrame, dataset: str, report_type: Column, item: Column, value: Column) -> DataFrame:
        return rows.select(
            F.lit(dataset).alias("dataset"), "year", "municipality", report_type.alias("report_type"), item.alias("item"),
            value.cast("double").alias("value"), "file_modified", "path", "line_number",
        )

    rates = body_rows(poverty_releases, POVERTY).withColumns({"year": parse_flagged_year(cell(0)), "municipality": cell(1)})
    stacked = figures(
        detail_rows(spending).where("report_type is not null"), "spending", F.col("report_type"), F.col("task"), F.col("total")
    ).unionByName(figures(rates, "poverty", F.lit(None).cast("string"), cell(2), parse_decimal_comma(cell(4))))
    known = stacked.dropna(subset=["year", "municipality", "item"])
    published = known.groupBy(*KEYS, "file_modified").agg(F.max_by("value", F.struct("path", "line_number")).alias("value"))
    in_time = Window.partitionBy(*KEYS).orderBy("file_modified")
    news = published.withColumns(
        {"first": F.row_number().over(in_time) == 1, "same": F.col("value").eqNullSafe(F.lag("value").over(in_time))}
    ).where("first or not same")
    return news.select(
        *KEYS, "value", F.col("file_modified").alias("valid_from"), F.lead("file_modified").over(in_time).alias("valid_to")
    )
