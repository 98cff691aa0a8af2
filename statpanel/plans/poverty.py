"""Children in low-income households, from the income statistics report.

Each body row holds a year (provisional years carry a '*'), a municipality,
an income threshold, the number of children (thousands) and the child poverty
rate (percent), both written with a decimal comma.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statpanel.functions.numbers import parse_decimal_comma, parse_flagged_year
from statpanel.sources.reports import POVERTY, body_rows, cell

LOW_INCOME = "Inkomen tot lage-inkomensgrens"
THRESHOLD_COLUMNS = {
    "Inkomen tot lage-inkomensgrens": "rate_low",
    "Inkomen tot 120% van lage-inkomensgrens": "rate_120",
    "Langdurig tot lage-inkomensgrens": "rate_long",
}


def poverty_detail(lines: DataFrame, with_path: bool = False) -> DataFrame:
    """One row per body row: year, municipality, income_threshold, children, child_poverty_rate.

    A '.' is not a missing marker in these files, so it fails the strict parse.
    ``with_path`` keeps the file path as a first column.
    """
    body = body_rows(lines, POVERTY)
    return body.select(
        *(["path"] if with_path else []),
        parse_flagged_year(cell(0)).alias("year"),
        cell(1).alias("municipality"),
        cell(2).alias("income_threshold"),
        parse_decimal_comma(cell(3)).alias("children"),
        parse_decimal_comma(cell(4)).alias("child_poverty_rate"),
    )


def poverty_rate(lines: DataFrame, with_path: bool = False) -> DataFrame:
    """The rate at the low-income threshold: a slice of the detail, never a sum."""
    return (
        poverty_detail(lines, with_path)
        .where(F.col("income_threshold") == F.lit(LOW_INCOME))
        .select(*(["path"] if with_path else []), "year", "municipality", "child_poverty_rate")
    )


def provisional_revisions(lines: DataFrame) -> DataFrame:
    """How each provisional figure differs from the final figure published later.

    A row is provisional while its year carries a '*'. Its final figure is the
    row of the same year, municipality and threshold without one, from the
    newest file (ties: larger path, then line). Provisional rows without a
    final figure, or with a null key, are left out; the order in which files
    arrive does not matter.
    """
    keys = ["year", "municipality", "income_threshold"]
    rows = body_rows(lines, POVERTY).select(
        "path",
        "line_number",
        "file_modified",
        cell(0).contains("*").alias("provisional"),
        parse_flagged_year(cell(0)).alias("year"),
        cell(1).alias("municipality"),
        cell(2).alias("income_threshold"),
        parse_decimal_comma(cell(3)).alias("children"),
        parse_decimal_comma(cell(4)).alias("rate"),
    ).dropna(subset=keys)
    newest = F.max_by(F.struct("children", "rate"), F.struct("file_modified", "path", "line_number"))
    final = rows.where(~F.col("provisional")).groupBy(*keys).agg(newest.alias("final"))
    return rows.where("provisional").join(final, keys).select(
        "path",
        "line_number",
        *keys,
        F.col("children").alias("provisional_children"),
        F.col("final.children").alias("final_children"),
        (F.col("final.children") - F.col("children")).alias("children_change"),
        F.col("rate").alias("provisional_rate"),
        F.col("final.rate").alias("final_rate"),
        (F.col("final.rate") - F.col("rate")).alias("rate_change"),
    )


def poverty_threshold_matrix(lines: DataFrame) -> DataFrame:
    """One column per income threshold; two rows for one key and threshold fail the job."""
    rows = poverty_detail(lines).where(F.col("income_threshold").isin(*THRESHOLD_COLUMNS))
    aggs = []
    for threshold, name in THRESHOLD_COLUMNS.items():
        match = F.col("income_threshold") == F.lit(threshold)
        count = F.sum(F.when(match, 1).otherwise(0))
        aggs.append(
            F.when(count > 1, F.raise_error(F.lit(f"two rows for one key at threshold '{threshold}'")).cast("double"))
            .otherwise(F.max(F.when(match, F.col("child_poverty_rate"))))
            .alias(name)
        )
    aggs.append(F.max(F.when(F.col("income_threshold") == F.lit(LOW_INCOME), F.col("children"))).alias("children_low"))
    return rows.groupBy("year", "municipality").agg(*aggs)


def national_child_poverty(lines: DataFrame) -> DataFrame:
    """National children per year and threshold, with the spread of municipal rates."""
    rows = poverty_detail(lines).where(F.col("year").isNotNull() & F.col("income_threshold").isNotNull())
    return rows.groupBy("year", "income_threshold").agg(
        F.count_distinct("municipality").alias("municipalities"),
        F.sum("children").alias("children"),
        F.min("child_poverty_rate").alias("min_rate"),
        F.max("child_poverty_rate").alias("max_rate"),
        F.avg("child_poverty_rate").alias("mean_rate"),
    )


def top_poverty_municipalities(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` municipalities with the highest child poverty rate per year."""
    rates = poverty_rate(lines).where(
        F.col("year").isNotNull() & F.col("municipality").isNotNull() & F.col("child_poverty_rate").isNotNull()
    )
    best = rates.groupBy("year", "municipality").agg(F.max("child_poverty_rate").alias("child_poverty_rate"))
    order = Window.partitionBy("year").orderBy(F.col("child_poverty_rate").desc(), F.col("municipality").asc())
    ranked = best.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= n).select(
        "year", F.col("rank").cast("int"), "municipality", "child_poverty_rate"
    )
