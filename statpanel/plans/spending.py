"""Municipal education spending from the yearly spending report files.

One file per year (``Gemeenten_<yyyy>_*.csv``, anywhere in the tree, plus
revised files) lists, per municipality, report type (``Begroting`` = budget,
``Jaarrekening`` = accounts) and task, one amount per cost category in
thousands of euros. The set and order of categories change between years, so
every file is parsed with its own header and categories are matched by name.

All functions take the spending *lines table* (see
:mod:`statpanel.sources.reports`) and return lazy DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statpanel.functions.numbers import MONEY, parse_money
from statpanel.sources.reports import SPENDING, body_rows, cell, file_name, folder, report_headers

SUBTOTAL_TASK = "4.T TOTAL"
BUDGET = "Begroting"
ACCOUNTS = "Jaarrekening"
GROUP_KEYS = ("year", "municipality", "report_type")
DETAIL_KEYS = ("year", "municipality", "report_type", "task")

_YEAR_IN_NAME = r"^Gemeenten_([0-9]{4})_"


def is_spending_file(path: Column) -> Column:
    """Spending files are named 'Gemeenten_*.csv'; other paths in the tree are ignored."""
    name = file_name(path)
    return name.startswith(SPENDING.file_prefix) & name.endswith(".csv")


def file_year(path: Column) -> Column:
    """Year from a spending file name; a name without one stops the job."""
    digits = F.regexp_extract(file_name(path), _YEAR_IN_NAME, 1)
    return F.when(digits != F.lit(""), digits.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit("spending file name carries no year: "), path)).cast("int")
    )


def spending_lines(lines: DataFrame) -> DataFrame:
    """Lines of spending files only."""
    return lines.where(is_spending_file(F.col("path")))


def spending_file_years(lines: DataFrame) -> DataFrame:
    """One row per spending file: path, file_name, folder, year, file_modified."""
    files = spending_lines(lines).groupBy("path").agg(F.max("file_modified").alias("file_modified"))
    return files.select(
        "path",
        file_name(F.col("path")).alias("file_name"),
        folder(F.col("path")).alias("folder"),
        file_year(F.col("path")).alias("year"),
        F.col("file_modified").cast("timestamp").alias("file_modified"),
    )


def spending_rows(lines: DataFrame) -> DataFrame:
    """Parsed body rows, one per line: year, path, line_number, file_modified, the three keys,
    ``categories`` (the file's category names) and ``amounts_list`` (decimal amounts, by category).

    Amounts are parsed strictly: a cell that is neither missing nor a plain
    number fails the job. Rows wider than their header fail too.
    """
    body = body_rows(spending_lines(lines), SPENDING)
    categories = F.slice(F.col("header_cells"), 4, 1 << 20)
    too_wide = F.size("cells") > F.size("header_cells")
    parsed = body.select(
        file_year(F.col("path")).alias("year"),
        "path",
        "line_number",
        F.col("file_modified").cast("timestamp").alias("file_modified"),
        cell(0).alias("municipality"),
        cell(1).alias("report_type"),
        cell(2).alias("task"),
        categories.alias("categories"),
        F.when(too_wide, F.raise_error(F.concat(F.lit("row wider than header in "), F.col("path"))))
        .otherwise(F.transform(categories, lambda _c, i: parse_money(F.try_element_at(F.col("cells"), i + 4))))
        .alias("amounts_list"),
    )
    return parsed


def row_total(amounts: Column) -> Column:
    """Sum of a row's non-null amounts; 0 when every amount is missing."""
    zero = F.lit(0).cast(MONEY)
    return F.aggregate(amounts, zero, lambda acc, x: (acc + F.coalesce(x, zero)).cast(MONEY))


def spending_cells(lines: DataFrame) -> DataFrame:
    """One row per body row and category: year, path, line_number, keys, category, amount."""
    rows = spending_rows(lines)
    exploded = rows.select(
        "year",
        "path",
        "line_number",
        "municipality",
        "report_type",
        "task",
        F.explode(F.arrays_zip(F.col("categories").alias("category"), F.col("amounts_list").alias("amount"))).alias(
            "c"
        ),
    )
    return exploded.select(
        "year",
        "path",
        "line_number",
        "municipality",
        "report_type",
        "task",
        F.col("c.category").alias("category"),
        F.col("c.amount").alias("amount"),
    )


def detail_rows(lines: DataFrame) -> DataFrame:
    """Detail rows with their totals and amount maps, plus path and file_modified."""
    rows = spending_rows(lines)
    return rows.select(
        *DETAIL_KEYS,
        row_total(F.col("amounts_list")).alias("total"),
        F.map_from_arrays(F.col("categories"), F.col("amounts_list")).alias("amounts"),
        "path",
        "line_number",
        "file_modified",
    )


def _subtotals(detail: DataFrame) -> DataFrame:
    """One subtotal per (year, municipality, report type) across all files of that year."""
    complete = detail.where(F.col("year").isNotNull() & F.col("municipality").isNotNull() & F.col("report_type").isNotNull())
    return complete.groupBy(*GROUP_KEYS).agg(F.sum("total").cast(MONEY).alias("total"))


def expenses_detail(lines: DataFrame) -> DataFrame:
    """Detail rows (repeats kept) and one '4.T TOTAL' subtotal row per group.

    Subtotal rows carry only ``total``; their ``amounts`` map is null. A null
    task counts toward its group's subtotal; a row with a null municipality
    or report type stays as detail but has no subtotal.
    """
    detail = detail_rows(lines).select(*DETAIL_KEYS, "total", "amounts")
    subtotals = _subtotals(detail).select(
        *GROUP_KEYS,
        F.lit(SUBTOTAL_TASK).alias("task"),
        "total",
        F.lit(None).cast("map<string,decimal(18,3)>").alias("amounts"),
    )
    return detail.unionByName(subtotals)


def expenses_budget(lines: DataFrame) -> DataFrame:
    """Budget rows (details and subtotals) by year, municipality and task."""
    return (
        expenses_detail(lines)
        .where(F.col("report_type") == F.lit(BUDGET))
        .select("year", "municipality", "task", "total", "amounts")
    )


def expenses_totals(lines: DataFrame) -> DataFrame:
    """Only the subtotals, by year, municipality and report type."""
    detail = detail_rows(lines).select(*DETAIL_KEYS, "total")
    return _subtotals(detail).select(*GROUP_KEYS, "total")


def expenses_budget_totals(lines: DataFrame) -> DataFrame:
    """Budgeted education spending by year and municipality (the panel's spending input)."""
    detail = detail_rows(lines).select(*DETAIL_KEYS, "total").where(F.col("report_type") == F.lit(BUDGET))
    return _subtotals(detail).select("year", "municipality", "total")


def budget_vs_actual(lines: DataFrame) -> DataFrame:
    """Budget against accounts per year, municipality and task, subtotals included."""
    rows = expenses_detail(lines).where(
        F.col("year").isNotNull() & F.col("municipality").isNotNull() & F.col("task").isNotNull()
    )
    grouped = rows.groupBy("year", "municipality", "task").agg(
        F.sum(F.when(F.col("report_type") == F.lit(BUDGET), F.col("total"))).cast(MONEY).alias("budget"),
        F.sum(F.when(F.col("report_type") == F.lit(ACCOUNTS), F.col("total"))).cast(MONEY).alias("actual"),
    )
    budget, actual = F.col("budget"), F.col("actual")
    return grouped.where(budget.isNotNull() | actual.isNotNull()).select(
        "year",
        "municipality",
        "task",
        "budget",
        "actual",
        (actual - budget).cast(MONEY).alias("difference"),
        F.when(budget != 0, actual.cast("double") / budget.cast("double")).alias("ratio"),
    )


def negative_spending_cells(lines: DataFrame) -> DataFrame:
    """Cells with a negative amount, for review; they stay in every total."""
    return spending_cells(lines).where(F.col("amount") < 0).select(
        "year", "path", "line_number", "municipality", "report_type", "task", "category", "amount"
    )


def spending_category_catalog(lines: DataFrame) -> DataFrame:
    """How the set and order of cost categories change from year to year."""
    headers = report_headers(spending_lines(lines), SPENDING).where(F.col("position") >= 3)
    named = headers.select(
        file_year(F.col("path")).alias("year"),
        "path",
        F.col("raw_name").alias("category"),
        (F.col("position") - 3).alias("position"),
    )
    per_year = named.groupBy("year", "category").agg(
        F.min("position").cast("int").alias("position"),
        F.countDistinct("path").alias("files"),
    )
    first = Window.partitionBy("category")
    return per_year.select(
        "year",
        "category",
        "position",
        "files",
        F.min("year").over(first).alias("first_year"),
    ).withColumn("new_this_year", F.col("year") == F.col("first_year"))


def spending_category_shares(lines: DataFrame) -> DataFrame:
    """National budget per year and category, with each category's share of the year."""
    cells = spending_cells(lines).where(F.col("report_type") == F.lit(BUDGET))
    sums = cells.groupBy("year", "category").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("amount"),
        F.count("amount").alias("cells"),
    )
    # Categories named in a year's headers count even without budget cells.
    catalog = spending_category_catalog(lines).select("year", "category")
    sums = catalog.join(sums, ["year", "category"], "left").select(
        "year",
        "category",
        F.coalesce(F.col("amount"), F.lit(0).cast(MONEY)).alias("amount"),
        F.coalesce(F.col("cells"), F.lit(0)).cast("bigint").alias("cells"),
    )
    year_total = F.sum("amount").over(Window.partitionBy("year"))
    return sums.select(
        "year",
        "category",
        "amount",
        "cells",
        F.when(year_total != 0, F.col("amount").cast("double") / year_total.cast("double")).alias("share"),
    )


def spending_revision_diff(lines: DataFrame) -> DataFrame:
    """How a revised file changes the figures of the original file for the same year."""
    detail = detail_rows(lines).where(
        F.col("year").isNotNull()
        & F.col("municipality").isNotNull()
        & F.col("report_type").isNotNull()
        & F.col("task").isNotNull()
    )
    per_file = detail.groupBy(*DETAIL_KEYS, "path", "file_modified").agg(F.sum("total").cast(MONEY).alias("total"))
    per_key = per_file.groupBy(*DETAIL_KEYS).agg(
        F.count("*").alias("files"),
        F.min_by("total", F.struct("file_modified", "path")).alias("original_total"),
        F.max_by("total", F.struct("file_modified", "path")).alias("revised_total"),
    )
    return per_key.where(F.col("files") >= 2).select(
        *DETAIL_KEYS,
        "original_total",
        "revised_total",
        (F.col("revised_total") - F.col("original_total")).cast(MONEY).alias("change"),
        "files",
    )


def spending_revision_current(lines: DataFrame) -> DataFrame:
    """One current row per key: the body row of the newest file (ties: larger path, then line)."""
    detail = detail_rows(lines).where(
        F.col("year").isNotNull()
        & F.col("municipality").isNotNull()
        & F.col("report_type").isNotNull()
        & F.col("task").isNotNull()
    )
    order = F.struct("file_modified", "path", "line_number")
    current = detail.groupBy(*DETAIL_KEYS).agg(
        F.max_by(F.struct("path", "file_modified", "total", "amounts"), order).alias("row")
    )
    return current.select(
        *DETAIL_KEYS,
        F.col("row.path").alias("path"),
        F.col("row.file_modified").alias("file_modified"),
        F.col("row.total").alias("total"),
        F.col("row.amounts").alias("amounts"),
    )


def top_budget_municipalities(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` municipalities with the largest education budget per year."""
    totals = expenses_budget_totals(lines)
    order = Window.partitionBy("year").orderBy(F.col("total").desc(), F.col("municipality").asc())
    ranked = totals.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= n).select("year", F.col("rank").cast("int"), "municipality", "total")


def budget_task_shares(lines: DataFrame) -> DataFrame:
    """Each task's share of a municipality's yearly budget, with the change against the year before.

    Budget detail rows are summed per (year, municipality, task); repeated
    rows count, as they do in the subtotal. ``year_budget`` is the
    municipality's budget subtotal for the year (rows without a task
    included), so the shares of named tasks leave out the part of the
    budget that has no task. ``previous_budget`` and ``previous_share``
    belong to the calendar year before (null when that year has no figure
    for the task); ``change`` and ``share_change`` are the differences.

    The budget is summed once per (year, municipality, task), null task
    included, with map-side pre-aggregation; the yearly subtotal and the
    previous year are windows over those sums, whose groups hold one row per
    task or per year, so the lines are read once and no group of raw rows
    meets in one task.
    """
    detail = (
        detail_rows(lines)
        .where((F.col("report_type") == F.lit(BUDGET)) & F.col("year").isNotNull() & F.col("municipality").isNotNull())
        .select("year", "municipality", "task", "total")
    )
    sums = detail.groupBy("year", "municipality", "task").agg(F.sum("total").cast(MONEY).alias("budget"))
    year_budget = F.sum("budget").over(Window.partitionBy("year", "municipality")).cast(MONEY)
    shares = (
        sums.select("year", "municipality", "task", "budget", year_budget.alias("year_budget"))
        .where(F.col("task").isNotNull())
        .select(
            "year",
            "municipality",
            "task",
            "budget",
            "year_budget",
            F.when(
                F.col("year_budget") != 0, F.col("budget").cast("double") / F.col("year_budget").cast("double")
            ).alias("share"),
        )
    )
    year_before = Window.partitionBy("municipality", "task").orderBy("year").rangeBetween(-1, -1)
    previous_budget = F.max("budget").over(year_before)
    previous_share = F.max("share").over(year_before)
    return shares.select(
        "year",
        "municipality",
        "task",
        "budget",
        "year_budget",
        "share",
        previous_budget.cast(MONEY).alias("previous_budget"),
        (F.col("budget") - previous_budget).cast(MONEY).alias("change"),
        previous_share.alias("previous_share"),
        (F.col("share") - previous_share).alias("share_change"),
    )


WIDE_KEYS = ("year", "path", "line_number", "municipality", "report_type", "task", "total")


def spending_category_wide(lines: DataFrame, categories: Sequence[str] | None = None) -> DataFrame:
    """Spending detail with one decimal column per cost category, over all years.

    Each body row keeps its keys, file, line number and total, and gets one
    column per category named in any year's header; a category the row's file
    does not have, or a cell without an amount, is null. The column list
    (``categories``, default: every header category, sorted) comes from the
    header lines only, so it is bounded by the number of category names, not
    by the data; each column is a lookup in the row's amount map, which needs
    no shuffle.
    """
    if categories is None:
        catalog = spending_category_catalog(lines).where(F.col("category").isNotNull())
        categories = [r[0] for r in catalog.select("category").distinct().orderBy("category").collect()]
    clashes = sorted(set(categories) & set(WIDE_KEYS))
    if clashes:
        raise ValueError(f"category names clash with key columns: {clashes}")
    detail = detail_rows(lines)
    return detail.select(*WIDE_KEYS, *[F.col("amounts").getItem(c).alias(c) for c in categories])
