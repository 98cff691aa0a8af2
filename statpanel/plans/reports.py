"""Report tables behind the charts: filtered and reshaped panel slices.

Each function returns the data a chart draws, as a DataFrame; rendering is
left to the caller.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statpanel.operators.joins import join_semi_entities
from statpanel.operators.keys import filter_not_equal, first_appearance_ordinal
from statpanel.operators.reshape import unpivot_measures
from statpanel.plans.spending import BUDGET, SUBTOTAL_TASK

DEFAULT_CITIES = ("Amsterdam", "Eindhoven", "Utrecht (gemeente)")
TREND_LEVELS = ("primary_total", "praktijk", "vmbo", "havo", "vwo", "havo_vwo", "mbo_total", "hbo", "wo")
BAR_WIDTH = 0.25


def report_enrollment_levels(enrollment: DataFrame, cities: Sequence[str] = DEFAULT_CITIES) -> DataFrame:
    """Yearly primary, secondary, MBO, HBO and WO pupils for the chosen municipalities."""
    return join_semi_entities(enrollment, "municipality", cities).select(
        "year", "municipality", "primary_total", "secondary_total", "mbo_total", "hbo", "wo"
    )


def report_enrollment_matrix(enrollment: DataFrame, cities: Sequence[str] = DEFAULT_CITIES) -> DataFrame:
    """Total enrollment as year by chosen municipality (null where a year is missing).

    ``enrollment`` is an enrollment panel over primary pupils by name, so that a
    municipality with several codes has all its pupils in one row. Rows that a
    repeated report row repeats count once.
    """
    chosen = list(dict.fromkeys(cities))
    rows = join_semi_entities(enrollment, "municipality", chosen)
    return rows.groupBy("year").pivot("municipality", chosen).agg(F.max("total"))


def report_municipal_profile(panel: DataFrame, cities: Sequence[str] = DEFAULT_CITIES) -> DataFrame:
    """The five enrollment levels beside budgeted spending and the poverty rate."""
    return join_semi_entities(panel, "municipality", cities).select(
        "year",
        "municipality",
        "primary_total",
        "secondary_total",
        "mbo_total",
        "hbo",
        "wo",
        "education_expenses",
        "child_poverty_rate",
    )


def report_track_trends(panel: DataFrame, cities: Sequence[str] = DEFAULT_CITIES) -> DataFrame:
    """Nine enrollment series per chosen municipality and year, long, beside the poverty rate."""
    rows = join_semi_entities(panel, "municipality", cities)
    long = unpivot_measures(rows, ("year", "municipality", "child_poverty_rate"), TREND_LEVELS, "level", "pupils", "bigint")
    return long.select("year", "municipality", "child_poverty_rate", "level", "pupils")


PROFILE_SERIES = (
    "year",
    "primary_total",
    "secondary_total",
    "mbo_total",
    "hbo",
    "wo",
    "education_expenses",
    "child_poverty_rate",
)


def municipality_reports(panel: DataFrame, municipalities: Sequence[str] | None = None) -> DataFrame:
    """The yearly profile series of the chosen municipalities, or of all, numbered in reading order.

    Names match exactly; unknown and repeated ones add nothing. ``position``
    numbers a municipality's panel rows from 1 by year, then by the other
    columns, nulls last.
    """
    rows = panel.where(F.col("municipality").isNotNull())
    if municipalities is not None:
        rows = join_semi_entities(rows, "municipality", municipalities)
    order = Window.partitionBy("municipality").orderBy(*[F.col(c).asc_nulls_last() for c in PROFILE_SERIES])
    return rows.select("municipality", F.row_number().over(order).cast("bigint").alias("position"), *PROFILE_SERIES)


def report_expense_matrix(totals: DataFrame, years: Sequence[int], budget_only: bool = False) -> DataFrame:
    """Spending subtotals with one row per series and one column per year (null where a year is missing).

    ``totals`` is the subtotal table (year, municipality, report_type, total).
    A series is a municipality and report type, or with ``budget_only`` a
    municipality's budget. However many municipalities there are, the matrix
    is only as wide as the list of ``years``.
    """
    series = ["municipality"] if budget_only else ["municipality", "report_type"]
    rows = totals.where(F.col("report_type") == F.lit(BUDGET)) if budget_only else totals
    return rows.groupBy(*series).pivot("year", list(years)).agg(F.first("total"))


def report_task_breakdown(budget_rows: DataFrame, cities: Sequence[str] = DEFAULT_CITIES) -> DataFrame:
    """Budget per task without subtotals, with each task's bar position in its year group.

    Per municipality, tasks are numbered from 0 by the first year they occur,
    then by task text (null last); the bar of a task sits at
    ``year + 0.25 * ordinal`` and the group centre at
    ``year + 0.25 * (tasks - 1) / 2``.
    """
    rows = filter_not_equal(join_semi_entities(budget_rows, "municipality", cities), "task", SUBTOTAL_TASK)
    ordinals = first_appearance_ordinal(rows, "municipality", "task").select(
        F.col("municipality").alias("o_municipality"),
        F.col("task").alias("o_task"),
        "ordinal",
        F.col("categories").alias("tasks"),
    )
    joined = rows.join(
        ordinals,
        (F.col("municipality").eqNullSafe(F.col("o_municipality"))) & (F.col("task").eqNullSafe(F.col("o_task"))),
    )
    return joined.select(
        "year",
        "municipality",
        "task",
        "total",
        "ordinal",
        (F.col("year") + BAR_WIDTH * F.col("ordinal")).cast("double").alias("bar_position"),
        (F.col("year") + BAR_WIDTH * (F.col("tasks") - 1) / 2).cast("double").alias("group_centre"),
    )
