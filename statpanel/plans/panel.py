"""The merged (year, municipality) panel and the analyses built on it.

The panel aligns enrollment by level, budgeted education spending and the
child poverty rate. Every input is already aggregated to (year,
municipality) before it is aligned, so the alignment shuffles per-key tables
whose size is bounded by years x municipalities, not by the fact tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statpanel.functions.numbers import MONEY
from statpanel.operators.joins import align_panels

PANEL_KEYS = ("year", "municipality")
ENROLLMENT_MEASURES = (
    "total_enrollment",
    "secondary_total",
    "primary_total",
    "mbo1",
    "mbo2",
    "mbo_total",
    "hbo",
    "wo",
    "havo",
    "havo_vwo",
    "praktijk",
    "vmbo",
    "vwo",
    "other_tracks",
)
PANEL_MEASURES = (*ENROLLMENT_MEASURES, "education_expenses", "child_poverty_rate")
PANEL_COLUMNS = (*PANEL_KEYS, *PANEL_MEASURES)


def merged_panel(enrollment: DataFrame, budget_totals: DataFrame, poverty_rates: DataFrame) -> DataFrame:
    """Full outer alignment of enrollment, budget totals and poverty rate.

    ``enrollment`` is the enrollment panel (its ``total`` becomes
    ``total_enrollment``), ``budget_totals`` has ``total`` (becomes
    ``education_expenses``) and ``poverty_rates`` has ``child_poverty_rate``.
    """
    e = enrollment.withColumnRenamed("total", "total_enrollment")
    b = budget_totals.select(*PANEL_KEYS, F.col("total").alias("education_expenses"))
    p = poverty_rates.select(*PANEL_KEYS, "child_poverty_rate")
    joined = align_panels((e, b, p), PANEL_KEYS)
    return joined.select(*PANEL_COLUMNS)


def merged_panel_split(enrollment_split: DataFrame, budget_totals: DataFrame, poverty_rates: DataFrame) -> DataFrame:
    """As :func:`merged_panel` over the split enrollment panel.

    ``enrollment_split`` is the enrollment panel with VMBO split into its
    learning paths; its columns come first (``total`` becomes
    ``total_enrollment``), then ``education_expenses`` and
    ``child_poverty_rate``. Splitting changes no total: every column shared
    with the merged panel is equal, except that ``vmbo`` keeps only VMBO
    without a learning path and ``vmbo_all`` equals the merged panel's ``vmbo``.
    """
    e = enrollment_split.withColumnRenamed("total", "total_enrollment")
    b = budget_totals.select(*PANEL_KEYS, F.col("total").alias("education_expenses"))
    p = poverty_rates.select(*PANEL_KEYS, "child_poverty_rate")
    joined = align_panels((e, b, p), PANEL_KEYS)
    enrollment_columns = [c for c in e.columns if c not in PANEL_KEYS]
    return joined.select(*PANEL_KEYS, *enrollment_columns, "education_expenses", "child_poverty_rate")


def all_present(columns) -> Column:
    """True when every listed column is non-null (an explicit conjunction, so Catalyst can use it)."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def merged_panel_complete(panel: DataFrame) -> DataFrame:
    """Panel rows with every measure present in the same row."""
    return panel.where(all_present(PANEL_MEASURES))


def complete_municipalities(complete: DataFrame) -> DataFrame:
    """Municipalities with at least one complete year, with their complete-year span."""
    return complete.groupBy("municipality").agg(
        F.count("*").alias("complete_years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


def merged_panel_long(panel: DataFrame) -> DataFrame:
    """One row per panel row and non-null measure: year, municipality, measure, value (double)."""
    long = panel.select(*PANEL_KEYS, *[F.col(m).cast("double").alias(m) for m in PANEL_MEASURES]).unpivot(
        list(PANEL_KEYS), list(PANEL_MEASURES), "measure", "value"
    )
    return long.where(F.col("value").isNotNull())


def national_totals_by_year(panel: DataFrame) -> DataFrame:
    """National totals of the panel measures per year, with contributing municipalities."""
    rows = panel.where(F.col("year").isNotNull())
    return rows.groupBy("year").agg(
        F.count_distinct("municipality").alias("municipalities"),
        *[
            F.sum(c).cast("bigint").alias(c)
            for c in ("total_enrollment", "primary_total", "secondary_total", "mbo_total", "hbo", "wo")
        ],
        F.sum("education_expenses").cast(MONEY).alias("education_expenses"),
        F.avg("child_poverty_rate").alias("mean_child_poverty_rate"),
    )


def _years_where(condition: Column) -> Column:
    return F.count_distinct(F.when(condition, F.col("year")))


def panel_coverage(panel: DataFrame) -> DataFrame:
    """Per municipality: years with any row, per-source years and complete years."""
    secondary = ("secondary_total", "havo", "havo_vwo", "praktijk", "vmbo", "vwo", "other_tracks")

    def any_present(cols):
        return reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in cols])

    rows = panel.where(F.col("municipality").isNotNull())
    return rows.groupBy("municipality").agg(
        F.count_distinct("year").alias("years"),
        _years_where(F.col("primary_total").isNotNull()).alias("primary_years"),
        _years_where(any_present(secondary)).alias("secondary_years"),
        _years_where(any_present(("mbo1", "mbo2", "hbo", "wo"))).alias("regional_years"),
        _years_where(F.col("education_expenses").isNotNull()).alias("spending_years"),
        _years_where(F.col("child_poverty_rate").isNotNull()).alias("poverty_years"),
        _years_where(all_present(PANEL_MEASURES)).alias("complete_years"),
    )


def source_names(regional: DataFrame, primary: DataFrame, secondary: DataFrame, spending: DataFrame, poverty: DataFrame) -> DataFrame:
    """(source, municipality, year) rows of the five sources, after each source's own cleaning."""
    parts = {
        "regional": regional,
        "primary": primary,
        "secondary": secondary,
        "spending": spending,
        "poverty": poverty,
    }
    return reduce(
        lambda a, b: a.unionByName(b),
        [df.select(F.lit(name).alias("source"), "municipality", "year") for name, df in parts.items()],
    )


SOURCES = ("poverty", "primary", "regional", "secondary", "spending")


def unmatched_municipality_names(names: DataFrame) -> DataFrame:
    """Names held by only some sources: sorted sources holding each, and the others."""
    per_name = (
        names.where(F.col("municipality").isNotNull())
        .select("source", "municipality")
        .distinct()
        .groupBy("municipality")
        .agg(F.array_sort(F.collect_set("source")).alias("sources"))
    )
    everything = F.array(*[F.lit(s) for s in SOURCES])
    return per_name.select(
        "municipality", "sources", F.array_sort(F.array_except(everything, F.col("sources"))).alias("missing")
    ).where(F.size("missing") > 0)


def panel_gaps(names: DataFrame) -> DataFrame:
    """Years missing strictly inside each source's coverage of a municipality."""
    present = (
        names.where(F.col("municipality").isNotNull() & F.col("year").isNotNull())
        .select("source", "municipality", "year")
        .distinct()
    )
    following = Window.partitionBy("source", "municipality").orderBy("year")
    spans = present.withColumn("next_year", F.lead("year").over(following)).where(
        F.col("next_year") - F.col("year") > 1
    )
    return spans.select(
        "source",
        "municipality",
        F.explode(F.sequence(F.col("year") + 1, F.col("next_year") - 1)).alias("missing_year"),
        F.col("year").alias("prev_year"),
        "next_year",
    )


def panel_years(names: DataFrame) -> DataFrame:
    """Ascending distinct years per source and for the panel itself.

    The panel aligns its inputs with full outer joins, so its keys are exactly
    the union of theirs; its years are the years of all sources together and
    need no second computation of the panel.
    """
    per_source = names.select("source", "year")
    rows = per_source.unionByName(per_source.select(F.lit("panel").alias("source"), "year"))
    distinct_years = rows.where(F.col("year").isNotNull()).distinct()
    return distinct_years.groupBy("source").agg(
        F.array_sort(F.collect_list("year")).alias("years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


def panel_year_over_year(panel: DataFrame) -> DataFrame:
    """Change against the nearest earlier year present, per municipality (gaps not filled)."""
    reduced = panel.where(F.col("year").isNotNull() & F.col("municipality").isNotNull()).groupBy(*PANEL_KEYS).agg(
        F.sum("total_enrollment").alias("total_enrollment"),
        F.sum("education_expenses").cast(MONEY).alias("education_expenses"),
        F.max("child_poverty_rate").alias("child_poverty_rate"),
    )
    earlier = Window.partitionBy("municipality").orderBy("year")

    def change(c: str) -> Column:
        return F.col(c) - F.lag(c).over(earlier)

    return reduced.select(
        "year",
        "municipality",
        F.lag("year").over(earlier).alias("prev_year"),
        change("total_enrollment").cast("bigint").alias("enrollment_change"),
        change("education_expenses").cast(MONEY).alias("expenses_change"),
        change("child_poverty_rate").alias("poverty_rate_change"),
    )


def spending_per_pupil(panel: DataFrame) -> DataFrame:
    """Budgeted euros per enrolled pupil, for panel rows with both figures."""
    rows = panel.where(F.col("education_expenses").isNotNull() & F.col("total_enrollment").isNotNull())
    return rows.select(
        "year",
        "municipality",
        "education_expenses",
        "total_enrollment",
        F.when(
            F.col("total_enrollment") != 0,
            F.col("education_expenses").cast("double") * 1000.0 / F.col("total_enrollment").cast("double"),
        ).alias("euros_per_pupil"),
    )


def yearly_totals(enrollment_totals: DataFrame) -> DataFrame:
    """Enrollment totals reduced to one row per (year, municipality) by summing repeats."""
    return enrollment_totals.groupBy(*PANEL_KEYS).agg(F.sum("total").alias("total"))


def enrollment_trend_slope(enrollment_totals: DataFrame) -> DataFrame:
    """Least-squares yearly trend of total enrollment per municipality (two years at least)."""
    per_year = yearly_totals(enrollment_totals).where(F.col("year").isNotNull() & F.col("total").isNotNull())
    x, y = F.col("year").cast("double"), F.col("total").cast("double")
    stats = per_year.groupBy("municipality").agg(
        F.count("*").alias("years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.covar_pop(x, y).alias("cov_xy"),
        F.var_pop(x).alias("var_x"),
        F.avg(y).alias("mean_total"),
    )
    return stats.where(F.col("years") >= 2).select(
        "municipality",
        "years",
        "first_year",
        "last_year",
        (F.col("cov_xy") / F.col("var_x")).alias("slope"),
        "mean_total",
    )


def enrollment_forecast(enrollment_totals: DataFrame) -> DataFrame:
    """Next year's total enrollment per municipality from its linear trend."""
    per_year = yearly_totals(enrollment_totals).where(F.col("year").isNotNull() & F.col("total").isNotNull())
    x, y = F.col("year").cast("double"), F.col("total").cast("double")
    stats = per_year.groupBy("municipality").agg(
        F.count("*").alias("years"),
        F.max("year").alias("last_year"),
        F.avg(x).alias("mean_x"),
        F.avg(y).alias("mean_y"),
        F.covar_pop(x, y).alias("cov_xy"),
        F.var_pop(x).alias("var_x"),
        F.var_pop(y).alias("var_y"),
    ).where(F.col("years") >= 2)
    slope = F.col("cov_xy") / F.col("var_x")
    forecast_year = F.col("last_year") + 1
    residual_var = F.greatest(F.col("var_y") - F.col("cov_xy") * F.col("cov_xy") / F.col("var_x"), F.lit(0.0))
    return stats.select(
        "municipality",
        "last_year",
        forecast_year.cast("int").alias("forecast_year"),
        (F.col("mean_y") + slope * (forecast_year.cast("double") - F.col("mean_x"))).alias("forecast"),
        F.sqrt(residual_var).alias("residual_sd"),
    )
