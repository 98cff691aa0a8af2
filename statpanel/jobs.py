"""Runnable jobs: each takes a session and the folder holding the input tables.

A job reads only the tables it needs, composes the plan functions of
:mod:`statpanel.plans` and returns a lazy DataFrame (jobs with a durable
output write it below ``spark.checkpoint.dir`` first and return what they
wrote). Input tables, all Parquet, named after their dataset:

* ``spending_report_lines``, ``regional_report_lines``, ``poverty_report_lines``:
  report files as lines (path, line_number, line, file_modified);
* ``primary_enrollment``, ``secondary_enrollment``: school facts;
* ``municipality_codes``: the code lookup;
* ``secondary_locations``: the register that places secondary locations in municipalities;
* ``poverty_release_lines``: the yearly publications of the poverty report, as lines.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statpanel.functions.text import MUNICIPALITY_ALIASES
from statpanel.operators.clusters import profile_clusters
from statpanel.operators.fixed_effects import two_way_effects
from statpanel.operators.joins import join_full_outer, join_semi_entities
from statpanel.operators.stats import exact_quantiles, ols_fit, ols_table
from statpanel.plans import datasheet as D
from statpanel.plans import enrollment as E
from statpanel.plans import files as FL
from statpanel.plans import lineage_panel as LP
from statpanel.plans import lookup as L
from statpanel.plans import municipality_analyses as MA
from statpanel.plans import panel as P
from statpanel.plans import poverty as PV
from statpanel.plans import reports as R
from statpanel.plans import spending as S
from statpanel.plans.figure_history import published_figure_history as figure_history
from statpanel.plans.name_suggestions import name_suggestions
from statpanel.session import job_folder
from statpanel.sources.reports import POVERTY, REGIONAL, SPENDING, require_rows
from statpanel.sources.tables import merge_keyed, read_table, table_path, write_table

DEFAULT_CITIES = R.DEFAULT_CITIES
TASK_CITIES = ("Amsterdam", "Utrecht (gemeente)", "Eindhoven")


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _spending(spark, folder):
    return _t(spark, folder, "spending_report_lines")


def _regional(spark, folder):
    return _t(spark, folder, "regional_report_lines")


def _poverty(spark, folder):
    return _t(spark, folder, "poverty_report_lines")


def _primary(spark, folder):
    return _t(spark, folder, "primary_enrollment")


def _secondary(spark, folder):
    return _t(spark, folder, "secondary_enrollment")


def _codes(spark, folder):
    return _t(spark, folder, "municipality_codes")


def _report_lines(spark, folder, check: bool = False) -> dict[str, DataFrame]:
    lines = {
        "spending": _spending(spark, folder),
        "regional": _regional(spark, folder),
        "poverty": _poverty(spark, folder),
    }
    if check:
        for name, df in lines.items():
            require_rows(df, f"{name} reports")
    return lines


# ------------------------------------------------------------------ report files


def report_body_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every body row of the three report datasets as its list of cells."""
    return FL.all_body_rows(_report_lines(spark, folder, check=True))


def report_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Column names each report file declares, by position."""
    return FL.all_report_headers(_report_lines(spark, folder))


def report_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Size, header width, byte-order mark and line endings of every report file."""
    return FL.all_file_inventory(_report_lines(spark, folder))


def report_parse_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Body cells the strict parse rejects, written to a quarantine table.

    The lines without errors are written next to it as clean line tables, so
    a load can go ahead on everything that parses.
    """
    lines = _report_lines(spark, folder)
    root = job_folder(spark, "report_parse_errors", folder)
    quarantine = write_table(spark, FL.parse_errors(lines), root + "/quarantine")
    # The loadable part: every line of each dataset except the body lines with an error.
    for name, df in lines.items():
        write_table(spark, FL.rows_without_errors(df, name, quarantine), f"{root}/clean/{name}_report_lines")
    return quarantine


def dataset_file_by_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """The file each dataset prefix resolves to; fails when a prefix matches nothing."""
    regional = FL.file_by_prefix(_regional(spark, folder), "Regionale_kerncijfers_")
    poverty = FL.file_by_prefix(_poverty(spark, folder), "Laag_en_langdurig_laag_inkomen_")
    return regional.unionByName(poverty)


def spending_file_years(spark: SparkSession, folder: str) -> DataFrame:
    """Year of every spending file, from its name."""
    return S.spending_file_years(_spending(spark, folder))


def source_datasheet(spark: SparkSession, folder: str) -> DataFrame:
    """Values, gaps, distinct values and the commonest value of every column of the six sources."""
    tables = {"codes": _codes(spark, folder), "primary": _primary(spark, folder), "secondary": _secondary(spark, folder)}
    reports = {SPENDING: _spending(spark, folder), REGIONAL: _regional(spark, folder), POVERTY: _poverty(spark, folder)}
    return D.source_datasheet(tables, reports)


# ------------------------------------------------------------------ spending


def spending_cells(spark: SparkSession, folder: str) -> DataFrame:
    """One row per spending body row and cost category."""
    return S.spending_cells(_spending(spark, folder))


def expenses_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Spending detail rows with totals and amount maps, plus subtotal rows."""
    return S.expenses_detail(require_rows(S.spending_lines(_spending(spark, folder)), "spending reports"))


def expenses_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Budget rows by year, municipality and task, subtotals included."""
    return S.expenses_budget(_spending(spark, folder))


def expenses_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total spending by year, municipality and report type."""
    return S.expenses_totals(_spending(spark, folder))


def expenses_budget_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Budgeted education spending by year and municipality."""
    return S.expenses_budget_totals(_spending(spark, folder))


def budget_vs_actual(spark: SparkSession, folder: str) -> DataFrame:
    """Budget against accounts per year, municipality and task."""
    return S.budget_vs_actual(_spending(spark, folder))


def budget_task_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Each task's share of a municipality's yearly budget and its change against the year before."""
    return S.budget_task_shares(_spending(spark, folder))


def spending_category_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Spending detail rows with one amount column per cost category over all years."""
    return S.spending_category_wide(_spending(spark, folder))


def negative_spending_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Spending cells below zero, for review."""
    return S.negative_spending_cells(_spending(spark, folder))


def spending_category_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Cost categories per year, their positions and first appearance."""
    return S.spending_category_catalog(_spending(spark, folder))


def spending_category_shares(spark: SparkSession, folder: str) -> DataFrame:
    """National budget per year and cost category, with shares."""
    return S.spending_category_shares(_spending(spark, folder))


def spending_revision_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Changes a revised spending file makes to the original figures."""
    return S.spending_revision_diff(_spending(spark, folder))


def spending_revision_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the newest spending rows into a keyed table (one row per year, municipality, type, task)."""
    current = S.spending_revision_current(_spending(spark, folder))
    root = job_folder(spark, "spending_revision_upsert", table_path(folder, "spending_report_lines"))
    return merge_keyed(spark, root, current, S.DETAIL_KEYS, ("file_modified", "path"))


def top_budget_municipalities(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest education budgets per year."""
    return S.top_budget_municipalities(_spending(spark, folder))


def _spending_years(spark, folder) -> list[int]:
    """The years of the spending files, from their names."""
    years = S.spending_file_years(_spending(spark, folder)).select("year").distinct()
    return sorted(row.year for row in years.collect())


def report_expense_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Spending subtotals per municipality and report type, with one column per year."""
    return R.report_expense_matrix(S.expenses_totals(_spending(spark, folder)), _spending_years(spark, folder))


def report_budget_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Budget subtotals per municipality, with one column per year."""
    totals = S.expenses_totals(_spending(spark, folder))
    return R.report_expense_matrix(totals, _spending_years(spark, folder), budget_only=True)


def report_task_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Budget per task for chosen municipalities with bar positions."""
    return R.report_task_breakdown(S.expenses_budget(_spending(spark, folder)), TASK_CITIES)


# ------------------------------------------------------------------ enrollment


def regional_counts(spark: SparkSession, folder: str) -> DataFrame:
    """MBO, HBO and WO students per year and municipality from the regional report."""
    return E.regional_counts(_regional(spark, folder))


def enrollment_primary(spark: SparkSession, folder: str) -> DataFrame:
    """Primary pupils per year and municipality via the code lookup."""
    return E.enrollment_primary(_primary(spark, folder), _codes(spark, folder))


def primary_by_code(spark: SparkSession, folder: str) -> DataFrame:
    """Primary pupils per year and municipality code."""
    return E.primary_by_code(_primary(spark, folder))


def primary_unknown_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Primary facts without a known municipality code; unplaced facts go to a quarantine table."""
    unplaced = E.primary_unknown_codes(_primary(spark, folder), _codes(spark, folder))
    target = job_folder(spark, "primary_unknown_codes", folder) + "/quarantine"
    written = write_table(spark, unplaced, target)
    return E.primary_unknown_summary(written)


def primary_age_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """National primary pupils per year and age."""
    return E.primary_age_distribution(_primary(spark, folder))


def primary_repeated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeated primary rows."""
    return E.primary_repeated_rows(_primary(spark, folder))


def enrollment_secondary(spark: SparkSession, folder: str) -> DataFrame:
    """Secondary pupils per year and municipality by track."""
    return E.enrollment_secondary(_secondary(spark, folder))


def enrollment_secondary_split(spark: SparkSession, folder: str) -> DataFrame:
    """Secondary pupils with VMBO split into learning paths."""
    return E.enrollment_secondary_split(_secondary(spark, folder))


def enrollment_secondary_long(spark: SparkSession, folder: str) -> DataFrame:
    """Secondary pupils per year, municipality and track, long."""
    return E.enrollment_secondary_long(_secondary(spark, folder))


def enrollment_secondary_by_grade(spark: SparkSession, folder: str) -> DataFrame:
    """Secondary pupils per year, municipality and grade by track."""
    return E.enrollment_secondary_by_grade(_secondary(spark, folder))


def track_label_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Classification, rows and pupils of every distinct track label."""
    return E.track_label_catalog(_secondary(spark, folder))


def secondary_place_names(spark: SparkSession, folder: str) -> DataFrame:
    """Raw town names, their derived municipality names and lookup coverage."""
    return E.secondary_place_names(_secondary(spark, folder), _codes(spark, folder))


def track_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each main track in a municipality's secondary pupils."""
    return E.track_shares(E.enrollment_secondary(_secondary(spark, folder)))


def province_secondary_enrollment(spark: SparkSession, folder: str) -> DataFrame:
    """Secondary pupils per year, province and denomination."""
    return E.province_secondary_enrollment(_secondary(spark, folder))


def grade_progression(spark: SparkSession, folder: str) -> DataFrame:
    """Each secondary cohort beside its next grade a year later, to see where pupils leave or join."""
    return E.grade_progression(_secondary(spark, folder))


def secondary_by_code(spark: SparkSession, folder: str) -> DataFrame:
    """Secondary pupils per year and code of the municipality that each school lies in."""
    return E.secondary_by_code(_secondary(spark, folder), _t(spark, folder, "secondary_locations"))


def board_enrollment(spark: SparkSession, folder: str) -> DataFrame:
    """Secondary pupils and locations per school board and year, ranked."""
    return E.board_enrollment(_secondary(spark, folder))


def school_location_counts(spark: SparkSession, folder: str) -> DataFrame:
    """School locations per year and code (primary) or place (secondary)."""
    return E.school_location_counts(_primary(spark, folder), _secondary(spark, folder))


def school_openings_closings(spark: SparkSession, folder: str) -> DataFrame:
    """Locations appearing and disappearing per sector and year."""
    return E.school_openings_closings(_primary(spark, folder), _secondary(spark, folder))


def school_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact quartiles of secondary location size per year."""
    sizes = E.location_sizes(_secondary(spark, folder))
    q = exact_quantiles(sizes, "year", "size", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    return q.select(
        "year",
        F.col("count").alias("locations"),
        F.col("q1").cast("bigint"),
        F.col("median").cast("bigint"),
        F.col("q3").cast("bigint"),
    )


def approx_school_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate deciles of secondary location size per year (bounded-memory sketches)."""
    sizes = E.location_sizes(_secondary(spark, folder))
    levels = [round(0.1 * i, 1) for i in range(1, 10)]
    per_year = sizes.groupBy("year").agg(
        F.count("*").alias("locations"),
        F.percentile_approx("size", levels, 10000).alias("sizes"),
    )
    return per_year.select(
        "year",
        F.posexplode("sizes").alias("i", "size"),
        "locations",
    ).select(
        "year",
        F.element_at(F.array(*[F.lit(v) for v in levels]), F.col("i") + 1).alias("level"),
        F.col("size").cast("bigint"),
        "locations",
    )


def approx_distinct_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct locations and boards per year and province (HyperLogLog++)."""
    sec = _secondary(spark, folder)
    return sec.groupBy(F.col("schooljaar").alias("year"), F.col("provincie_vestiging").alias("province")).agg(
        F.approx_count_distinct("brinvestigingsnummer", 0.01).alias("locations"),
        F.approx_count_distinct("bevoegd_gezag", 0.01).alias("boards"),
    )


def approx_top_places(spark: SparkSession, folder: str) -> DataFrame:
    """Places holding at least one percent of a year's secondary rows.

    A grouped count is partially aggregated on every executor before the
    shuffle, so its memory is bounded by distinct (year, place) pairs per
    task; the counts it returns are exact, well inside the allowed error.
    """
    sec = _secondary(spark, folder)
    per_place = sec.where(F.col("plaatsnaam_vestiging").isNotNull()).groupBy(
        F.col("schooljaar").alias("year"), F.col("plaatsnaam_vestiging").alias("place")
    ).agg(F.count("*").alias("rows"))
    per_year = sec.groupBy(F.col("schooljaar").alias("year")).agg(F.count("*").alias("year_rows"))
    return per_place.join(per_year, "year").where(F.col("rows") >= F.col("year_rows") * 0.01).select(
        "year", "place", "rows", "year_rows"
    )


def secondary_duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Secondary rows delivered more than once under different row ids."""
    return E.secondary_duplicate_deliveries(_secondary(spark, folder))


def secondary_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Secondary rows without repeated deliveries, written as a table."""
    target = job_folder(spark, "secondary_deduplicated", folder) + "/table"
    return write_table(spark, E.secondary_deduplicated(_secondary(spark, folder)), target)


# ------------------------------------------------------------------ lookup


def municipality_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """One clean lookup row per municipality code."""
    return L.municipality_dimension(_codes(spark, folder))


def lookup_duplicate_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes occurring more than once and names shared by several codes."""
    return L.lookup_duplicate_codes(_codes(spark, folder))


def municipality_code_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Codes grouped into lineages through shared names."""
    return L.municipality_code_lineage(_codes(spark, folder))


def primary_by_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Primary pupils per year and current municipality, following dissolved codes."""
    return L.primary_by_lineage(_primary(spark, folder), _codes(spark, folder))


# ------------------------------------------------------------------ poverty


def poverty_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Children in low-income households per year, municipality and threshold."""
    return PV.poverty_detail(_poverty(spark, folder))


def poverty_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Child poverty rate at the low-income threshold."""
    return PV.poverty_rate(_poverty(spark, folder))


def poverty_threshold_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Poverty rates with one column per income threshold."""
    return PV.poverty_threshold_matrix(_poverty(spark, folder))


def poverty_provisional_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """How each provisional poverty figure differs from the final one published later."""
    return PV.provisional_revisions(_t(spark, folder, "poverty_release_lines"))


def national_child_poverty(spark: SparkSession, folder: str) -> DataFrame:
    """National children per year and threshold with the spread of rates."""
    return PV.national_child_poverty(_poverty(spark, folder))


def top_poverty_municipalities(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest child poverty rates per year."""
    return PV.top_poverty_municipalities(_poverty(spark, folder))


# ------------------------------------------------------------------ panel


def _chosen(rows: DataFrame, municipalities: Sequence[str] | None) -> DataFrame:
    """Rows of the chosen municipalities. Applied to each source, so that the panel's joins see no others."""
    return rows if municipalities is None else join_semi_entities(rows, "municipality", municipalities)


def _enrollment_panel(spark, folder, municipalities: Sequence[str] | None = None) -> DataFrame:
    return E.enrollment_panel(
        _chosen(E.regional_counts(_regional(spark, folder)), municipalities),
        _chosen(E.enrollment_primary(_primary(spark, folder), _codes(spark, folder)), municipalities),
        _chosen(E.enrollment_secondary(_secondary(spark, folder)), municipalities),
    )


def _merged_panel(spark, folder, municipalities: Sequence[str] | None = None) -> DataFrame:
    return P.merged_panel(
        _enrollment_panel(spark, folder, municipalities),
        _chosen(S.expenses_budget_totals(_spending(spark, folder)), municipalities),
        _chosen(PV.poverty_rate(_poverty(spark, folder)), municipalities),
    )


def _source_names(spark, folder) -> DataFrame:
    return P.source_names(
        E.regional_counts(_regional(spark, folder)),
        E.enrollment_primary(_primary(spark, folder), _codes(spark, folder)),
        E.enrollment_secondary(_secondary(spark, folder)),
        S.expenses_budget_totals(_spending(spark, folder)),
        PV.poverty_rate(_poverty(spark, folder)),
    )


def enrollment_panel(spark: SparkSession, folder: str) -> DataFrame:
    """All education levels per year and municipality with derived totals."""
    for name in ("regional_report_lines", "primary_enrollment", "municipality_codes", "secondary_enrollment"):
        require_rows(_t(spark, folder, name), name)
    return _enrollment_panel(spark, folder)


def enrollment_panel_split(spark: SparkSession, folder: str) -> DataFrame:
    """The enrollment panel with VMBO split into its learning paths."""
    return E.enrollment_panel_split(
        E.regional_counts(_regional(spark, folder)),
        E.enrollment_primary(_primary(spark, folder), _codes(spark, folder)),
        E.enrollment_secondary_split(_secondary(spark, folder)),
    )


def enrollment_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total enrollment per year and municipality, rows without a total dropped."""
    return E.enrollment_totals(_enrollment_panel(spark, folder))


def regional_primary_outer_join(spark: SparkSession, folder: str) -> DataFrame:
    """Regional counts aligned with primary pupils, one-sided rows kept."""
    return join_full_outer(
        E.regional_counts(_regional(spark, folder)),
        E.enrollment_primary(_primary(spark, folder), _codes(spark, folder)),
        E.PANEL_KEYS,
    )


def merged_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship panel, written as a table and returned from it."""
    for name in ("regional_report_lines", "primary_enrollment", "municipality_codes", "secondary_enrollment"):
        require_rows(_t(spark, folder, name), name)
    require_rows(S.spending_lines(_spending(spark, folder)), "spending reports")
    require_rows(_poverty(spark, folder), "poverty reports")
    target = job_folder(spark, "merged_panel", folder) + "/panel"
    return write_table(spark, _merged_panel(spark, folder), target)


def merged_panel_split(spark: SparkSession, folder: str) -> DataFrame:
    """The merged panel with VMBO split into its learning paths, beside spending and poverty."""
    return P.merged_panel_split(
        enrollment_panel_split(spark, folder),
        S.expenses_budget_totals(_spending(spark, folder)),
        PV.poverty_rate(_poverty(spark, folder)),
    )


def merged_panel_complete(spark: SparkSession, folder: str) -> DataFrame:
    """Panel rows with every measure present."""
    return P.merged_panel_complete(_merged_panel(spark, folder))


def complete_municipalities(spark: SparkSession, folder: str) -> DataFrame:
    """Municipalities with at least one complete year."""
    return P.complete_municipalities(P.merged_panel_complete(_merged_panel(spark, folder)))


def merged_panel_long(spark: SparkSession, folder: str) -> DataFrame:
    """The panel as one row per year, municipality and measure."""
    return P.merged_panel_long(_merged_panel(spark, folder))


def national_totals_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """National yearly totals of the panel measures."""
    return P.national_totals_by_year(_merged_panel(spark, folder))


def panel_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Years each source covers per municipality, and complete years."""
    return P.panel_coverage(_merged_panel(spark, folder))


def unmatched_municipality_names(spark: SparkSession, folder: str) -> DataFrame:
    """Names that occur in only some sources."""
    return P.unmatched_municipality_names(_source_names(spark, folder))


def panel_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Years missing inside each source's coverage of a municipality."""
    return P.panel_gaps(_source_names(spark, folder))


def panel_years(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted years per source and for the panel."""
    return P.panel_years(_source_names(spark, folder))


def panel_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Change against the previous available year per municipality."""
    return P.panel_year_over_year(_merged_panel(spark, folder))


def spending_per_pupil(spark: SparkSession, folder: str) -> DataFrame:
    """Budgeted euros per enrolled pupil."""
    return P.spending_per_pupil(_merged_panel(spark, folder))


def enrollment_trend_slope(spark: SparkSession, folder: str) -> DataFrame:
    """Linear yearly trend of total enrollment per municipality."""
    return P.enrollment_trend_slope(E.enrollment_totals(_enrollment_panel(spark, folder)))


def enrollment_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next year's total enrollment per municipality from its trend."""
    return P.enrollment_forecast(E.enrollment_totals(_enrollment_panel(spark, folder)))


def report_enrollment_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly enrollment levels for the chosen municipalities."""
    return R.report_enrollment_levels(_enrollment_panel(spark, folder, DEFAULT_CITIES), DEFAULT_CITIES)


def report_enrollment_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Total enrollment as a year by chosen municipality matrix."""
    panel = E.enrollment_panel(
        _chosen(E.regional_counts(_regional(spark, folder)), DEFAULT_CITIES),
        _chosen(E.primary_by_name(_primary(spark, folder), _codes(spark, folder)), DEFAULT_CITIES),
        _chosen(E.enrollment_secondary(_secondary(spark, folder)), DEFAULT_CITIES),
    )
    return R.report_enrollment_matrix(panel, DEFAULT_CITIES)


def report_municipal_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Enrollment levels beside spending and poverty for the chosen municipalities."""
    return R.report_municipal_profile(_merged_panel(spark, folder, DEFAULT_CITIES), DEFAULT_CITIES)


def municipality_reports(
    spark: SparkSession, folder: str, municipalities: Sequence[str] | None = None
) -> DataFrame:
    """Sorted yearly profile series of the chosen municipalities (default: all), also written as a table."""
    rows = R.municipality_reports(_merged_panel(spark, folder, municipalities), municipalities)
    order = ("municipality", "position")
    target = job_folder(spark, "municipality_reports", folder) + "/series"
    return write_table(spark, rows.orderBy(*order), target).orderBy(*order)


def report_track_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Nine enrollment series per chosen municipality and year, long."""
    return R.report_track_trends(_merged_panel(spark, folder, DEFAULT_CITIES), DEFAULT_CITIES)


# ------------------------------------------------------------------ panel by current municipality


def _locations(spark, folder):
    return _t(spark, folder, "secondary_locations")


def _placed_facts(spark, folder) -> DataFrame:
    """Every fact of the panel's sources beside the municipality it belongs to, written as a table."""
    facts = LP.stack_facts(
        LP.primary_facts(_primary(spark, folder)),
        LP.secondary_facts(_secondary(spark, folder), _locations(spark, folder)),
        LP.named_facts("regional", E.regional_counts(_regional(spark, folder))),
        LP.budget_facts(S.spending_revision_current(_spending(spark, folder))),
        LP.named_facts("poverty", PV.poverty_rate(_poverty(spark, folder))),
    )
    return write_table(spark, LP.place_facts(facts, _codes(spark, folder)), job_folder(spark, "clean_panel", folder) + "/facts")


def clean_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The panel with one row per year and current municipality, every fact counted once.

    Facts without a year or municipality are written to a table of their own.
    """
    facts = _placed_facts(spark, folder)
    write_table(spark, LP.unplaced_facts(facts), job_folder(spark, "clean_panel", folder) + "/unplaced")
    return LP.clean_panel(facts, _codes(spark, folder))


def secondary_commuter_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Secondary pupils who live in each municipality beside those who attend school there."""
    residents = E.regional_counts(_regional(spark, folder), measures=E.RESIDENT_PUPILS)
    attending = LP.secondary_facts(_secondary(spark, folder), _locations(spark, folder))
    codes = _codes(spark, folder)
    facts = LP.place_facts(LP.stack_facts(LP.named_facts("regional", residents), attending), codes)
    return LP.secondary_commuter_balance(facts, codes)


def poverty_group_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """School tracks and spending per pupil from the fifth of municipalities with least child poverty to that with most."""
    return LP.poverty_group_outcomes(LP.clean_panel(_placed_facts(spark, folder), _codes(spark, folder)))


def knowledge_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Municipalities, provinces, schools, boards and yearly observations as linked triples."""
    codes = _codes(spark, folder)
    panel = LP.clean_panel(_placed_facts(spark, folder), codes)
    return LP.knowledge_graph(panel, _secondary(spark, folder), _locations(spark, folder), codes)


def municipality_name_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """For each name in the sources that the code lookup does not know, the municipality it most resembles."""
    names = {
        "regional": E.regional_counts(_regional(spark, folder)).select("municipality"),
        "spending": S.detail_rows(_spending(spark, folder)).select("municipality"),
        "poverty": PV.poverty_detail(_poverty(spark, folder)).select("municipality"),
        "secondary": _secondary(spark, folder).select("plaatsnaam_vestiging"),
    }
    rows = [df.toDF("name").select(F.lit(source).alias("source"), "name") for source, df in names.items()]
    # The reports' own name of a municipality that the lookup calls otherwise needs no repair.
    stacked = reduce(DataFrame.union, rows).where(~F.col("name").isin(*MUNICIPALITY_ALIASES.values()))
    return name_suggestions(stacked, _codes(spark, folder))


def school_track_separation(spark: SparkSession, folder: str) -> DataFrame:
    """How far the secondary schools of each municipality separate pupils by track, per year."""
    return MA.school_track_separation(_secondary(spark, folder), _locations(spark, folder), _codes(spark, folder))


def primary_pupil_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Primary pupils per municipality and age for the next five years."""
    return MA.primary_pupil_projection(_primary(spark, folder), _codes(spark, folder))


def published_figure_history(spark: SparkSession, folder: str) -> DataFrame:
    """Spending and child poverty figures with the dates between which each was the latest published."""
    return figure_history(_spending(spark, folder), _t(spark, folder, "poverty_release_lines"))


def spending_effect(spark: SparkSession, folder: str) -> DataFrame:
    """How the share of higher tracks moves with spending per pupil and child poverty within municipalities.

    Each municipality is compared with itself over the years, and each year's
    national level is taken out. One row per term.
    """
    panel = LP.clean_panel(_placed_facts(spark, folder), _codes(spark, folder)).where(
        "education_expenses is not null and child_poverty_rate is not null and total_enrollment > 0 and secondary_total > 0"
    )
    rows = panel.select(
        "current_code",
        "year",
        ((F.col("havo") + F.col("vwo") + F.col("havo_vwo")) / F.col("secondary_total")).alias("higher_tracks"),
        (F.col("education_expenses").cast("double") / F.col("total_enrollment")).alias("spending"),
        F.col("child_poverty_rate").alias("poverty"),
    )
    rows = write_table(spark, rows, job_folder(spark, "spending_effect", folder) + "/rows")
    found = two_way_effects(rows, "higher_tracks", ("spending", "poverty"), "current_code", "year")
    size = rows.agg(F.count("*"), F.count_distinct("current_code")).first()
    schema = "term string, coefficient double, standard_error double, rows bigint, municipalities bigint"
    return spark.createDataFrame([(term, *numbers, *size) for term, numbers in found.items()], schema)


def _regression_rows(spark, folder) -> DataFrame:
    panel = _merged_panel(spark, folder)
    per_pupil = P.spending_per_pupil(panel).groupBy(*P.PANEL_KEYS).agg(F.max("euros_per_pupil").alias("euros_per_pupil"))
    shares = E.track_shares(E.enrollment_secondary(_secondary(spark, folder))).groupBy(*P.PANEL_KEYS).agg(
        *[F.max(f"{t}_share").alias(f"{t}_share") for t in ("vmbo", "havo", "vwo", "praktijk")]
    )
    rates = panel.groupBy(*P.PANEL_KEYS).agg(F.max("child_poverty_rate").alias("child_poverty_rate"))
    return rates.join(per_pupil, list(P.PANEL_KEYS)).join(shares, list(P.PANEL_KEYS))


REGRESSION_FEATURES = ("euros_per_pupil", "vmbo_share", "havo_share", "vwo_share", "praktijk_share")


def poverty_rate_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Least squares of the poverty rate on spending per pupil and the track mix."""
    fit = ols_fit(_regression_rows(spark, folder), "child_poverty_rate", REGRESSION_FEATURES)
    return ols_table(spark, fit)


def municipality_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Municipalities clustered by enrollment mix, spending per pupil and poverty rate."""
    return profile_clusters(_regression_rows(spark, folder), (*REGRESSION_FEATURES, "child_poverty_rate"))
