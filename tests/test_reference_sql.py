"""Every job with a SQL statement of its result returns the same rows as DuckDB does.

The SQL is written independently of the Spark plans (see the ``*_sql``
modules), over the sf0.01 tables and over the small tables full of nulls,
repeats and unknown codes.
"""

from __future__ import annotations

import os

import pytest

from statpanel import jobs
from statpanel.plans import enrollment_sql as ES
from statpanel.plans import lineage_sql as LS
from statpanel.plans import panel_sql as PS
from statpanel.plans import report_sql as RS
from tests.rows import difference, duckdb_rows, spark_rows

CASES = {
    "clean_panel": (jobs.clean_panel, LS.CLEAN_PANEL_SQL, None),
    "secondary_commuter_balance": (jobs.secondary_commuter_balance, LS.SECONDARY_COMMUTER_BALANCE_SQL, None),
    "poverty_group_outcomes": (jobs.poverty_group_outcomes, LS.POVERTY_GROUP_OUTCOMES_SQL, None),
    "knowledge_graph": (jobs.knowledge_graph, LS.KNOWLEDGE_GRAPH_SQL, None),
    "source_datasheet": (jobs.source_datasheet, LS.SOURCE_DATASHEET_SQL, None),
    "report_body_rows": (jobs.report_body_rows, RS.REPORT_BODY_ROWS_SQL, None),
    "spending_cells": (jobs.spending_cells, RS.SPENDING_CELLS_SQL, None),
    "expenses_detail": (jobs.expenses_detail, RS.EXPENSES_DETAIL_SQL, None),
    "expenses_budget": (jobs.expenses_budget, RS.EXPENSES_BUDGET_SQL, None),
    "negative_spending_cells": (jobs.negative_spending_cells, RS.NEGATIVE_SPENDING_CELLS_SQL, None),
    "spending_category_catalog": (jobs.spending_category_catalog, RS.SPENDING_CATEGORY_CATALOG_SQL, None),
    "spending_category_shares": (jobs.spending_category_shares, RS.SPENDING_CATEGORY_SHARES_SQL, None),
    "spending_revision_diff": (jobs.spending_revision_diff, RS.SPENDING_REVISION_DIFF_SQL, None),
    "spending_revision_upsert": (jobs.spending_revision_upsert, RS.SPENDING_REVISION_UPSERT_SQL, None),
    "dataset_file_by_prefix": (jobs.dataset_file_by_prefix, RS.DATASET_FILE_BY_PREFIX_SQL, None),
    "report_file_inventory": (jobs.report_file_inventory, RS.REPORT_FILE_INVENTORY_SQL, None),
    "regional_primary_outer_join": (jobs.regional_primary_outer_join, ES.REGIONAL_PRIMARY_OUTER_JOIN_SQL, None),
    "report_enrollment_levels": (jobs.report_enrollment_levels, ES.REPORT_ENROLLMENT_LEVELS_SQL, None),
    "secondary_duplicate_deliveries": (
        jobs.secondary_duplicate_deliveries,
        ES.SECONDARY_DUPLICATE_DELIVERIES_SQL,
        None,
    ),
    "secondary_deduplicated": (jobs.secondary_deduplicated, ES.SECONDARY_DEDUPLICATED_SQL, None),
    "report_municipal_profile": (jobs.report_municipal_profile, PS.REPORT_MUNICIPAL_PROFILE_SQL, None),
    "report_track_trends": (jobs.report_track_trends, PS.REPORT_TRACK_TRENDS_SQL, None),
    "unmatched_municipality_names": (jobs.unmatched_municipality_names, PS.UNMATCHED_MUNICIPALITY_NAMES_SQL, None),
    "panel_years": (jobs.panel_years, PS.PANEL_YEARS_SQL, None),
    "panel_gaps": (jobs.panel_gaps, PS.PANEL_GAPS_SQL, None),
    "enrollment_trend_slope": (jobs.enrollment_trend_slope, PS.ENROLLMENT_TREND_SLOPE_SQL, None),
    "enrollment_forecast": (jobs.enrollment_forecast, PS.ENROLLMENT_FORECAST_SQL, None),
    "expenses_totals": (jobs.expenses_totals, RS.EXPENSES_TOTALS_SQL, None),
    "expenses_budget_totals": (jobs.expenses_budget_totals, RS.EXPENSES_BUDGET_TOTALS_SQL, None),
    "regional_counts": (jobs.regional_counts, RS.REGIONAL_COUNTS_SQL, None),
    "poverty_detail": (jobs.poverty_detail, RS.POVERTY_DETAIL_SQL, None),
    "poverty_rate": (jobs.poverty_rate, RS.POVERTY_RATE_SQL, None),
    "national_child_poverty": (jobs.national_child_poverty, RS.NATIONAL_CHILD_POVERTY_SQL, None),
    "enrollment_primary": (jobs.enrollment_primary, ES.ENROLLMENT_PRIMARY_SQL, None),
    "primary_by_code": (jobs.primary_by_code, ES.PRIMARY_BY_CODE_SQL, None),
    "primary_age_distribution": (jobs.primary_age_distribution, ES.PRIMARY_AGE_DISTRIBUTION_SQL, None),
    "enrollment_secondary": (jobs.enrollment_secondary, ES.ENROLLMENT_SECONDARY_SQL, None),
    "enrollment_secondary_long": (jobs.enrollment_secondary_long, ES.ENROLLMENT_SECONDARY_LONG_SQL, None),
    "province_secondary_enrollment": (
        jobs.province_secondary_enrollment,
        ES.PROVINCE_SECONDARY_ENROLLMENT_SQL,
        None,
    ),
    "enrollment_panel": (jobs.enrollment_panel, ES.ENROLLMENT_PANEL_SQL, None),
    "enrollment_totals": (jobs.enrollment_totals, ES.ENROLLMENT_TOTALS_SQL, None),
    "enrollment_secondary_split": (jobs.enrollment_secondary_split, ES.ENROLLMENT_SECONDARY_SPLIT_SQL, None),
    "enrollment_panel_split": (jobs.enrollment_panel_split, ES.ENROLLMENT_PANEL_SPLIT_SQL, None),
    "merged_panel_split": (jobs.merged_panel_split, PS.MERGED_PANEL_SPLIT_SQL, None),
    "top_budget_municipalities": (jobs.top_budget_municipalities, RS.TOP_BUDGET_MUNICIPALITIES_SQL, None),
    "top_poverty_municipalities": (jobs.top_poverty_municipalities, RS.TOP_POVERTY_MUNICIPALITIES_SQL, None),
    "poverty_threshold_matrix": (jobs.poverty_threshold_matrix, RS.POVERTY_THRESHOLD_MATRIX_SQL, None),
    "budget_vs_actual": (jobs.budget_vs_actual, RS.BUDGET_VS_ACTUAL_SQL, None),
    "budget_task_shares": (jobs.budget_task_shares, RS.BUDGET_TASK_SHARES_SQL, None),
    "spending_file_years": (jobs.spending_file_years, RS.SPENDING_FILE_YEARS_SQL, None),
    "report_headers": (jobs.report_headers, RS.REPORT_HEADERS_SQL, None),
    "track_shares": (jobs.track_shares, ES.TRACK_SHARES_SQL, None),
    "enrollment_secondary_by_grade": (jobs.enrollment_secondary_by_grade, ES.ENROLLMENT_SECONDARY_BY_GRADE_SQL, None),
    "board_enrollment": (jobs.board_enrollment, ES.BOARD_ENROLLMENT_SQL, None),
    "school_location_counts": (jobs.school_location_counts, ES.SCHOOL_LOCATION_COUNTS_SQL, None),
    "secondary_place_names": (jobs.secondary_place_names, ES.SECONDARY_PLACE_NAMES_SQL, None),
    "track_label_catalog": (jobs.track_label_catalog, ES.TRACK_LABEL_CATALOG_SQL, None),
    "school_size_quantiles": (jobs.school_size_quantiles, ES.SCHOOL_SIZE_QUANTILES_SQL, None),
    "lookup_duplicate_codes": (jobs.lookup_duplicate_codes, ES.LOOKUP_DUPLICATE_CODES_SQL, None),
    "municipality_dimension": (jobs.municipality_dimension, ES.MUNICIPALITY_DIMENSION_SQL, None),
    "primary_unknown_codes": (jobs.primary_unknown_codes, ES.PRIMARY_UNKNOWN_CODES_SQL, None),
    "primary_repeated_rows": (jobs.primary_repeated_rows, ES.PRIMARY_REPEATED_ROWS_SQL, None),
    "school_openings_closings": (jobs.school_openings_closings, ES.SCHOOL_OPENINGS_CLOSINGS_SQL, None),
    "spending_per_pupil": (jobs.spending_per_pupil, PS.SPENDING_PER_PUPIL_SQL, None),
    "national_totals_by_year": (jobs.national_totals_by_year, PS.NATIONAL_TOTALS_BY_YEAR_SQL, None),
    "panel_coverage": (jobs.panel_coverage, PS.PANEL_COVERAGE_SQL, None),
    "merged_panel_long": (jobs.merged_panel_long, PS.MERGED_PANEL_LONG_SQL, None),
    "panel_year_over_year": (jobs.panel_year_over_year, PS.PANEL_YEAR_OVER_YEAR_SQL, None),
    "report_task_breakdown": (jobs.report_task_breakdown, RS.REPORT_TASK_BREAKDOWN_SQL, None),
    "report_parse_errors": (jobs.report_parse_errors, RS.REPORT_PARSE_ERRORS_SQL, None),
    "report_enrollment_matrix": (jobs.report_enrollment_matrix, ES.REPORT_ENROLLMENT_MATRIX_SQL, None),
    "municipality_code_lineage": (jobs.municipality_code_lineage, ES.MUNICIPALITY_CODE_LINEAGE_SQL, None),
    "primary_by_lineage": (jobs.primary_by_lineage, ES.PRIMARY_BY_LINEAGE_SQL, None),
    "merged_panel": (jobs.merged_panel, PS.MERGED_PANEL_SQL, None),
    "merged_panel_complete": (jobs.merged_panel_complete, PS.MERGED_PANEL_COMPLETE_SQL, None),
    "complete_municipalities": (jobs.complete_municipalities, PS.COMPLETE_MUNICIPALITIES_SQL, None),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, name, scale):
    job, sql, columns = CASES[name]
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables under TEST_DATA_DIR")
    df = job(spark, folder)
    if columns:
        df = df.select(*columns)
    sql_columns, expected = duckdb_rows(sql, folder)
    got = spark_rows(df)
    assert df.columns == sql_columns
    assert got == expected, difference(got, expected)
