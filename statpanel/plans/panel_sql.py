"""DuckDB SQL that states independently what the merged-panel jobs return.

Each constant is a complete query over the input tables registered as views
under their own names; tests compare the Spark jobs with it.
"""

from __future__ import annotations

from statpanel.plans.enrollment_sql import ENROLLMENT_PANEL, ENROLLMENT_PANEL_SPLIT_SQL
from statpanel.plans.report_sql import EXPENSES_BUDGET_TOTALS_SQL, POVERTY_RATE_SQL

_KEY_MATCH = "{a}.year IS NOT DISTINCT FROM {b}.year AND {a}.municipality IS NOT DISTINCT FROM {b}.municipality"

MEASURES = (
    "total_enrollment, secondary_total, primary_total, mbo1, mbo2, mbo_total, hbo, wo, "
    "havo, havo_vwo, praktijk, vmbo, vwo, other_tracks, education_expenses, child_poverty_rate"
)

MERGED_PANEL = f"""{ENROLLMENT_PANEL},
budget AS ({EXPENSES_BUDGET_TOTALS_SQL}),
poverty AS ({POVERTY_RATE_SQL}),
enrollment_budget AS (
    SELECT coalesce(e.year, b.year) AS year, coalesce(e.municipality, b.municipality) AS municipality,
           e.total AS total_enrollment, e.secondary_total, e.primary_total, e.mbo1, e.mbo2, e.mbo_total, e.hbo,
           e.wo, e.havo, e.havo_vwo, e.praktijk, e.vmbo, e.vwo, e.other_tracks, b.total AS education_expenses
    FROM enrollment_panel e FULL OUTER JOIN budget b ON {_KEY_MATCH.format(a="e", b="b")}
), merged_panel AS (
    SELECT coalesce(eb.year, p.year) AS year, coalesce(eb.municipality, p.municipality) AS municipality,
           eb.* EXCLUDE (year, municipality), p.child_poverty_rate
    FROM enrollment_budget eb FULL OUTER JOIN poverty p ON {_KEY_MATCH.format(a="eb", b="p")}
)"""

MERGED_PANEL_SQL = f"""
WITH {MERGED_PANEL}
SELECT year, municipality, {MEASURES} FROM merged_panel
"""

MERGED_PANEL_SPLIT_SQL = f"""
WITH enrollment_split AS ({ENROLLMENT_PANEL_SPLIT_SQL}),
budget AS ({EXPENSES_BUDGET_TOTALS_SQL}),
poverty AS ({POVERTY_RATE_SQL}),
enrollment_budget AS (
    SELECT coalesce(e.year, b.year) AS year, coalesce(e.municipality, b.municipality) AS municipality,
           e.* EXCLUDE (year, municipality) RENAME (total AS total_enrollment), b.total AS education_expenses
    FROM enrollment_split e FULL OUTER JOIN budget b ON {_KEY_MATCH.format(a="e", b="b")}
)
SELECT coalesce(eb.year, p.year) AS year, coalesce(eb.municipality, p.municipality) AS municipality,
       eb.* EXCLUDE (year, municipality), p.child_poverty_rate
FROM enrollment_budget eb FULL OUTER JOIN poverty p ON {_KEY_MATCH.format(a="eb", b="p")}
"""

_ALL_PRESENT = " AND ".join(f"{m.strip()} IS NOT NULL" for m in MEASURES.split(","))

MERGED_PANEL_COMPLETE_SQL = f"""
WITH {MERGED_PANEL}
SELECT year, municipality, {MEASURES} FROM merged_panel WHERE {_ALL_PRESENT}
"""

COMPLETE_MUNICIPALITIES_SQL = f"""
WITH {MERGED_PANEL}
SELECT municipality, count(*) AS complete_years, min(year) AS first_year, max(year) AS last_year
FROM merged_panel WHERE {_ALL_PRESENT}
GROUP BY municipality
"""

SPENDING_PER_PUPIL_SQL = f"""
WITH {MERGED_PANEL}
SELECT year, municipality, education_expenses, total_enrollment,
       CASE WHEN total_enrollment <> 0
            THEN CAST(education_expenses AS DOUBLE) * 1000.0 / CAST(total_enrollment AS DOUBLE) END AS euros_per_pupil
FROM merged_panel
WHERE education_expenses IS NOT NULL AND total_enrollment IS NOT NULL
"""

NATIONAL_TOTALS_BY_YEAR_SQL = f"""
WITH {MERGED_PANEL}
SELECT year, count(DISTINCT municipality) AS municipalities,
       CAST(sum(total_enrollment) AS BIGINT) AS total_enrollment, CAST(sum(primary_total) AS BIGINT) AS primary_total,
       CAST(sum(secondary_total) AS BIGINT) AS secondary_total, CAST(sum(mbo_total) AS BIGINT) AS mbo_total,
       CAST(sum(hbo) AS BIGINT) AS hbo, CAST(sum(wo) AS BIGINT) AS wo,
       CAST(sum(education_expenses) AS DECIMAL(18,3)) AS education_expenses,
       avg(child_poverty_rate) AS mean_child_poverty_rate
FROM merged_panel WHERE year IS NOT NULL
GROUP BY year
"""

PANEL_COVERAGE_SQL = f"""
WITH {MERGED_PANEL}
SELECT municipality, count(DISTINCT year) AS years,
       count(DISTINCT CASE WHEN primary_total IS NOT NULL THEN year END) AS primary_years,
       count(DISTINCT CASE WHEN coalesce(secondary_total, havo, havo_vwo, praktijk, vmbo, vwo, other_tracks) IS NOT NULL
                           THEN year END) AS secondary_years,
       count(DISTINCT CASE WHEN coalesce(mbo1, mbo2, hbo, wo) IS NOT NULL THEN year END) AS regional_years,
       count(DISTINCT CASE WHEN education_expenses IS NOT NULL THEN year END) AS spending_years,
       count(DISTINCT CASE WHEN child_poverty_rate IS NOT NULL THEN year END) AS poverty_years,
       count(DISTINCT CASE WHEN {_ALL_PRESENT} THEN year END) AS complete_years
FROM merged_panel WHERE municipality IS NOT NULL
GROUP BY municipality
"""

MERGED_PANEL_LONG_SQL = f"""
WITH {MERGED_PANEL}, typed AS (
    SELECT year, municipality, {", ".join(f"CAST({m.strip()} AS DOUBLE) AS {m.strip()}" for m in MEASURES.split(","))}
    FROM merged_panel
)
SELECT year, municipality, measure, value
FROM typed UNPIVOT (value FOR measure IN ({MEASURES}))
"""

PANEL_YEAR_OVER_YEAR_SQL = f"""
WITH {MERGED_PANEL}, reduced AS (
    SELECT year, municipality, sum(total_enrollment) AS total_enrollment,
           CAST(sum(education_expenses) AS DECIMAL(18,3)) AS education_expenses,
           max(child_poverty_rate) AS child_poverty_rate
    FROM merged_panel WHERE year IS NOT NULL AND municipality IS NOT NULL
    GROUP BY year, municipality
)
SELECT year, municipality, lag(year) OVER w AS prev_year,
       CAST(total_enrollment - lag(total_enrollment) OVER w AS BIGINT) AS enrollment_change,
       CAST(education_expenses - lag(education_expenses) OVER w AS DECIMAL(18,3)) AS expenses_change,
       child_poverty_rate - lag(child_poverty_rate) OVER w AS poverty_rate_change
FROM reduced
WINDOW w AS (PARTITION BY municipality ORDER BY year)
"""

CHOSEN_CITIES = "('Amsterdam', 'Eindhoven', 'Utrecht (gemeente)')"

REPORT_MUNICIPAL_PROFILE_SQL = f"""
WITH {MERGED_PANEL}
SELECT year, municipality, primary_total, secondary_total, mbo_total, hbo, wo, education_expenses, child_poverty_rate
FROM merged_panel WHERE municipality IN {CHOSEN_CITIES}
"""

REPORT_TRACK_TRENDS_SQL = f"""
WITH {MERGED_PANEL}, chosen AS (
    SELECT year, municipality, child_poverty_rate, primary_total, praktijk, vmbo, havo, vwo, havo_vwo, mbo_total, hbo, wo
    FROM merged_panel WHERE municipality IN {CHOSEN_CITIES}
)
SELECT year, municipality, child_poverty_rate, level, CAST(pupils AS BIGINT) AS pupils
FROM chosen UNPIVOT INCLUDE NULLS (pupils FOR level IN
    (primary_total, praktijk, vmbo, havo, vwo, havo_vwo, mbo_total, hbo, wo))
"""

# The names each source uses after its own cleaning, as (source, municipality, year).
SOURCE_NAMES = f"""{ENROLLMENT_PANEL},
budget AS ({EXPENSES_BUDGET_TOTALS_SQL}),
poverty AS ({POVERTY_RATE_SQL}),
source_names AS (
    SELECT 'regional' AS source, municipality, year FROM regional
    UNION ALL SELECT 'primary', municipality, year FROM primary_named
    UNION ALL SELECT 'secondary', municipality, year FROM secondary_wide
    UNION ALL SELECT 'spending', municipality, year FROM budget
    UNION ALL SELECT 'poverty', municipality, year FROM poverty
)"""

UNMATCHED_MUNICIPALITY_NAMES_SQL = f"""
WITH {SOURCE_NAMES}, per_name AS (
    SELECT municipality, list_sort(list(DISTINCT source)) AS sources
    FROM source_names WHERE municipality IS NOT NULL GROUP BY municipality
)
SELECT municipality, sources,
       list_sort(list_filter(['poverty', 'primary', 'regional', 'secondary', 'spending'],
                             lambda s: NOT list_contains(sources, s))) AS missing
FROM per_name
WHERE length(sources) < 5
"""

PANEL_YEARS_SQL = f"""
WITH {SOURCE_NAMES}, all_years AS (
    SELECT source, year FROM source_names
    UNION ALL
    SELECT 'panel', year FROM ({MERGED_PANEL_SQL})
)
SELECT source, list_sort(list(DISTINCT year)) AS years, min(year) AS first_year, max(year) AS last_year
FROM all_years WHERE year IS NOT NULL GROUP BY source
"""

PANEL_GAPS_SQL = f"""
WITH {SOURCE_NAMES}, present AS (
    SELECT DISTINCT source, municipality, year FROM source_names
    WHERE municipality IS NOT NULL AND year IS NOT NULL
), spans AS (
    SELECT source, municipality, year AS prev_year, lead(year) OVER (PARTITION BY source, municipality ORDER BY year)
           AS next_year
    FROM present
)
SELECT source, municipality, CAST(missing AS INTEGER) AS missing_year, prev_year, next_year
FROM spans, range(prev_year + 1, next_year) AS r(missing)
WHERE next_year - prev_year > 1
"""

_YEARLY_TOTALS = f"""{ENROLLMENT_PANEL}, yearly AS (
    SELECT year, municipality, sum(total) AS total FROM enrollment_panel
    WHERE total IS NOT NULL GROUP BY year, municipality
), fitted AS (
    SELECT municipality, count(*) AS years, min(year) AS first_year, max(year) AS last_year,
           regr_slope(total, year) AS slope, regr_intercept(total, year) AS intercept, avg(total) AS mean_total
    FROM yearly WHERE year IS NOT NULL GROUP BY municipality HAVING count(*) >= 2
)"""

ENROLLMENT_TREND_SLOPE_SQL = f"""
WITH {_YEARLY_TOTALS}
SELECT municipality, years, first_year, last_year, slope, mean_total FROM fitted
"""

ENROLLMENT_FORECAST_SQL = f"""
WITH {_YEARLY_TOTALS}, residuals AS (
    SELECT f.municipality, sqrt(avg(power(y.total - (f.intercept + f.slope * y.year), 2))) AS residual_sd
    FROM fitted f JOIN yearly y ON y.municipality IS NOT DISTINCT FROM f.municipality AND y.year IS NOT NULL
    GROUP BY f.municipality
)
SELECT f.municipality, f.last_year, CAST(f.last_year + 1 AS INTEGER) AS forecast_year,
       f.intercept + f.slope * (f.last_year + 1) AS forecast, r.residual_sd
FROM fitted f JOIN residuals r ON r.municipality IS NOT DISTINCT FROM f.municipality
"""
