"""DuckDB SQL that states independently what the jobs by current municipality and the datasheet return.

Each constant is a complete query over the input tables registered as views
under their own names; tests compare the Spark jobs with it.
"""

from __future__ import annotations

from statpanel.plans.enrollment_sql import CODE_LINEAGE, MUNICIPALITY_DIMENSION_SQL, TRACK
from statpanel.plans.panel_sql import MEASURES
from statpanel.plans.report_sql import (
    ALL_BODIES,
    POVERTY_RATE_SQL,
    REGIONAL_BODY,
    REGIONAL_COUNTS_SQL,
    REGIONAL_PREFIX,
    SPENDING_REVISION_UPSERT_SQL,
)

_TRACKS = {"praktijk": "PRAKTIJK", "havo_vwo": "HAVO/VWO", "vmbo": "VMBO", "havo": "HAVO", "vwo": "VWO"}
_TRACK_SUMS = ", ".join(f"sum(CASE WHEN track = '{label}' THEN pupils ELSE 0 END) AS {name}" for name, label in _TRACKS.items())
_LABELS = ", ".join(f"'{label}'" for label in _TRACKS.values())
_COUNTS = ("primary_total", "mbo1", "mbo2", "hbo", "wo", *_TRACKS, "other_tracks")

LINEAGES = f"""{CODE_LINEAGE}, dimension AS ({MUNICIPALITY_DIMENSION_SQL}), codes AS (
    SELECT l.code, p.current_code FROM lineage l JOIN per_lineage p USING (lineage_id)
), names AS (
    SELECT DISTINCT m.gemeente_name AS name, c.current_code
    FROM municipality_codes m JOIN codes c ON m.gemeente_code = c.code
), schools AS (
    SELECT brinvestigingsnummer, plaatsnaam, gemeentenummer AS code FROM secondary_locations
    QUALIFY row_number() OVER (PARTITION BY brinvestigingsnummer, plaatsnaam ORDER BY registratie_id DESC) = 1
)"""


def _by_name(query: str) -> str:
    """Distinct rows of ``query`` with the current code of the municipality they name."""
    return f"""SELECT r.*, n.current_code FROM (SELECT DISTINCT * FROM ({query})) r
    JOIN names n ON n.name = CASE WHEN r.municipality = 'Utrecht (gemeente)' THEN 'Utrecht' ELSE r.municipality END"""


SECONDARY_BY_LINEAGE = f"""secondary_rows AS (
    SELECT DISTINCT * EXCLUDE (_id) FROM secondary_enrollment
), secondary_tracks AS (
    SELECT *, onderwijstype_vo_en_leer_of_verblijfsjaar AS label, {TRACK} AS track, coalesce(aantal_leerlingen, 0) AS pupils
    FROM secondary_rows WHERE leerjaar IS NOT NULL
), secondary_part AS (
    SELECT s.schooljaar AS year, c.current_code, {_TRACK_SUMS},
           sum(CASE WHEN track NOT IN ({_LABELS}) THEN pupils ELSE 0 END) AS other_tracks
    FROM secondary_tracks s
    JOIN schools r ON r.brinvestigingsnummer = s.brinvestigingsnummer AND r.plaatsnaam = s.plaatsnaam_vestiging
    JOIN codes c ON c.code = r.code
    WHERE track IS NOT NULL GROUP BY ALL
)"""

CLEAN_PANEL = f"""{LINEAGES}, {SECONDARY_BY_LINEAGE}, primary_part AS (
    SELECT p.peiljaar AS year, c.current_code,
           sum(CASE WHEN aantal_leerlingen = -1 THEN 0 ELSE aantal_leerlingen END) AS primary_total
    FROM (SELECT DISTINCT * FROM primary_enrollment) p JOIN codes c ON c.code = p.gemeentenummer GROUP BY ALL
), regional_part AS (
    SELECT year, current_code, sum(mbo1) AS mbo1, sum(mbo2) AS mbo2, sum(hbo) AS hbo, sum(wo) AS wo
    FROM ({_by_name(REGIONAL_COUNTS_SQL)}) GROUP BY ALL
), spending_part AS (
    SELECT year, current_code, sum(total) AS education_expenses
    FROM ({SPENDING_REVISION_UPSERT_SQL}) s
    JOIN names n ON n.name = CASE WHEN s.municipality = 'Utrecht (gemeente)' THEN 'Utrecht' ELSE s.municipality END
    WHERE report_type = 'Begroting' GROUP BY ALL
), poverty_part AS (
    SELECT year, current_code, max(child_poverty_rate) AS child_poverty_rate FROM ({_by_name(POVERTY_RATE_SQL)}) GROUP BY ALL
), keys AS (
    SELECT year, current_code FROM primary_part UNION SELECT year, current_code FROM secondary_part
    UNION SELECT year, current_code FROM regional_part UNION SELECT year, current_code FROM spending_part
    UNION SELECT year, current_code FROM poverty_part
), sums AS (
    SELECT * FROM keys LEFT JOIN primary_part USING (year, current_code) LEFT JOIN secondary_part USING (year, current_code)
    LEFT JOIN regional_part USING (year, current_code) LEFT JOIN spending_part USING (year, current_code)
    LEFT JOIN poverty_part USING (year, current_code)
), clean_panel AS (
    SELECT CAST(year AS INTEGER) AS year, current_code, d.name AS municipality,
           CASE WHEN coalesce({", ".join(_COUNTS)}) IS NOT NULL
                THEN {" + ".join(f"coalesce({c}, 0)" for c in _COUNTS)} END AS total_enrollment,
           mbo1 + mbo2 AS mbo_total, {" + ".join(_TRACKS)} AS secondary_total, {", ".join(_COUNTS)},
           CAST(education_expenses AS DECIMAL(18,3)) AS education_expenses, child_poverty_rate
    FROM sums JOIN dimension d ON d.code = current_code WHERE year IS NOT NULL
)"""

CLEAN_PANEL_SQL = f"WITH RECURSIVE {CLEAN_PANEL} SELECT year, current_code, municipality, {MEASURES} FROM clean_panel"

_RESIDENTS = REGIONAL_PREFIX + "Voortgezet onderwijs"
SECONDARY_COMMUTER_BALANCE_SQL = f"""
WITH RECURSIVE {CLEAN_PANEL}, {REGIONAL_BODY}, residents AS (
    SELECT CAST(cells[1] AS INTEGER) AS year, cells[2] AS municipality,
           CAST(cells[list_position(header, '{_RESIDENTS}')] AS BIGINT) AS pupils
    FROM regional_body
), resident_part AS (
    SELECT year, current_code, sum(pupils) AS resident_pupils FROM ({_by_name("FROM residents")}) GROUP BY ALL
)
SELECT year, current_code, municipality, resident_pupils, secondary_total + other_tracks AS attending_pupils,
       secondary_total + other_tracks - resident_pupils AS net_inflow,
       CASE WHEN resident_pupils <> 0 THEN CAST(secondary_total + other_tracks AS DOUBLE) / resident_pupils END AS attendance_ratio
FROM clean_panel JOIN resident_part USING (year, current_code)
WHERE resident_pupils IS NOT NULL AND secondary_total IS NOT NULL
"""

_FIVE = " + ".join(f"coalesce({track}, 0)" for track in _TRACKS)
_SHARES = ", ".join(f"sum(coalesce({track}, 0)) / nullif(sum({_FIVE}), 0) AS {track}_share" for track in _TRACKS)
POVERTY_GROUP_OUTCOMES_SQL = f"""
WITH RECURSIVE {CLEAN_PANEL}, ranked AS (
    SELECT *, CAST(1 + (5 * (row_number() OVER (PARTITION BY year ORDER BY child_poverty_rate, current_code) - 1))
                   // count(*) OVER (PARTITION BY year) AS INTEGER) AS poverty_group
    FROM clean_panel WHERE child_poverty_rate IS NOT NULL
)
SELECT year, poverty_group, count(*) AS municipalities, min(child_poverty_rate) AS min_rate, max(child_poverty_rate) AS max_rate,
       1000 * CAST(sum(education_expenses) FILTER (total_enrollment IS NOT NULL) AS DOUBLE)
           / nullif(sum(total_enrollment) FILTER (education_expenses IS NOT NULL), 0) AS euros_per_pupil,
       {_SHARES}
FROM ranked GROUP BY year, poverty_group
"""

_FIGURES = " UNION ALL ".join(
    f"SELECT 'observation:' || current_code || ':' || year, '{m.strip()}', NULL, CAST({m} AS DOUBLE) FROM clean_panel WHERE {m} IS NOT NULL"
    for m in ("year", *MEASURES.split(","))
)
KNOWLEDGE_GRAPH_SQL = f"""
WITH RECURSIVE {CLEAN_PANEL}, municipality AS (
    SELECT DISTINCT d.* FROM dimension d JOIN codes c ON c.current_code = d.code
), triples (subject, predicate, object, value) AS (
    SELECT 'municipality:' || code, 'name', name, CAST(NULL AS DOUBLE) FROM municipality
    UNION SELECT 'municipality:' || code, 'in_province', 'province:' || province, NULL FROM municipality
    UNION SELECT 'school:' || brinvestigingsnummer, 'run_by', 'board:' || bevoegd_gezag, NULL FROM secondary_enrollment
    UNION SELECT 'school:' || s.brinvestigingsnummer, 'in_municipality', 'municipality:' || c.current_code, NULL
    FROM secondary_enrollment s
    JOIN schools r ON r.brinvestigingsnummer = s.brinvestigingsnummer AND r.plaatsnaam = s.plaatsnaam_vestiging
    JOIN codes c ON c.code = r.code
    UNION SELECT 'observation:' || current_code || ':' || year, 'of', 'municipality:' || current_code, NULL FROM clean_panel
    UNION ({_FIGURES})
)
SELECT * FROM triples WHERE subject IS NOT NULL AND coalesce(object, CAST(value AS VARCHAR)) IS NOT NULL
"""


def _column_values(dataset: str, table: str) -> str:
    return f"""SELECT '{dataset}', name, value FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM {table})
    UNPIVOT INCLUDE NULLS (value FOR name IN (*))"""


def _report_values(dataset: str, keys: tuple[str, ...]) -> str:
    names = "CASE i " + " ".join(f"WHEN {k} THEN '{name}'" for k, name in enumerate(keys, 1)) + " ELSE header[i] END"
    return f"""SELECT '{dataset}', {names}, cells[i] FROM {dataset}_body, unnest(range(1, length(header) + 1)) AS t(i)"""


SOURCE_DATASHEET_SQL = f"""
WITH {ALL_BODIES}, cells_of (dataset, "column", value) AS (
    {_column_values("codes", "municipality_codes")}
    UNION ALL {_column_values("primary", "primary_enrollment")}
    UNION ALL {_column_values("secondary", "secondary_enrollment")}
    UNION ALL {_report_values("spending", ("municipality", "report_type", "task"))}
    UNION ALL {_report_values("regional", ("year", "municipality"))}
    UNION ALL {_report_values("poverty", ("year", "municipality", "income_threshold"))}
), counted AS (
    SELECT dataset, "column", value, count(*) AS n FROM cells_of GROUP BY ALL
)
SELECT dataset, "column", CAST(sum(n) AS BIGINT) AS rows,
       CAST(coalesce(sum(n) FILTER (value IS NULL), 0) AS BIGINT) AS missing, count(value) AS distinct_values,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_rows
FROM counted GROUP BY dataset, "column"
"""

SCHOOL_TRACK_SEPARATION_SQL = f"""WITH RECURSIVE {LINEAGES}, {SECONDARY_BY_LINEAGE}, mix AS (
    SELECT s.schooljaar AS year, c.current_code, s.brinvestigingsnummer AS school, track, sum(pupils) AS n
    FROM secondary_tracks s
    JOIN schools r ON r.brinvestigingsnummer = s.brinvestigingsnummer AND r.plaatsnaam = s.plaatsnaam_vestiging
    JOIN codes c ON c.code = r.code
    WHERE track IN ({_LABELS}) GROUP BY ALL HAVING sum(pupils) > 0
), by_school AS (
    SELECT year, current_code, count(*) AS schools, sum(n) AS pupils, sum(n * ln(n)) AS term
    FROM (SELECT year, current_code, school, sum(n) AS n FROM mix GROUP BY ALL) GROUP BY ALL
), by_track AS (
    SELECT year, current_code, count(*) AS tracks, sum(n * ln(n)) AS term
    FROM (SELECT year, current_code, track, sum(n) AS n FROM mix GROUP BY ALL) GROUP BY ALL
), cells AS (SELECT year, current_code, sum(n * ln(n)) AS term FROM mix GROUP BY ALL)
SELECT year, current_code, d.name AS municipality, schools, pupils::BIGINT AS pupils,
       CASE WHEN tracks > 1 THEN 1 - (s.term - c.term) / (pupils * ln(pupils) - t.term) END AS separation
FROM by_school s JOIN by_track t USING (year, current_code) JOIN cells c USING (year, current_code)
JOIN dimension d ON d.code = current_code"""
