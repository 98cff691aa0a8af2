"""DuckDB SQL that states independently what the enrollment jobs return.

Each constant is a complete query over the input tables registered as views
under their own names; tests compare the Spark jobs with it.
"""

from __future__ import annotations

from statpanel.plans.report_sql import REGIONAL_COUNTS_SQL

# Unicode word characters, as in the track rules.
_WORD = r"[\p{L}\p{Nd}\p{M}\p{Pc}]"

LOOKUP = """lookup AS (
    SELECT gemeente_code AS municipality_code,
           CASE WHEN gemeente_name = 'Utrecht' THEN 'Utrecht (gemeente)' ELSE gemeente_name END AS municipality
    FROM municipality_codes
)"""

PRIMARY_PER_CODE = """per_code AS (
    SELECT peiljaar AS year, gemeentenummer AS municipality_code,
           sum(CASE WHEN aantal_leerlingen = -1 THEN 0 ELSE aantal_leerlingen END) AS primary_total
    FROM primary_enrollment
    WHERE gemeentenummer IS NOT NULL
    GROUP BY peiljaar, gemeentenummer
)"""

PRIMARY_NAMED = f"""{LOOKUP}, {PRIMARY_PER_CODE}, primary_named AS (
    SELECT CAST(p.year AS INTEGER) AS year, l.municipality, CAST(p.primary_total AS BIGINT) AS primary_total
    FROM per_code p JOIN lookup l USING (municipality_code)
)"""

ENROLLMENT_PRIMARY_SQL = f"""
WITH {PRIMARY_NAMED}
SELECT * FROM primary_named
"""

PRIMARY_BY_CODE_SQL = """
SELECT CAST(peiljaar AS INTEGER) AS year, gemeentenummer AS municipality_code,
       CAST(sum(CASE WHEN aantal_leerlingen = -1 THEN 0 ELSE aantal_leerlingen END) AS BIGINT) AS pupils,
       CAST(sum(CASE WHEN aantal_leerlingen = -1 THEN 1 ELSE 0 END) AS BIGINT) AS suppressed,
       count(DISTINCT (brin_nummer, vestigingsnummer)) AS locations
FROM primary_enrollment
WHERE gemeentenummer IS NOT NULL
GROUP BY peiljaar, gemeentenummer
"""

PRIMARY_AGE_DISTRIBUTION_SQL = """
SELECT CAST(peiljaar AS INTEGER) AS year, CAST(leeftijd AS INTEGER) AS age,
       CAST(coalesce(sum(CASE WHEN aantal_leerlingen <> -1 THEN aantal_leerlingen END), 0) AS BIGINT) AS pupils,
       CAST(sum(CASE WHEN aantal_leerlingen = -1 THEN 1 ELSE 0 END) AS BIGINT) AS suppressed,
       count(*) AS rows,
       count(DISTINCT (brin_nummer, vestigingsnummer)) AS locations
FROM primary_enrollment
GROUP BY peiljaar, leeftijd
"""


def _classified(split: bool) -> str:
    upper = r"^({w}{{4}} [A-Z]{{2}})" if split else r"^({w}{{4}}) [A-Z]{{2}}"
    return upper.format(w=_WORD)


TRACK_TEMPLATE = """CASE
               WHEN label = 'Praktijkonderwijs alle vj' THEN 'PRAKTIJK'
               WHEN label IN ('Brugjaar 1-2', 'HAVO/VWO lj 3') THEN 'HAVO/VWO'
               WHEN regexp_matches(label, '{upper}') THEN regexp_extract(label, '{upper}', 1)
               WHEN regexp_matches(label, '{lower}') THEN regexp_extract(label, '{lower}', 1)
           END"""

SECONDARY_CLASSIFIED_TEMPLATE = """secondary_named AS (
    SELECT schooljaar, leerjaar, aantal_leerlingen,
           onderwijstype_vo_en_leer_of_verblijfsjaar AS label,
           upper(substr(plaatsnaam_vestiging, 1, 1)) || lower(substr(plaatsnaam_vestiging, 2)) AS place
    FROM secondary_enrollment
), secondary_classified AS (
    SELECT CAST(schooljaar AS INTEGER) AS year,
           CASE WHEN place = 'Utrecht' THEN 'Utrecht (gemeente)' ELSE place END AS municipality,
           CAST(leerjaar AS INTEGER) AS grade,
           {track} AS track,
           coalesce(aantal_leerlingen, 0) AS pupils
    FROM secondary_named
    WHERE leerjaar IS NOT NULL AND place IS NOT NULL
)"""

_LOWER = r"^({w}{{3,4}}) [a-z]{{2}}".format(w=_WORD)
TRACK = TRACK_TEMPLATE.format(upper=_classified(False), lower=_LOWER)
SECONDARY_CLASSIFIED = SECONDARY_CLASSIFIED_TEMPLATE.format(track=TRACK)
SECONDARY_CLASSIFIED_SPLIT = SECONDARY_CLASSIFIED_TEMPLATE.format(
    track=TRACK_TEMPLATE.format(upper=_classified(True), lower=_LOWER)
)

SECONDARY_WIDE = f"""{SECONDARY_CLASSIFIED}, secondary_wide AS (
    SELECT year, municipality,
           CAST(sum(CASE WHEN track = 'PRAKTIJK' THEN pupils ELSE 0 END) AS BIGINT) AS praktijk,
           CAST(sum(CASE WHEN track = 'HAVO/VWO' THEN pupils ELSE 0 END) AS BIGINT) AS havo_vwo,
           CAST(sum(CASE WHEN track = 'VMBO' THEN pupils ELSE 0 END) AS BIGINT) AS vmbo,
           CAST(sum(CASE WHEN track = 'HAVO' THEN pupils ELSE 0 END) AS BIGINT) AS havo,
           CAST(sum(CASE WHEN track = 'VWO' THEN pupils ELSE 0 END) AS BIGINT) AS vwo,
           CAST(sum(CASE WHEN track NOT IN ('PRAKTIJK', 'HAVO/VWO', 'VMBO', 'HAVO', 'VWO') THEN pupils ELSE 0 END)
                AS BIGINT) AS other_tracks
    FROM secondary_classified
    WHERE track IS NOT NULL
    GROUP BY year, municipality
)"""

ENROLLMENT_SECONDARY_SQL = f"""
WITH {SECONDARY_WIDE}
SELECT * FROM secondary_wide
"""

ENROLLMENT_SECONDARY_LONG_SQL = f"""
WITH {SECONDARY_CLASSIFIED}
SELECT year, municipality, track, CAST(sum(pupils) AS BIGINT) AS pupils
FROM secondary_classified
WHERE track IS NOT NULL
GROUP BY year, municipality, track
"""

PROVINCE_SECONDARY_ENROLLMENT_SQL = """
SELECT CAST(schooljaar AS INTEGER) AS year, provincie_vestiging AS province, denominatie_vestiging AS denomination,
       count(DISTINCT brinvestigingsnummer) AS locations,
       CAST(coalesce(sum(aantal_leerlingen), 0) AS BIGINT) AS pupils,
       count(*) AS rows
FROM secondary_enrollment
GROUP BY schooljaar, provincie_vestiging, denominatie_vestiging
"""

_KEY_MATCH = "{a}.year IS NOT DISTINCT FROM {b}.year AND {a}.municipality IS NOT DISTINCT FROM {b}.municipality"

ENROLLMENT_PANEL = f"""regional AS ({REGIONAL_COUNTS_SQL}), {PRIMARY_NAMED}, {SECONDARY_WIDE},
regional_primary AS (
    SELECT coalesce(r.year, p.year) AS year, coalesce(r.municipality, p.municipality) AS municipality,
           r.mbo1, r.mbo2, r.hbo, r.wo, p.primary_total
    FROM regional r FULL OUTER JOIN primary_named p ON {_KEY_MATCH.format(a="r", b="p")}
), joined AS (
    SELECT coalesce(rp.year, s.year) AS year, coalesce(rp.municipality, s.municipality) AS municipality,
           rp.mbo1, rp.mbo2, rp.hbo, rp.wo, rp.primary_total,
           s.praktijk, s.havo_vwo, s.vmbo, s.havo, s.vwo, s.other_tracks
    FROM regional_primary rp FULL OUTER JOIN secondary_wide s ON {_KEY_MATCH.format(a="rp", b="s")}
), enrollment_panel AS (
    SELECT year, municipality,
           CAST(CASE WHEN coalesce(primary_total, mbo1, mbo2, hbo, wo, praktijk, havo_vwo, vmbo, havo, vwo,
                                   other_tracks) IS NOT NULL
                THEN coalesce(primary_total, 0) + coalesce(mbo1, 0) + coalesce(mbo2, 0) + coalesce(hbo, 0)
                     + coalesce(wo, 0) + coalesce(praktijk, 0) + coalesce(havo_vwo, 0) + coalesce(vmbo, 0)
                     + coalesce(havo, 0) + coalesce(vwo, 0) + coalesce(other_tracks, 0) END AS BIGINT) AS total,
           CAST(praktijk + vmbo + havo + vwo + havo_vwo AS BIGINT) AS secondary_total,
           primary_total, mbo1, mbo2, CAST(mbo1 + mbo2 AS BIGINT) AS mbo_total, hbo, wo,
           havo, havo_vwo, praktijk, vmbo, vwo, other_tracks
    FROM joined
)"""

ENROLLMENT_PANEL_SQL = f"""
WITH {ENROLLMENT_PANEL}
SELECT * FROM enrollment_panel
"""

ENROLLMENT_TOTALS_SQL = f"""
WITH {ENROLLMENT_PANEL}
SELECT year, municipality, total FROM enrollment_panel WHERE total IS NOT NULL
"""

_SPLIT_TRACKS = {
    "praktijk": "PRAKTIJK",
    "havo_vwo": "HAVO/VWO",
    "vmbo": "VMBO",
    "vmbo_bl": "VMBO BL",
    "vmbo_kl": "VMBO KL",
    "vmbo_gl": "VMBO GL",
    "vmbo_tl": "VMBO TL",
    "havo": "HAVO",
    "vwo": "VWO",
}

_SPLIT_SUMS = ",\n           ".join(
    f"CAST(sum(CASE WHEN track = '{t}' THEN pupils ELSE 0 END) AS BIGINT) AS {c}" for c, t in _SPLIT_TRACKS.items()
)
_SPLIT_LISTED = ", ".join(f"'{t}'" for t in _SPLIT_TRACKS.values())

SECONDARY_SPLIT_WIDE = f"""{SECONDARY_CLASSIFIED_SPLIT}, secondary_split_sums AS (
    SELECT year, municipality,
           {_SPLIT_SUMS},
           CAST(sum(CASE WHEN track NOT IN ({_SPLIT_LISTED}) THEN pupils ELSE 0 END) AS BIGINT) AS other_tracks
    FROM secondary_classified
    WHERE track IS NOT NULL
    GROUP BY year, municipality
), secondary_split AS (
    SELECT year, municipality, praktijk, havo_vwo, vmbo, vmbo_bl, vmbo_kl, vmbo_gl, vmbo_tl,
           CAST(vmbo + vmbo_bl + vmbo_kl + vmbo_gl + vmbo_tl AS BIGINT) AS vmbo_all, havo, vwo, other_tracks
    FROM secondary_split_sums
)"""

ENROLLMENT_SECONDARY_SPLIT_SQL = f"""
WITH {SECONDARY_SPLIT_WIDE}
SELECT * FROM secondary_split
"""

ENROLLMENT_PANEL_SPLIT_SQL = f"""
WITH regional AS ({REGIONAL_COUNTS_SQL}), {PRIMARY_NAMED}, {SECONDARY_SPLIT_WIDE},
regional_primary AS (
    SELECT coalesce(r.year, p.year) AS year, coalesce(r.municipality, p.municipality) AS municipality,
           r.mbo1, r.mbo2, r.hbo, r.wo, p.primary_total
    FROM regional r FULL OUTER JOIN primary_named p ON {_KEY_MATCH.format(a="r", b="p")}
), joined AS (
    SELECT coalesce(rp.year, s.year) AS year, coalesce(rp.municipality, s.municipality) AS municipality,
           rp.mbo1, rp.mbo2, rp.hbo, rp.wo, rp.primary_total, s.* EXCLUDE (year, municipality)
    FROM regional_primary rp FULL OUTER JOIN secondary_split s ON {_KEY_MATCH.format(a="rp", b="s")}
)
SELECT year, municipality,
       CAST(CASE WHEN coalesce(primary_total, mbo1, mbo2, hbo, wo, praktijk, havo_vwo, vmbo, vmbo_bl, vmbo_kl,
                               vmbo_gl, vmbo_tl, havo, vwo, other_tracks) IS NOT NULL
            THEN coalesce(primary_total, 0) + coalesce(mbo1, 0) + coalesce(mbo2, 0) + coalesce(hbo, 0)
                 + coalesce(wo, 0) + coalesce(praktijk, 0) + coalesce(havo_vwo, 0) + coalesce(vmbo, 0)
                 + coalesce(vmbo_bl, 0) + coalesce(vmbo_kl, 0) + coalesce(vmbo_gl, 0) + coalesce(vmbo_tl, 0)
                 + coalesce(havo, 0) + coalesce(vwo, 0) + coalesce(other_tracks, 0) END AS BIGINT) AS total,
       CAST(praktijk + vmbo_all + havo + vwo + havo_vwo AS BIGINT) AS secondary_total,
       primary_total, mbo1, mbo2, CAST(mbo1 + mbo2 AS BIGINT) AS mbo_total, hbo, wo,
       havo, havo_vwo, praktijk, vmbo, vmbo_bl, vmbo_kl, vmbo_gl, vmbo_tl, vmbo_all, vwo, other_tracks
FROM joined
"""

TRACK_SHARES_SQL = f"""
WITH {SECONDARY_WIDE}, based AS (
    SELECT *, praktijk + havo_vwo + vmbo + havo + vwo AS base FROM secondary_wide
)
SELECT year, municipality,
       CASE WHEN base <> 0 THEN praktijk / base END AS praktijk_share,
       CASE WHEN base <> 0 THEN havo_vwo / base END AS havo_vwo_share,
       CASE WHEN base <> 0 THEN vmbo / base END AS vmbo_share,
       CASE WHEN base <> 0 THEN havo / base END AS havo_share,
       CASE WHEN base <> 0 THEN vwo / base END AS vwo_share
FROM based
"""

_MAIN_TRACKS = {"praktijk": "PRAKTIJK", "havo_vwo": "HAVO/VWO", "vmbo": "VMBO", "havo": "HAVO", "vwo": "VWO"}
_MAIN_SUMS = ",\n       ".join(
    f"CAST(sum(CASE WHEN track = '{t}' THEN pupils ELSE 0 END) AS BIGINT) AS {c}" for c, t in _MAIN_TRACKS.items()
)

ENROLLMENT_SECONDARY_BY_GRADE_SQL = f"""
WITH {SECONDARY_CLASSIFIED}
SELECT year, municipality, grade,
       {_MAIN_SUMS},
       CAST(sum(CASE WHEN track NOT IN ('PRAKTIJK', 'HAVO/VWO', 'VMBO', 'HAVO', 'VWO') THEN pupils ELSE 0 END)
            AS BIGINT) AS other_tracks
FROM secondary_classified
WHERE track IS NOT NULL
GROUP BY year, municipality, grade
"""

BOARD_ENROLLMENT_SQL = """
WITH boards AS (
    SELECT CAST(schooljaar AS INTEGER) AS year, bevoegd_gezag AS board, min(naam_bevoegd_gezag) AS board_name,
           count(DISTINCT brinvestigingsnummer) AS locations,
           CAST(coalesce(sum(aantal_leerlingen), 0) AS BIGINT) AS pupils
    FROM secondary_enrollment
    GROUP BY schooljaar, bevoegd_gezag
)
SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY pupils DESC, board ASC NULLS FIRST) AS INTEGER) AS rank
FROM boards
"""

SCHOOL_LOCATION_COUNTS_SQL = """
SELECT 'primary' AS sector, CAST(peiljaar AS INTEGER) AS year, CAST(gemeentenummer AS VARCHAR) AS area,
       count(DISTINCT (brin_nummer, vestigingsnummer)) AS locations
FROM primary_enrollment GROUP BY peiljaar, gemeentenummer
UNION ALL
SELECT 'secondary', CAST(schooljaar AS INTEGER), plaatsnaam_vestiging, count(DISTINCT brinvestigingsnummer)
FROM secondary_enrollment GROUP BY schooljaar, plaatsnaam_vestiging
"""

SECONDARY_PLACE_NAMES_SQL = """
WITH places AS (
    SELECT plaatsnaam_vestiging AS place, count(*) AS rows,
           upper(substr(plaatsnaam_vestiging, 1, 1)) || lower(substr(plaatsnaam_vestiging, 2)) AS capitalised
    FROM secondary_enrollment WHERE plaatsnaam_vestiging IS NOT NULL GROUP BY plaatsnaam_vestiging
), named AS (
    SELECT place, rows,
           CASE WHEN capitalised = 'Utrecht' THEN 'Utrecht (gemeente)' ELSE capitalised END AS municipality
    FROM places
), known AS (
    SELECT DISTINCT CASE WHEN gemeente_name = 'Utrecht' THEN 'Utrecht (gemeente)' ELSE gemeente_name END AS name
    FROM municipality_codes
)
SELECT place, municipality, rows, municipality IN (SELECT name FROM known) AS in_lookup FROM named
"""

TRACK_LABEL_CATALOG_SQL = """
WITH labels AS (
    SELECT onderwijstype_vo_en_leer_of_verblijfsjaar AS label, count(*) AS rows,
           CAST(coalesce(sum(aantal_leerlingen), 0) AS BIGINT) AS pupils,
           CAST(min(schooljaar) AS INTEGER) AS first_year, CAST(max(schooljaar) AS INTEGER) AS last_year
    FROM secondary_enrollment GROUP BY onderwijstype_vo_en_leer_of_verblijfsjaar
)
SELECT label,
       CASE WHEN label = 'Praktijkonderwijs alle vj' THEN 'PRAKTIJK'
            WHEN label IN ('Brugjaar 1-2', 'HAVO/VWO lj 3') THEN 'HAVO/VWO'
            WHEN regexp_matches(label, '{upper}') THEN regexp_extract(label, '{upper}', 1)
            WHEN regexp_matches(label, '{lower}') THEN regexp_extract(label, '{lower}', 1) END AS track,
       CASE WHEN label = 'Praktijkonderwijs alle vj' THEN 'PRAKTIJK'
            WHEN label IN ('Brugjaar 1-2', 'HAVO/VWO lj 3') THEN 'HAVO/VWO'
            WHEN regexp_matches(label, '{split}') THEN regexp_extract(label, '{split}', 1)
            WHEN regexp_matches(label, '{lower}') THEN regexp_extract(label, '{lower}', 1) END AS split_track,
       rows, pupils, first_year, last_year
FROM labels
""".format(upper=_classified(False), split=_classified(True), lower=_LOWER)

SCHOOL_SIZE_QUANTILES_SQL = """
WITH sizes AS (
    SELECT schooljaar AS year, brinvestigingsnummer, coalesce(sum(aantal_leerlingen), 0) AS size
    FROM secondary_enrollment GROUP BY schooljaar, brinvestigingsnummer
), ranked AS (
    SELECT year, size, row_number() OVER (PARTITION BY year ORDER BY size) AS r, count(*) OVER (PARTITION BY year) AS n
    FROM sizes
)
SELECT CAST(year AS INTEGER) AS year, max(n) AS locations,
       CAST(min(CASE WHEN r >= 0.25 * n THEN size END) AS BIGINT) AS q1,
       CAST(min(CASE WHEN r >= 0.5 * n THEN size END) AS BIGINT) AS median,
       CAST(min(CASE WHEN r >= 0.75 * n THEN size END) AS BIGINT) AS q3
FROM ranked GROUP BY year
"""

LOOKUP_DUPLICATE_CODES_SQL = """
SELECT 'code' AS kind, CAST(gemeente_code AS VARCHAR) AS value, count(*) AS rows,
       count(DISTINCT gemeente_name) AS distinct_names, list_sort(list_distinct(list(jaar))) AS years
FROM municipality_codes GROUP BY gemeente_code HAVING count(*) > 1
UNION ALL
SELECT 'name', gemeente_name, count(*), 1, list_sort(list_distinct(list(jaar)))
FROM municipality_codes GROUP BY gemeente_name HAVING count(DISTINCT gemeente_code) >= 2
"""

MUNICIPALITY_DIMENSION_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY gemeente_code ORDER BY jaar DESC NULLS LAST, gemeente_name ASC) AS pick,
           count(*) OVER (PARTITION BY gemeente_code) AS rows
    FROM municipality_codes
)
SELECT gemeente_code AS code,
       CASE WHEN gemeente_name = 'Utrecht' THEN 'Utrecht (gemeente)' ELSE gemeente_name END AS name,
       provincie_name AS province, CAST(jaar AS INTEGER) AS snapshot_year, rows
FROM ranked WHERE pick = 1
"""

PRIMARY_UNKNOWN_CODES_SQL = """
SELECT CAST(peiljaar AS INTEGER) AS year, gemeentenummer AS municipality_code, count(*) AS rows,
       CAST(sum(CASE WHEN aantal_leerlingen = -1 THEN 0 ELSE aantal_leerlingen END) AS BIGINT) AS pupils,
       count(DISTINCT (brin_nummer, vestigingsnummer)) AS locations
FROM primary_enrollment
WHERE gemeentenummer IS NULL OR gemeentenummer NOT IN (SELECT gemeente_code FROM municipality_codes)
GROUP BY peiljaar, gemeentenummer
"""

PRIMARY_REPEATED_ROWS_SQL = """
SELECT CAST(peiljaar AS INTEGER) AS year, brin_nummer, vestigingsnummer, CAST(leeftijd AS INTEGER) AS age,
       gemeentenummer AS municipality_code, count(*) AS occurrences,
       CAST((count(*) - 1) * CASE WHEN aantal_leerlingen = -1 THEN 0 ELSE aantal_leerlingen END AS BIGINT)
           AS extra_pupils
FROM primary_enrollment
GROUP BY peiljaar, brin_nummer, vestigingsnummer, instellingsnaam_vestiging, gemeentenummer, gemeentenaam, soort_po,
         leeftijd, aantal_leerlingen
HAVING count(*) > 1
"""

SCHOOL_OPENINGS_CLOSINGS_SQL = """
WITH seen AS (
    SELECT DISTINCT 'primary' AS sector, brin_nummer || chr(31) || vestigingsnummer AS location, peiljaar AS year
    FROM primary_enrollment WHERE peiljaar IS NOT NULL
    UNION
    SELECT DISTINCT 'secondary', brinvestigingsnummer, schooljaar FROM secondary_enrollment WHERE schooljaar IS NOT NULL
), spans AS (
    SELECT sector, location, min(year) AS first, max(year) AS last FROM seen GROUP BY sector, location
), bounds AS (
    SELECT sector, min(year) AS sector_first, max(year) AS sector_last FROM seen GROUP BY sector
)
SELECT s.sector, CAST(s.year AS INTEGER) AS year, count(*) AS active,
       CAST(CASE WHEN s.year = b.sector_first THEN 0 ELSE sum(CASE WHEN s.year = p.first THEN 1 ELSE 0 END) END
            AS BIGINT) AS opened,
       CAST(CASE WHEN s.year = b.sector_last THEN 0 ELSE sum(CASE WHEN s.year = p.last THEN 1 ELSE 0 END) END
            AS BIGINT) AS closed
FROM seen s JOIN spans p USING (sector, location) JOIN bounds b USING (sector)
GROUP BY s.sector, s.year, b.sector_first, b.sector_last
"""

REGIONAL_PRIMARY_OUTER_JOIN_SQL = f"""
WITH regional AS ({REGIONAL_COUNTS_SQL}), {PRIMARY_NAMED}
SELECT coalesce(r.year, p.year) AS year, coalesce(r.municipality, p.municipality) AS municipality,
       r.mbo1, r.mbo2, r.hbo, r.wo, p.primary_total
FROM regional r FULL OUTER JOIN primary_named p ON {_KEY_MATCH.format(a="r", b="p")}
"""

CHOSEN_CITIES = "('Amsterdam', 'Eindhoven', 'Utrecht (gemeente)')"

REPORT_ENROLLMENT_LEVELS_SQL = f"""
WITH {ENROLLMENT_PANEL}
SELECT year, municipality, primary_total, secondary_total, mbo_total, hbo, wo
FROM enrollment_panel WHERE municipality IN {CHOSEN_CITIES}
"""

# Every secondary column but the row id: rows equal in all of them are copies.
SECONDARY_CONTENT = (
    "schooljaar, bevoegd_gezag, naam_bevoegd_gezag, denominatie_bg, brin_nummer, vestigingsnummer, "
    "brinvestigingsnummer, instellingsnaam_vestiging, plaatsnaam_vestiging, provincie_vestiging, "
    "denominatie_vestiging, indicatie_vo_vavo, onderwijstype_vo_en_leer_of_verblijfsjaar, vmbo_sector, afdeling, "
    "leerjaar, aantal_leerlingen"
)

SECONDARY_DUPLICATE_DELIVERIES_SQL = f"""
WITH groups AS (
    SELECT min(_id) AS keep_id, list_sort(list(_id)) AS ids, count(*) AS copies,
           any_value(schooljaar) AS year, any_value(brinvestigingsnummer) AS location,
           any_value(aantal_leerlingen) AS pupils
    FROM secondary_enrollment
    GROUP BY {SECONDARY_CONTENT}
)
SELECT keep_id, ids[2:] AS dropped_ids, copies, CAST(year AS INTEGER) AS year, location, pupils
FROM groups WHERE copies >= 2
"""

SECONDARY_DEDUPLICATED_SQL = f"""
SELECT _id AS row_id, CAST(schooljaar AS INTEGER) AS year, brinvestigingsnummer AS location,
       plaatsnaam_vestiging AS place, onderwijstype_vo_en_leer_of_verblijfsjaar AS label,
       CAST(leerjaar AS INTEGER) AS grade, aantal_leerlingen AS pupils
FROM secondary_enrollment
QUALIFY row_number() OVER (PARTITION BY {SECONDARY_CONTENT} ORDER BY _id) = 1
"""

REPORT_ENROLLMENT_MATRIX_SQL = f"""
WITH {ENROLLMENT_PANEL}, pupils AS (
    SELECT p.year, l.municipality, sum(p.primary_total) AS pupils
    FROM per_code p JOIN (SELECT DISTINCT * FROM lookup) l USING (municipality_code)
    GROUP BY ALL
), once AS (
    SELECT e.year, e.municipality,
           max(e.total - coalesce(e.primary_total, 0)) + coalesce(any_value(p.pupils), 0) AS total
    FROM enrollment_panel e LEFT JOIN pupils p ON e.year = p.year AND e.municipality = p.municipality
    WHERE e.municipality IN {CHOSEN_CITIES}
    GROUP BY e.year, e.municipality
)
SELECT year,
       sum(CASE WHEN municipality = 'Amsterdam' THEN total END) AS "Amsterdam",
       sum(CASE WHEN municipality = 'Eindhoven' THEN total END) AS "Eindhoven",
       sum(CASE WHEN municipality = 'Utrecht (gemeente)' THEN total END) AS "Utrecht (gemeente)"
FROM once
GROUP BY year
"""

# Codes linked through shared names, closed transitively: every code reaches the
# codes of its component; the component id is the smallest of them.
CODE_LINEAGE = """links AS (
    SELECT DISTINCT a.gemeente_code AS code, b.gemeente_code AS other
    FROM municipality_codes a JOIN municipality_codes b ON a.gemeente_name = b.gemeente_name
), reach AS (
    SELECT code, other FROM links
    UNION
    SELECT r.code, l.other FROM reach r JOIN links l ON r.other = l.code
), lineage AS (
    SELECT code, min(other) AS lineage_id FROM reach GROUP BY code
), per_lineage AS (
    SELECT l.lineage_id, count(DISTINCT c.gemeente_code) AS lineage_size,
           arg_max(c.gemeente_code, (c.jaar, c.gemeente_code)) AS current_code,
           list_sort(list(DISTINCT c.gemeente_name)) AS names
    FROM municipality_codes c JOIN lineage l ON c.gemeente_code = l.code
    GROUP BY l.lineage_id
)"""

MUNICIPALITY_CODE_LINEAGE_SQL = f"""
WITH RECURSIVE {CODE_LINEAGE}
SELECT l.code, l.lineage_id, p.lineage_size, p.current_code, p.names
FROM lineage l JOIN per_lineage p USING (lineage_id)
"""

PRIMARY_BY_LINEAGE_SQL = f"""
WITH RECURSIVE {CODE_LINEAGE}, {PRIMARY_PER_CODE}, dimension AS ({MUNICIPALITY_DIMENSION_SQL})
SELECT CAST(pc.year AS INTEGER) AS year, p.current_code, d.name AS municipality,
       CAST(sum(pc.primary_total) AS BIGINT) AS primary_total
FROM per_code pc JOIN lineage l ON pc.municipality_code = l.code JOIN per_lineage p USING (lineage_id)
LEFT JOIN dimension d ON d.code = p.current_code
GROUP BY pc.year, p.current_code, d.name
"""
