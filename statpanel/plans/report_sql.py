"""DuckDB SQL that states independently what the report-file jobs return.

Each constant is a complete query over the input tables registered as views
under their own names. The Spark jobs never run this SQL; tests run both and
compare the rows. The fragments below spell out the report layout once: strip
a byte-order mark and a trailing carriage return, split cells on ';' outside
double quotes (appending one ';' so every cell ends in a separator), unquote,
null the missing markers, and keep the lines between the units row and the
footer.
"""

from __future__ import annotations

from statpanel.functions.cells import DEFAULT_NULL_MARKERS, DOT_MARKER


def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


CELL_SPLIT = """list_transform(
        regexp_extract_all({text} || ';', '("(?:[^"]|"")*"|[^;"]*);', 1),
        lambda c: CASE WHEN length(c) >= 2 AND starts_with(c, '"') AND ends_with(c, '"')
                  THEN replace(c[2:length(c) - 1], '""', '"') ELSE c END)"""

CLEAN_TEXT = "regexp_replace(regexp_replace(line, '^' || chr(65279), ''), chr(13) || '$', '')"


def body_cte(name: str, table: str, preamble: int, dot_is_null: bool) -> str:
    """CTE ``name``: path, line_number, cells, header (raw header cells) of every body row."""
    markers = _sql_list(DEFAULT_NULL_MARKERS + ((DOT_MARKER,) if dot_is_null else ()))
    split = CELL_SPLIT.format(text="text")
    return f"""{name}_text AS (
    SELECT path, line_number, {CLEAN_TEXT} AS text FROM {table}
), {name}_files AS (
    SELECT path, max(line_number) AS last_line,
           max(CASE WHEN line_number = {preamble + 1} THEN {split} END) AS header
    FROM {name}_text GROUP BY path
), {name} AS (
    SELECT t.path, t.line_number,
           list_transform({split}, lambda c: CASE WHEN c IN ({markers}) THEN NULL ELSE c END) AS cells,
           f.header
    FROM {name}_text t JOIN {name}_files f USING (path)
    WHERE t.line_number >= {preamble + 3} AND t.line_number < f.last_line AND t.text <> ''
)"""


SPENDING_BODY = body_cte("spending_body", "spending_lines", 4, True)
REGIONAL_BODY = body_cte("regional_body", "regional_report_lines", 3, True)
POVERTY_BODY = body_cte("poverty_body", "poverty_report_lines", 4, False)

ALL_BODIES = f"{body_cte('spending_body', 'spending_report_lines', 4, True)}, {REGIONAL_BODY}, {POVERTY_BODY}"

# Spending lines of files named 'Gemeenten_*.csv', with the year from the name.
SPENDING_LINES = """spending_lines AS (
    SELECT *, CAST(regexp_extract(regexp_extract(path, '[^/]*$'), '^Gemeenten_([0-9]{4})_', 1) AS INTEGER) AS file_year
    FROM spending_report_lines
    WHERE starts_with(regexp_extract(path, '[^/]*$'), 'Gemeenten_') AND ends_with(path, '.csv')
)"""

REPORT_BODY_ROWS_SQL = f"""
WITH {ALL_BODIES}
SELECT 'spending' AS dataset, path, CAST(line_number AS INTEGER) AS line_number, cells FROM spending_body
UNION ALL
SELECT 'regional', path, CAST(line_number AS INTEGER), cells FROM regional_body
UNION ALL
SELECT 'poverty', path, CAST(line_number AS INTEGER), cells FROM poverty_body
"""

# Spending detail rows: year, keys, and the row total (0 when every amount is missing).
SPENDING_DETAIL = """spending_detail AS (
    SELECT CAST(regexp_extract(regexp_extract(b.path, '[^/]*$'), '^Gemeenten_([0-9]{4})_', 1) AS INTEGER) AS year,
           b.cells[1] AS municipality, b.cells[2] AS report_type, b.cells[3] AS task,
           CAST(coalesce(list_sum(list_transform(b.cells[4:], lambda x: coalesce(CAST(x AS DECIMAL(18,3)), 0))), 0)
                AS DECIMAL(18,3)) AS total
    FROM spending_body b
)"""

SPENDING_SUBTOTALS = """spending_subtotals AS (
    SELECT year, municipality, report_type, CAST(sum(total) AS DECIMAL(18,3)) AS total
    FROM spending_detail
    WHERE year IS NOT NULL AND municipality IS NOT NULL AND report_type IS NOT NULL
    GROUP BY year, municipality, report_type
)"""

SPENDING_CTES = f"{SPENDING_LINES}, {SPENDING_BODY}, {SPENDING_DETAIL}, {SPENDING_SUBTOTALS}"

EXPENSES_TOTALS_SQL = f"""
WITH {SPENDING_CTES}
SELECT year, municipality, report_type, total FROM spending_subtotals
"""

EXPENSES_BUDGET_TOTALS_SQL = f"""
WITH {SPENDING_CTES}
SELECT year, municipality, total FROM spending_subtotals WHERE report_type = 'Begroting'
"""

SPENDING_CELLS_SQL = f"""
WITH {SPENDING_LINES}, {SPENDING_BODY}
SELECT CAST(regexp_extract(regexp_extract(path, '[^/]*$'), '^Gemeenten_([0-9]{{4}})_', 1) AS INTEGER) AS year,
       path, CAST(line_number AS INTEGER) AS line_number,
       cells[1] AS municipality, cells[2] AS report_type, cells[3] AS task,
       header[i] AS category, CAST(cells[i] AS DECIMAL(18,3)) AS amount
FROM spending_body, range(4, length(header) + 1) AS r(i)
"""

REGIONAL_PREFIX = "Onderwijs|Naar woongemeente|Leerlingen/studenten|"

REGIONAL_COUNTS_SQL = f"""
WITH {REGIONAL_BODY}
SELECT CAST(cells[1] AS INTEGER) AS year, cells[2] AS municipality,
       CAST(cells[list_position(header, '{REGIONAL_PREFIX}Beroepsopleidende leerweg')] AS BIGINT) AS mbo1,
       CAST(cells[list_position(header, '{REGIONAL_PREFIX}Beroepsbegeleidende leerweg')] AS BIGINT) AS mbo2,
       CAST(cells[list_position(header, '{REGIONAL_PREFIX}Hoger beroepsonderwijs')] AS BIGINT) AS hbo,
       CAST(cells[list_position(header, '{REGIONAL_PREFIX}Wetenschappelijk onderwijs')] AS BIGINT) AS wo
FROM regional_body
"""

POVERTY_DETAIL = f"""{POVERTY_BODY}, poverty_detail AS (
    SELECT CAST(replace(cells[1], '*', '') AS INTEGER) AS year, cells[2] AS municipality,
           cells[3] AS income_threshold,
           CAST(replace(cells[4], ',', '.') AS DOUBLE) AS children,
           CAST(replace(cells[5], ',', '.') AS DOUBLE) AS child_poverty_rate
    FROM poverty_body
)"""

POVERTY_DETAIL_SQL = f"""
WITH {POVERTY_DETAIL}
SELECT * FROM poverty_detail
"""

POVERTY_RATE_SQL = f"""
WITH {POVERTY_DETAIL}
SELECT year, municipality, child_poverty_rate FROM poverty_detail
WHERE income_threshold = 'Inkomen tot lage-inkomensgrens'
"""

NATIONAL_CHILD_POVERTY_SQL = f"""
WITH {POVERTY_DETAIL}
SELECT year, income_threshold, count(DISTINCT municipality) AS municipalities, sum(children) AS children,
       min(child_poverty_rate) AS min_rate, max(child_poverty_rate) AS max_rate,
       avg(child_poverty_rate) AS mean_rate
FROM poverty_detail
WHERE year IS NOT NULL AND income_threshold IS NOT NULL
GROUP BY year, income_threshold
"""

TOP_BUDGET_MUNICIPALITIES_SQL = f"""
WITH {SPENDING_CTES}, ranked AS (
    SELECT year, municipality, total,
           row_number() OVER (PARTITION BY year ORDER BY total DESC, municipality COLLATE "binary" ASC) AS rank
    FROM spending_subtotals WHERE report_type = 'Begroting'
)
SELECT year, CAST(rank AS INTEGER) AS rank, municipality, total FROM ranked WHERE rank <= 10
"""

TOP_POVERTY_MUNICIPALITIES_SQL = f"""
WITH {POVERTY_DETAIL}, best AS (
    SELECT year, municipality, max(child_poverty_rate) AS child_poverty_rate
    FROM poverty_detail
    WHERE income_threshold = 'Inkomen tot lage-inkomensgrens'
      AND year IS NOT NULL AND municipality IS NOT NULL AND child_poverty_rate IS NOT NULL
    GROUP BY year, municipality
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY child_poverty_rate DESC, municipality ASC) AS rank
    FROM best
)
SELECT year, CAST(rank AS INTEGER) AS rank, municipality, child_poverty_rate FROM ranked WHERE rank <= 10
"""

POVERTY_THRESHOLD_MATRIX_SQL = f"""
WITH {POVERTY_DETAIL}
SELECT year, municipality,
       max(CASE WHEN income_threshold = 'Inkomen tot lage-inkomensgrens' THEN child_poverty_rate END) AS rate_low,
       max(CASE WHEN income_threshold = 'Inkomen tot 120% van lage-inkomensgrens' THEN child_poverty_rate END)
           AS rate_120,
       max(CASE WHEN income_threshold = 'Langdurig tot lage-inkomensgrens' THEN child_poverty_rate END) AS rate_long,
       max(CASE WHEN income_threshold = 'Inkomen tot lage-inkomensgrens' THEN children END) AS children_low
FROM poverty_detail
WHERE income_threshold IN ('Inkomen tot lage-inkomensgrens', 'Inkomen tot 120% van lage-inkomensgrens',
                           'Langdurig tot lage-inkomensgrens')
GROUP BY year, municipality
"""

BUDGET_VS_ACTUAL_SQL = f"""
WITH {SPENDING_CTES}, rows AS (
    SELECT year, municipality, report_type, task, total FROM spending_detail
    UNION ALL
    SELECT year, municipality, report_type, '4.T TOTAL', total FROM spending_subtotals
), grouped AS (
    SELECT year, municipality, task,
           CAST(sum(CASE WHEN report_type = 'Begroting' THEN total END) AS DECIMAL(18,3)) AS budget,
           CAST(sum(CASE WHEN report_type = 'Jaarrekening' THEN total END) AS DECIMAL(18,3)) AS actual
    FROM rows
    WHERE year IS NOT NULL AND municipality IS NOT NULL AND task IS NOT NULL
    GROUP BY year, municipality, task
)
SELECT year, municipality, task, budget, actual, CAST(actual - budget AS DECIMAL(18,3)) AS difference,
       CASE WHEN budget <> 0 THEN CAST(actual AS DOUBLE) / CAST(budget AS DOUBLE) END AS ratio
FROM grouped WHERE budget IS NOT NULL OR actual IS NOT NULL
"""

BUDGET_TASK_SHARES_SQL = f"""
WITH {SPENDING_CTES}, budget AS (
    SELECT year, municipality, task, total FROM spending_detail
    WHERE report_type = 'Begroting' AND year IS NOT NULL AND municipality IS NOT NULL
), year_budget AS (
    SELECT year, municipality, CAST(sum(total) AS DECIMAL(18,3)) AS year_budget FROM budget GROUP BY year, municipality
), tasks AS (
    SELECT year, municipality, task, CAST(sum(total) AS DECIMAL(18,3)) AS budget
    FROM budget WHERE task IS NOT NULL GROUP BY year, municipality, task
), shares AS (
    SELECT t.year, t.municipality, t.task, t.budget, y.year_budget,
           CASE WHEN y.year_budget <> 0 THEN CAST(t.budget AS DOUBLE) / CAST(y.year_budget AS DOUBLE) END AS share
    FROM tasks t JOIN year_budget y ON t.year = y.year AND t.municipality = y.municipality
)
SELECT s.year, s.municipality, s.task, s.budget, s.year_budget, s.share,
       p.budget AS previous_budget, CAST(s.budget - p.budget AS DECIMAL(18,3)) AS change,
       p.share AS previous_share, s.share - p.share AS share_change
FROM shares s LEFT JOIN shares p
  ON p.municipality = s.municipality AND p.task = s.task AND p.year = s.year - 1
"""

SPENDING_FILE_YEARS_SQL = """
SELECT path, regexp_extract(path, '[^/]*$') AS file_name, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder,
       CAST(regexp_extract(regexp_extract(path, '[^/]*$'), '^Gemeenten_([0-9]{4})_', 1) AS INTEGER) AS year,
       max(file_modified) AS file_modified
FROM spending_report_lines
WHERE starts_with(regexp_extract(path, '[^/]*$'), 'Gemeenten_') AND ends_with(path, '.csv')
GROUP BY path
"""

REPORT_HEADERS_SQL = f"""
WITH header_lines AS (
    SELECT 'spending' AS dataset, path, {CELL_SPLIT.format(text=CLEAN_TEXT)} AS cells, ['municipality', 'report_type', 'task'] AS keys
    FROM spending_report_lines
    WHERE line_number = 5
    UNION ALL
    SELECT 'regional', path, {CELL_SPLIT.format(text=CLEAN_TEXT)}, ['year', 'municipality']
    FROM regional_report_lines WHERE line_number = 4
    UNION ALL
    SELECT 'poverty', path, {CELL_SPLIT.format(text=CLEAN_TEXT)}, ['year', 'municipality', 'income_threshold']
    FROM poverty_report_lines WHERE line_number = 5
)
SELECT dataset, path, CAST(i - 1 AS INTEGER) AS position, cells[i] AS raw_name,
       CASE WHEN i <= length(keys) THEN keys[i] ELSE cells[i] END AS name
FROM header_lines, range(1, length(cells) + 1) AS r(i)
"""

# Body rows with their header, year and file time, as the spending jobs see them.
SPENDING_ROWS = """spending_rows AS (
    SELECT b.path, b.line_number, b.cells, b.header, l.file_year AS year, f.file_modified
    FROM spending_body b
    JOIN (SELECT DISTINCT path, file_year FROM spending_lines) l USING (path)
    JOIN (SELECT path, max(file_modified) AS file_modified FROM spending_lines GROUP BY path) f USING (path)
)"""

AMOUNT_MAP = """map(header[4:], list_transform(range(4, length(header) + 1),
                lambda i: CAST(cells[i] AS DECIMAL(18,3))))"""
ROW_TOTAL = """CAST(coalesce(list_sum(list_transform(range(4, length(header) + 1),
                lambda i: coalesce(CAST(cells[i] AS DECIMAL(18,3)), 0))), 0) AS DECIMAL(18,3))"""

EXPENSES_DETAIL_SQL = f"""
WITH {SPENDING_CTES}, {SPENDING_ROWS}
SELECT year, cells[1] AS municipality, cells[2] AS report_type, cells[3] AS task, {ROW_TOTAL} AS total,
       {AMOUNT_MAP} AS amounts
FROM spending_rows
UNION ALL
SELECT year, municipality, report_type, '4.T TOTAL', total, NULL FROM spending_subtotals
"""

EXPENSES_BUDGET_SQL = f"""
WITH {SPENDING_CTES}, {SPENDING_ROWS}
SELECT year, cells[1] AS municipality, cells[3] AS task, {ROW_TOTAL} AS total, {AMOUNT_MAP} AS amounts
FROM spending_rows WHERE cells[2] = 'Begroting'
UNION ALL
SELECT year, municipality, '4.T TOTAL', total, NULL FROM spending_subtotals WHERE report_type = 'Begroting'
"""

NEGATIVE_SPENDING_CELLS_SQL = f"""
WITH {SPENDING_LINES}, {SPENDING_BODY}, cells AS (
    SELECT CAST(regexp_extract(regexp_extract(path, '[^/]*$'), '^Gemeenten_([0-9]{{4}})_', 1) AS INTEGER) AS year,
           path, CAST(line_number AS INTEGER) AS line_number, cells[1] AS municipality, cells[2] AS report_type,
           cells[3] AS task, header[i] AS category, CAST(cells[i] AS DECIMAL(18,3)) AS amount
    FROM spending_body, range(4, length(header) + 1) AS r(i)
)
SELECT * FROM cells WHERE amount < 0
"""

SPENDING_CATEGORY_CATALOG_SQL = f"""
WITH {SPENDING_LINES}, header_rows AS (
    SELECT path, any_value(file_year) AS year, {CELL_SPLIT.format(text=CLEAN_TEXT)} AS header
    FROM spending_lines WHERE line_number = 5 GROUP BY path, line
), per_year AS (
    SELECT year, header[i] AS category, CAST(min(i - 4) AS INTEGER) AS position, count(DISTINCT path) AS files
    FROM header_rows, range(4, length(header) + 1) AS r(i)
    GROUP BY year, header[i]
)
SELECT year, category, position, files, min(year) OVER (PARTITION BY category) AS first_year,
       year = min(year) OVER (PARTITION BY category) AS new_this_year
FROM per_year
"""

SPENDING_CATEGORY_SHARES_SQL = f"""
WITH {SPENDING_LINES}, {SPENDING_BODY}, header_rows AS (
    SELECT path, any_value(file_year) AS year, {CELL_SPLIT.format(text=CLEAN_TEXT)} AS header
    FROM spending_lines WHERE line_number = 5 GROUP BY path, line
), catalog AS (
    SELECT DISTINCT year, header[i] AS category FROM header_rows, range(4, length(header) + 1) AS r(i)
), cells AS (
    SELECT CAST(regexp_extract(regexp_extract(path, '[^/]*$'), '^Gemeenten_([0-9]{{4}})_', 1) AS INTEGER) AS year,
           header[i] AS category, CAST(cells[i] AS DECIMAL(18,3)) AS amount
    FROM spending_body, range(4, length(header) + 1) AS r(i)
    WHERE cells[2] = 'Begroting'
), sums AS (
    SELECT c.year, c.category, CAST(coalesce(sum(x.amount), 0) AS DECIMAL(18,3)) AS amount, count(x.amount) AS cells
    FROM catalog c LEFT JOIN cells x ON c.year = x.year AND c.category = x.category
    GROUP BY c.year, c.category
)
SELECT year, category, amount, cells,
       CASE WHEN sum(amount) OVER (PARTITION BY year) <> 0
            THEN CAST(amount AS DOUBLE) / CAST(sum(amount) OVER (PARTITION BY year) AS DOUBLE) END AS share
FROM sums
"""

SPENDING_REVISION_DIFF_SQL = f"""
WITH {SPENDING_CTES}, {SPENDING_ROWS}, per_file AS (
    SELECT year, cells[1] AS municipality, cells[2] AS report_type, cells[3] AS task, path, file_modified,
           CAST(sum({ROW_TOTAL}) AS DECIMAL(18,3)) AS total
    FROM spending_rows
    WHERE cells[1] IS NOT NULL AND cells[2] IS NOT NULL AND cells[3] IS NOT NULL AND year IS NOT NULL
    GROUP BY ALL
), per_key AS (
    SELECT year, municipality, report_type, task, count(*) AS files,
           arg_min(total, (file_modified, path)) AS original_total,
           arg_max(total, (file_modified, path)) AS revised_total
    FROM per_file GROUP BY year, municipality, report_type, task
)
SELECT year, municipality, report_type, task, original_total, revised_total,
       CAST(revised_total - original_total AS DECIMAL(18,3)) AS change, files
FROM per_key WHERE files >= 2
"""

SPENDING_REVISION_UPSERT_SQL = f"""
WITH {SPENDING_CTES}, {SPENDING_ROWS}, keyed AS (
    SELECT year, cells[1] AS municipality, cells[2] AS report_type, cells[3] AS task, path, file_modified,
           line_number, {ROW_TOTAL} AS total, {AMOUNT_MAP} AS amounts
    FROM spending_rows
    WHERE cells[1] IS NOT NULL AND cells[2] IS NOT NULL AND cells[3] IS NOT NULL AND year IS NOT NULL
)
SELECT year, municipality, report_type, task, path, file_modified, total, amounts
FROM keyed
QUALIFY row_number() OVER (PARTITION BY year, municipality, report_type, task
                           ORDER BY file_modified DESC, path DESC, line_number DESC) = 1
"""

DATASET_FILE_BY_PREFIX_SQL = """
SELECT 'Regionale_kerncijfers_' AS prefix, min(path) AS path, count(DISTINCT path) AS matches
FROM regional_report_lines WHERE starts_with(regexp_extract(path, '[^/]*$'), 'Regionale_kerncijfers_')
UNION ALL
SELECT 'Laag_en_langdurig_laag_inkomen_', min(path), count(DISTINCT path)
FROM poverty_report_lines WHERE starts_with(regexp_extract(path, '[^/]*$'), 'Laag_en_langdurig_laag_inkomen_')
"""


def _inventory(dataset: str, table: str, preamble: int, body: str) -> str:
    split = CELL_SPLIT.format(text=CLEAN_TEXT)
    return f"""SELECT '{dataset}' AS dataset, l.path, count(*) AS lines,
       coalesce(any_value(b.body_rows), 0) AS body_rows,
       CAST(length(max(CASE WHEN l.line_number = {preamble + 1} THEN {split} END)) AS INTEGER) AS header_cells,
       coalesce(any_value(b.width_mismatches), 0) AS width_mismatches,
       max(l.file_modified) AS file_modified,
       coalesce(bool_or(l.line_number = 1 AND starts_with(l.line, chr(65279))), false) AS has_bom,
       bool_and(ends_with(l.line, chr(13))) AS crlf
FROM {table} l LEFT JOIN (
    SELECT path, count(*) AS body_rows, sum(CASE WHEN length(cells) <> length(header) THEN 1 ELSE 0 END) AS width_mismatches
    FROM {body} GROUP BY path
) b USING (path)
GROUP BY l.path"""


REPORT_FILE_INVENTORY_SQL = f"""
WITH {ALL_BODIES}
{_inventory("spending", "spending_report_lines", 4, "spending_body")}
UNION ALL
{_inventory("regional", "regional_report_lines", 3, "regional_body")}
UNION ALL
{_inventory("poverty", "poverty_report_lines", 4, "poverty_body")}
"""

REPORT_TASK_BREAKDOWN_SQL = f"""
WITH {SPENDING_CTES}, {SPENDING_ROWS}, budget AS (
    SELECT year, cells[1] AS municipality, cells[3] AS task, {ROW_TOTAL} AS total
    FROM spending_rows
    WHERE cells[2] = 'Begroting' AND cells[1] IN ('Amsterdam', 'Utrecht (gemeente)', 'Eindhoven')
      AND (cells[3] IS NULL OR cells[3] <> '4.T TOTAL')
), firsts AS (
    SELECT municipality, task, min(year) AS first_year FROM budget GROUP BY municipality, task
), ordinals AS (
    SELECT municipality, task,
           row_number() OVER (PARTITION BY municipality ORDER BY first_year, task ASC NULLS LAST) - 1 AS ordinal,
           count(*) OVER (PARTITION BY municipality) AS tasks
    FROM firsts
)
SELECT b.year, b.municipality, b.task, b.total, CAST(o.ordinal AS INTEGER) AS ordinal,
       CAST(b.year + 0.25 * o.ordinal AS DOUBLE) AS bar_position,
       CAST(b.year + 0.25 * (o.tasks - 1) / 2 AS DOUBLE) AS group_centre
FROM budget b JOIN ordinals o ON b.municipality = o.municipality AND b.task IS NOT DISTINCT FROM o.task
"""


def _measure_errors(dataset: str, body: str, measure: str, edit: str) -> str:
    return f"""SELECT '{dataset}' AS dataset, path, CAST(line_number AS INTEGER) AS line_number,
       CAST(i - 1 AS INTEGER) AS position, cells[i] AS value, 'not_a_number' AS reason
FROM {body}, range(1, length(cells) + 1) AS r(i)
WHERE ({measure}) AND cells[i] IS NOT NULL AND NOT regexp_full_match({edit}, '[+-]?[0-9]+([.][0-9]+)?')
UNION ALL
SELECT '{dataset}', path, CAST(line_number AS INTEGER), NULL, NULL, 'width'
FROM {body} WHERE length(cells) <> length(header)"""


REPORT_PARSE_ERRORS_SQL = f"""
WITH {ALL_BODIES}
{_measure_errors("spending", "spending_body", "i >= 4", "cells[i]")}
UNION ALL
{_measure_errors("regional", "regional_body", "i = 1 OR i >= 3", "cells[i]")}
UNION ALL
{_measure_errors("poverty", "poverty_body", "i IN (1, 4, 5)",
                 "CASE WHEN i = 1 THEN replace(cells[i], '*', '') ELSE replace(cells[i], ',', '.') END")}
"""
