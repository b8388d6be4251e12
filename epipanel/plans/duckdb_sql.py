"""The same products stated as plain SQL, for cross-checking the Spark jobs in DuckDB.

Each constant is one product, written against the input tables registered as
views under their own names. The SQL spells out the rules directly (split,
parse, clean, filter to the dimension and grid, fold aliases, zero-fill), so
a test that runs both and compares rows checks the Spark plans against an
independent statement of the same rules. The SQL uses DuckDB's dialect.
"""

# Cleaned feed rows: county, state, report date, week and clean count. Upper
# case is the full Unicode mapping, in which 'ß' becomes 'SS'.
CONFORMED_FEED_SQL = r"""
WITH s AS (
  SELECT *, string_split(location_name, ', ') AS pieces,
         regexp_replace(value, '^\s+|\s+$', '', 'g') AS v
  FROM case_reports
), d AS (
  SELECT *,
    upper(replace(pieces[1], 'ß', 'ss')) AS county,
    CASE WHEN len(pieces) = 2 THEN upper(replace(pieces[2], 'ß', 'ss')) END AS state,
    CASE
      WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
      WHEN regexp_full_match(date, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(date, '%m/%d/%Y') AS DATE)
      WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
        THEN CAST(try_strptime(date, '%Y-%m-%dT%H:%M:%S') AS DATE)
    END AS report_date,
    CASE WHEN regexp_full_match(v, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
      THEN greatest(coalesce(TRY_CAST(trunc(TRY_CAST(v AS DOUBLE)) AS BIGINT), 0), 0)
      ELSE 0 END AS cases
  FROM s
)
SELECT location_id, county, state, report_date,
       CAST(report_date - CAST(dayofweek(report_date) AS INTEGER) AS DATE) AS mmwr_week_start,
       CAST(cases AS BIGINT) AS cases, update_ts,
       location_name, location_type, date, value
FROM d
"""

# Sundays of the current-year grid (2024-12-29 to 2025-12-21).
GRID_WEEKS_SQL = r"""
SELECT CAST(unnest(generate_series(TIMESTAMP '2024-12-29', TIMESTAMP '2025-12-21', INTERVAL 7 DAY)) AS DATE)
  AS mmwr_week_start
"""

# Feed rows that count in the panel, alias folded into its canonical.
COUNTED_ROWS_SQL = rf"""
WITH c AS ({CONFORMED_FEED_SQL})
SELECT coalesce(a.canonical, c.state) AS state, c.county, c.mmwr_week_start, c.cases, c.location_id,
       c.report_date, c.update_ts
FROM c
LEFT JOIN jurisdiction_aliases a ON c.state = a.alias
WHERE c.state IN (SELECT state FROM jurisdictions)
  AND c.mmwr_week_start BETWEEN DATE '2024-12-29' AND DATE '2025-12-21'
"""

# Jurisdictions that get panel rows: the dimension without aliases.
PANEL_ENTITIES_SQL = """
SELECT state, code FROM jurisdictions WHERE state NOT IN (SELECT alias FROM jurisdiction_aliases)
"""

WEEKLY_PANEL_SQL = rf"""
WITH r AS ({COUNTED_ROWS_SQL}),
cells AS (SELECT state, mmwr_week_start, sum(cases) AS cases FROM r GROUP BY ALL),
e AS ({PANEL_ENTITIES_SQL}),
w AS ({GRID_WEEKS_SQL})
SELECT e.state, w.mmwr_week_start, CAST(coalesce(cells.cases, 0) AS BIGINT) AS cases, e.code
FROM e CROSS JOIN w
LEFT JOIN cells ON cells.state = e.state AND cells.mmwr_week_start = w.mmwr_week_start
"""

REPORT_CURVE_SQL = rf"""
SELECT mmwr_week_start, CAST(sum(cases) AS BIGINT) AS cases FROM ({WEEKLY_PANEL_SQL}) GROUP BY ALL
"""

JURISDICTION_WEEK_GRID_SQL = rf"""
SELECT j.state, w.mmwr_week_start, j.code FROM jurisdictions j CROSS JOIN ({GRID_WEEKS_SQL}) w
"""

CONFORM_REPORT_FEED_SQL = rf"""
SELECT location_id, county, state, report_date, mmwr_week_start, cases, update_ts FROM ({CONFORMED_FEED_SQL})
"""

SPLIT_LOCATION_SQL = """
SELECT location_id, location_name,
       CAST(len(string_split(location_name, ', ')) AS INTEGER) AS parts,
       upper(replace(string_split(location_name, ', ')[1], 'ß', 'ss')) AS county,
       CASE WHEN len(string_split(location_name, ', ')) = 2 THEN upper(replace(string_split(location_name, ', ')[2], 'ß', 'ss')) END
         AS state
FROM case_reports
"""

PARSE_REPORT_DATES_SQL = rf"""
SELECT date AS date_text, any_value(report_date) AS report_date, count(*) AS rows
FROM ({CONFORMED_FEED_SQL}) WHERE date IS NOT NULL GROUP BY date
"""

CLEAN_COUNTS_SQL = rf"""
SELECT value AS value_text, any_value(cases) AS cases, count(*) AS rows
FROM ({CONFORMED_FEED_SQL}) GROUP BY value
"""

ASSIGN_EPI_WEEK_SQL = rf"""
SELECT DISTINCT report_date, mmwr_week_start,
       CAST(year(mmwr_week_start + 3) AS INTEGER) AS epi_year,
       CAST((dayofyear(mmwr_week_start + 3) - 1) // 7 + 1 AS INTEGER) AS epi_week
FROM ({CONFORMED_FEED_SQL}) WHERE report_date IS NOT NULL
"""

SPARSE_WEEKLY_COUNTS_SQL = rf"""
SELECT state, mmwr_week_start, CAST(sum(cases) AS BIGINT) AS cases, count(*) AS reports
FROM ({CONFORMED_FEED_SQL}) WHERE state IS NOT NULL AND mmwr_week_start IS NOT NULL GROUP BY ALL
"""

COUNTY_WEEK_COUNTS_SQL = rf"""
SELECT state, county, mmwr_week_start, CAST(sum(cases) AS BIGINT) AS cases, count(*) AS reports
FROM ({COUNTED_ROWS_SQL}) GROUP BY ALL
"""

JURISDICTION_TOTALS_SQL = rf"""
SELECT state, any_value(code) AS code, CAST(sum(cases) AS BIGINT) AS cases,
       CAST(count(*) FILTER (WHERE cases > 0) AS INTEGER) AS weeks_with_cases
FROM ({WEEKLY_PANEL_SQL}) GROUP BY state
"""

CUMULATIVE_PANEL_SQL = rf"""
SELECT state, mmwr_week_start, cases,
       CAST(sum(cases) OVER (PARTITION BY state ORDER BY mmwr_week_start) AS BIGINT) AS cumulative_cases
FROM ({WEEKLY_PANEL_SQL})
"""

ROLLING_FOUR_WEEK_CASES_SQL = rf"""
SELECT state, mmwr_week_start,
       CAST(sum(cases) OVER (PARTITION BY state ORDER BY mmwr_week_start
            RANGE BETWEEN INTERVAL 21 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS cases_4w,
       CAST(count(*) OVER (PARTITION BY state ORDER BY mmwr_week_start
            RANGE BETWEEN INTERVAL 21 DAY PRECEDING AND CURRENT ROW) AS INTEGER) AS weeks_in_window
FROM ({WEEKLY_PANEL_SQL})
"""

WEEKLY_TOP_JURISDICTIONS_SQL = rf"""
SELECT * FROM (
  SELECT mmwr_week_start, state, cases,
         CAST(rank() OVER (PARTITION BY mmwr_week_start ORDER BY cases DESC) AS INTEGER) AS rank
  FROM ({WEEKLY_PANEL_SQL}) WHERE cases > 0
) WHERE rank <= 5
"""

CANONICALIZE_ENTITIES_SQL = rf"""
SELECT c.state, coalesce(any_value(a.canonical), c.state) AS canonical,
       c.state IN (SELECT state FROM jurisdictions) AS in_dimension, count(*) AS rows
FROM ({CONFORMED_FEED_SQL}) c LEFT JOIN jurisdiction_aliases a ON c.state = a.alias
WHERE c.state IS NOT NULL GROUP BY c.state
"""

UNKNOWN_JURISDICTIONS_SQL = rf"""
SELECT state, count(*) AS rows, CAST(sum(cases) AS BIGINT) AS cases
FROM ({CONFORMED_FEED_SQL})
WHERE state IS NOT NULL AND state NOT IN (SELECT state FROM jurisdictions) GROUP BY state
"""

MERGED_BASELINE_SQL = """
SELECT coalesce(a.canonical, b.state) AS state, CAST(sum(b.base_cases) AS BIGINT) AS base_cases
FROM baseline_counts b LEFT JOIN jurisdiction_aliases a ON b.state = a.alias GROUP BY ALL
"""

DUPLICATE_REPORTS_SQL = """
SELECT location_id, location_name, location_type, date, value, update_ts, count(*) AS copies
FROM case_reports GROUP BY ALL HAVING count(*) > 1
"""

REPORTS_DATED_AFTER_PUBLICATION_SQL = rf"""
SELECT location_id, location_name, date, report_date, update_ts,
       CAST(report_date - CAST(timezone('UTC', update_ts) AS DATE) AS INTEGER) AS days_ahead
FROM ({CONFORMED_FEED_SQL})
WHERE report_date > CAST(timezone('UTC', update_ts) AS DATE)
"""

FEED_QUARANTINE_SQL = rf"""
SELECT * FROM (
  SELECT location_id, location_name, location_type, date, value, update_ts,
    CASE
      WHEN state IS NULL THEN 'no_state'
      WHEN state NOT IN (SELECT state FROM jurisdictions) THEN 'unknown_state'
      WHEN report_date IS NULL THEN 'bad_date'
      WHEN mmwr_week_start NOT BETWEEN DATE '2024-12-29' AND DATE '2025-12-21' THEN 'out_of_period'
      WHEN value IS NULL OR NOT regexp_full_match(regexp_replace(value, '^\s+|\s+$', '', 'g'),
                                                  '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
           OR NOT isfinite(TRY_CAST(regexp_replace(value, '^\s+|\s+$', '', 'g') AS DOUBLE))
        THEN 'bad_value'
    END AS reason
  FROM ({CONFORMED_FEED_SQL})
) WHERE reason IS NOT NULL
"""

LOCATION_ACTIVITY_SQL = rf"""
SELECT location_id, count(*) AS reports, min(update_ts) AS first_update, max(update_ts) AS last_update,
       CAST(sum(cases) AS BIGINT) AS cases, count(DISTINCT location_name) AS name_variants
FROM ({CONFORMED_FEED_SQL}) GROUP BY location_id
"""

LATE_REPORT_SHARE_SQL = rf"""
SELECT state, count(*) AS reports,
       count(*) FILTER (WHERE CAST(timezone('UTC', update_ts) AS DATE) - report_date > 30) AS late_reports,
       CAST(sum(cases) AS BIGINT) AS cases,
       CAST(coalesce(sum(cases) FILTER (WHERE CAST(timezone('UTC', update_ts) AS DATE) - report_date > 30), 0)
            AS BIGINT) AS late_cases,
       count(*) FILTER (WHERE CAST(timezone('UTC', update_ts) AS DATE) - report_date > 30) / count(*) AS late_share
FROM ({COUNTED_ROWS_SQL}) GROUP BY state
"""

SILENT_JURISDICTIONS_SQL = rf"""
WITH p AS (SELECT state, any_value(code) AS code, sum(cases) AS total FROM ({WEEKLY_PANEL_SQL}) GROUP BY state),
r AS (SELECT state, count(*) AS n FROM ({COUNTED_ROWS_SQL}) GROUP BY state)
SELECT p.state, p.code, CAST(coalesce(r.n, 0) AS BIGINT) AS reports
FROM p LEFT JOIN r ON p.state = r.state WHERE p.total = 0
"""

PANEL_KEY_CHECK_SQL = rf"""
SELECT state, mmwr_week_start, count(*) AS copies FROM ({WEEKLY_PANEL_SQL}) GROUP BY ALL HAVING count(*) > 1
"""

# Epi-year calendar of 2023 to 2026 cut at 2026-03-31 (week 53 of 2025 included).
MULTI_YEAR_WEEKS_SQL = r"""
SELECT CAST(unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2026-03-29', INTERVAL 7 DAY)) AS DATE)
  AS mmwr_week_start
"""

MULTI_YEAR_PANEL_SQL = rf"""
WITH c AS ({CONFORMED_FEED_SQL}),
r AS (
  SELECT coalesce(a.canonical, c.state) AS state, c.mmwr_week_start, c.cases
  FROM c LEFT JOIN jurisdiction_aliases a ON c.state = a.alias
  WHERE c.state IN (SELECT state FROM jurisdictions)
    AND c.mmwr_week_start BETWEEN DATE '2023-01-01' AND DATE '2026-03-29'
),
cells AS (SELECT state, mmwr_week_start, sum(cases) AS cases FROM r GROUP BY ALL),
e AS ({PANEL_ENTITIES_SQL}),
w AS ({MULTI_YEAR_WEEKS_SQL})
SELECT e.state, CAST(year(w.mmwr_week_start + 3) AS INTEGER) AS epi_year,
       CAST((dayofyear(w.mmwr_week_start + 3) - 1) // 7 + 1 AS INTEGER) AS epi_week,
       w.mmwr_week_start, CAST(coalesce(cells.cases, 0) AS BIGINT) AS cases, e.code
FROM e CROSS JOIN w
LEFT JOIN cells ON cells.state = e.state AND cells.mmwr_week_start = w.mmwr_week_start
"""

EPI_YEAR_TOTALS_SQL = rf"""
SELECT state, any_value(code) AS code, epi_year, CAST(sum(cases) AS BIGINT) AS cases,
       CAST(count(*) AS INTEGER) AS weeks
FROM ({MULTI_YEAR_PANEL_SQL}) GROUP BY state, epi_year
"""

# Title case: first letter of every run of letters upper, the rest lower.
TITLE_CASE_LABELS_SQL = r"""
SELECT state,
       array_to_string(list_transform(regexp_extract_all(state, '\p{L}+|\P{L}+'),
                                      lambda x: upper(x[1]) || lower(x[2:])), '') AS title,
       code
FROM jurisdictions
"""

PERIOD_COMPARISON_SQL = rf"""
WITH cur AS (
  SELECT array_to_string(list_transform(regexp_extract_all(state, '\p{{L}}+|\P{{L}}+'),
                                        lambda x: upper(x[1]) || lower(x[2:])), '') AS s,
         sum(cases) AS current
  FROM ({WEEKLY_PANEL_SQL}) GROUP BY 1
),
base AS (
  SELECT coalesce(a.canonical, t.s) AS s, sum(t.base_cases) AS base
  FROM (SELECT array_to_string(list_transform(regexp_extract_all(state, '\p{{L}}+|\P{{L}}+'),
                                              lambda x: upper(x[1]) || lower(x[2:])), '') AS s, base_cases
        FROM baseline_counts) t
  LEFT JOIN jurisdiction_aliases a ON t.s = a.alias GROUP BY 1
)
SELECT base.s AS "State", CAST(base.base AS BIGINT) AS "2024 Cases",
       CAST(coalesce(cur.current, 0) AS BIGINT) AS "2025 Cases",
       CASE WHEN coalesce(cur.current, 0) > base.base THEN '▲'
            WHEN coalesce(cur.current, 0) < base.base THEN '▼' ELSE '➝' END AS "Change Indicator",
       CASE WHEN base.base <> 0
            THEN round_even((coalesce(cur.current, 0) - base.base) / base.base * 100 * 10000, 0) / 10000 END
         AS "Percent Change"
FROM base LEFT JOIN cur ON base.s = cur.s
"""

YEAR_OVER_YEAR_COMPARISON_SQL = rf"""
WITH t AS ({EPI_YEAR_TOTALS_SQL}),
j AS (
  SELECT cur.state, cur.epi_year, coalesce(prev.cases, 0) AS base, cur.cases AS current
  FROM t cur LEFT JOIN t prev ON prev.state = cur.state AND prev.epi_year = cur.epi_year - 1
  WHERE cur.epi_year BETWEEN 2024 AND 2026
)
SELECT array_to_string(list_transform(regexp_extract_all(state, '\p{{L}}+|\P{{L}}+'),
                                      lambda x: upper(x[1]) || lower(x[2:])), '') AS state,
       CAST(epi_year AS INTEGER) AS epi_year, CAST(base AS BIGINT) AS base_cases,
       CAST(current AS BIGINT) AS current_cases,
       CASE WHEN current > base THEN '▲' WHEN current < base THEN '▼' ELSE '➝' END AS change_indicator,
       CASE WHEN base <> 0 THEN round_even((current - base) / base * 100 * 10000, 0) / 10000 END
         AS percent_change
FROM j
"""

HISTORY_SUM_MISMATCH_SQL = """
SELECT state, year, indigenous, imported, cases,
       CAST(coalesce(indigenous, 0) + coalesce(imported, 0) AS BIGINT) AS expected
FROM annual_history
WHERE cases IS DISTINCT FROM coalesce(indigenous, 0) + coalesce(imported, 0)
"""

CONFORMED_HISTORY_SQL = r"""
SELECT j.state, h.year, h.indigenous, h.imported, h.cases, j.code
FROM annual_history h
JOIN jurisdictions j ON lower(regexp_replace(h.state, '^\s+|\s+$', '', 'g')) = lower(j.state)
"""

PANEL_VINTAGES_SQL = rf"""
WITH r AS ({COUNTED_ROWS_SQL}),
inc AS (
  SELECT state, mmwr_week_start,
         greatest(CAST(timezone('UTC', update_ts) AS DATE)
                    - CAST(dayofweek(CAST(timezone('UTC', update_ts) AS DATE)) AS INTEGER) + 7,
                  mmwr_week_start + 7, DATE '2025-01-05') AS vintage,
         cases
  FROM r
),
v AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2025-01-05', TIMESTAMP '2026-03-29', INTERVAL 7 DAY)) AS DATE)
        AS vintage),
g AS (
  SELECT v.vintage, e.state, w.mmwr_week_start
  FROM v CROSS JOIN ({PANEL_ENTITIES_SQL}) e CROSS JOIN ({GRID_WEEKS_SQL}) w
  WHERE w.mmwr_week_start <= v.vintage - 7
)
SELECT g.vintage, g.state, g.mmwr_week_start,
       CAST(coalesce((SELECT sum(cases) FROM inc
                      WHERE inc.state = g.state AND inc.mmwr_week_start = g.mmwr_week_start
                        AND inc.vintage <= g.vintage), 0) AS BIGINT) AS cases
FROM g
"""

VINTAGE_CHANGES_SQL = rf"""
WITH pv AS ({PANEL_VINTAGES_SQL})
SELECT cur.vintage, cur.state, cur.mmwr_week_start, CAST(coalesce(prev.cases, 0) AS BIGINT) AS previous_cases,
       cur.cases, CAST(cur.cases - coalesce(prev.cases, 0) AS BIGINT) AS delta
FROM pv cur LEFT JOIN pv prev
  ON prev.vintage = cur.vintage - 7 AND prev.state = cur.state AND prev.mmwr_week_start = cur.mmwr_week_start
WHERE cur.vintage > DATE '2025-01-05' AND cur.cases <> coalesce(prev.cases, 0)
"""

TOTAL_RECONCILIATION_SQL = rf"""
WITH p AS (SELECT CAST(sum(cases) AS BIGINT) AS t FROM ({WEEKLY_PANEL_SQL})),
c AS (SELECT CAST(sum(cases) AS BIGINT) AS t FROM ({REPORT_CURVE_SQL})),
m AS (SELECT CAST(sum("2025 Cases") AS BIGINT) AS t FROM ({PERIOD_COMPARISON_SQL}))
SELECT p.t AS panel_total, c.t AS curve_total, m.t AS comparison_total,
       coalesce(p.t = c.t AND c.t = m.t, false) AS consistent
FROM p, c, m
"""

# Outbreaks per county: a gap of more than 42 days between report dates starts a new one.
OUTBREAK_EPISODES_SQL = rf"""
WITH c AS ({CONFORMED_FEED_SQL}), r AS (
  SELECT coalesce(a.canonical, c.state) AS state, county, report_date, cases
  FROM c LEFT JOIN jurisdiction_aliases a ON c.state = a.alias
  WHERE c.state IN (SELECT state FROM jurisdictions) AND cases > 0 AND report_date <= DATE '2026-03-31'
), g AS (
  SELECT *, CASE WHEN report_date - lag(report_date) OVER w > 42 THEN 1 ELSE 0 END AS starts
  FROM r WINDOW w AS (PARTITION BY state, county ORDER BY report_date)
), e AS (
  SELECT *, sum(starts) OVER (PARTITION BY state, county ORDER BY report_date) AS episode FROM g
)
SELECT state, county, min(report_date) AS first_date, max(report_date) AS last_date,
       CAST(sum(cases) AS BIGINT) AS cases, CAST(max(report_date) - min(report_date) + 1 AS INTEGER) AS days,
       DATE '2026-03-31' - max(report_date) <= 42 AS ongoing
FROM e GROUP BY state, county, episode HAVING sum(cases) >= 3
"""

# Reports more than ten median absolute deviations above their location's median.
OUTLYING_REPORTS_SQL = rf"""
WITH c AS (SELECT * FROM ({CONFORMED_FEED_SQL}) WHERE cases > 0),
m AS (SELECT location_id, median(cases) AS typical FROM c GROUP BY location_id),
s AS (SELECT location_id, typical, median(abs(cases - typical)) AS spread FROM c JOIN m USING (location_id)
      GROUP BY location_id, typical)
SELECT location_id, county, state, report_date, cases, update_ts, typical, spread
FROM c JOIN s USING (location_id) WHERE cases > typical + 10 * greatest(spread, 1)
"""

# Weekly reproduction numbers from the cases of the three weeks before.
REPRODUCTION_NUMBER_SQL = f"""
WITH p AS (
  SELECT state, mmwr_week_start, cases,
         0.3::DOUBLE * lag(cases, 1) OVER w + 0.6::DOUBLE * lag(cases, 2) OVER w + 0.1::DOUBLE * lag(cases, 3) OVER w AS pressure
  FROM ({MULTI_YEAR_PANEL_SQL}) WINDOW w AS (PARTITION BY state ORDER BY mmwr_week_start)
)
SELECT state, mmwr_week_start, cases, pressure,
       CASE WHEN pressure > 0 THEN (1 + cases) / (0.2::DOUBLE + pressure) END AS r_mean,
       CASE WHEN pressure > 0 THEN sqrt(1 + cases) / (0.2::DOUBLE + pressure) END AS r_sd
FROM p WHERE pressure IS NOT NULL
"""

# Yearly history and the current year's panel totals as one series.
LONG_RUN_SERIES_SQL = f"""
WITH y AS (
  SELECT coalesce(a.canonical, h.state) AS state, CAST(year AS INTEGER) AS year, cases
  FROM ({CONFORMED_HISTORY_SQL}) h LEFT JOIN jurisdiction_aliases a ON h.state = a.alias WHERE year <= 2024
  UNION ALL SELECT state, 2025, cases FROM ({WEEKLY_PANEL_SQL})
), t AS (SELECT state, year, CAST(sum(cases) AS BIGINT) AS cases FROM y GROUP BY state, year)
SELECT state, year, cases,
       (SELECT max(e.year) FROM t e WHERE e.state = t.state AND e.year < t.year AND e.cases >= t.cases) AS last_as_high,
       CAST(1 + (SELECT count(*) FROM t e WHERE e.state = t.state AND e.cases > t.cases) AS INTEGER) AS rank
FROM t
"""

# Query name -> SQL, for the queries whose result SQL can state exactly.
QUERY_SQL = {
    "conform_report_feed": CONFORM_REPORT_FEED_SQL,
    "split_location": SPLIT_LOCATION_SQL,
    "parse_report_dates": PARSE_REPORT_DATES_SQL,
    "clean_counts": CLEAN_COUNTS_SQL,
    "assign_epi_week": ASSIGN_EPI_WEEK_SQL,
    "weekly_panel": WEEKLY_PANEL_SQL,
    "report_curve": REPORT_CURVE_SQL,
    "jurisdiction_week_grid": JURISDICTION_WEEK_GRID_SQL,
    "sparse_weekly_counts": SPARSE_WEEKLY_COUNTS_SQL,
    "county_week_counts": COUNTY_WEEK_COUNTS_SQL,
    "jurisdiction_totals": JURISDICTION_TOTALS_SQL,
    "cumulative_panel": CUMULATIVE_PANEL_SQL,
    "rolling_four_week_cases": ROLLING_FOUR_WEEK_CASES_SQL,
    "weekly_top_jurisdictions": WEEKLY_TOP_JURISDICTIONS_SQL,
    "canonicalize_entities": CANONICALIZE_ENTITIES_SQL,
    "unknown_jurisdictions": UNKNOWN_JURISDICTIONS_SQL,
    "merged_baseline": MERGED_BASELINE_SQL,
    "duplicate_reports": DUPLICATE_REPORTS_SQL,
    "reports_dated_after_publication": REPORTS_DATED_AFTER_PUBLICATION_SQL,
    "feed_quarantine": FEED_QUARANTINE_SQL,
    "location_activity": LOCATION_ACTIVITY_SQL,
    "late_report_share": LATE_REPORT_SHARE_SQL,
    "silent_jurisdictions": SILENT_JURISDICTIONS_SQL,
    "panel_key_check": PANEL_KEY_CHECK_SQL,
    "multi_year_panel": MULTI_YEAR_PANEL_SQL,
    "epi_year_totals": EPI_YEAR_TOTALS_SQL,
    "title_case_labels": TITLE_CASE_LABELS_SQL,
    "period_comparison": PERIOD_COMPARISON_SQL,
    "year_over_year_comparison": YEAR_OVER_YEAR_COMPARISON_SQL,
    "history_sum_mismatch": HISTORY_SUM_MISMATCH_SQL,
    "conformed_history": CONFORMED_HISTORY_SQL,
    "panel_vintages": PANEL_VINTAGES_SQL,
    "vintage_changes": VINTAGE_CHANGES_SQL,
    "total_reconciliation": TOTAL_RECONCILIATION_SQL,
    "outbreak_episodes": OUTBREAK_EPISODES_SQL,
    "outlying_reports": OUTLYING_REPORTS_SQL,
    "reproduction_number": REPRODUCTION_NUMBER_SQL,
    "long_run_series": LONG_RUN_SERIES_SQL,
}
