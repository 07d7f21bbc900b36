"""Reference SQL (DuckDB dialect) stating what several queries return.

Each constant is a complete query over the raw tables registered as views
under their own names (projects, credits, activities, emission_factors,
price_scenarios, type_labels).  The shared prelude restates the cleaning
rules in SQL: missing tokens, the ISO date grammar, UTC years, whole-year
durations, the file-order row number and the synthetic price.  Tests run
the Spark queries and these statements on the same data and compare.
"""

from __future__ import annotations

_TOKENS = ("'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
           "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'")

_ISO = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)(Z|[+-]\d{2}:\d{2})?)?$"


def _tok(col: str) -> str:
    return f"CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END"


def _parse(col: str) -> str:
    """ISO text to a UTC TIMESTAMP, NULL outside the grammar."""
    s = f"trim({col})"
    date = f"regexp_extract({s}, '{_ISO}', 1)"
    time = f"regexp_extract({s}, '{_ISO}', 2)"
    zone = f"regexp_extract({s}, '{_ISO}', 3)"
    local = f"try_cast({date} || ' ' || CASE WHEN {time} = '' THEN '00:00:00' ELSE {time} END AS TIMESTAMP)"
    offset_min = (f"CASE WHEN {zone} IN ('', 'Z') THEN 0 ELSE "
                  f"(CASE WHEN substr({zone}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
                  f"(CAST(substr({zone}, 2, 2) AS INTEGER) * 60 + CAST(substr({zone}, 5, 2) AS INTEGER)) END")
    valid_offset = (f"({zone} IN ('', 'Z') OR (CAST(substr({zone}, 2, 2) AS INTEGER) <= 18 "
                    f"AND CAST(substr({zone}, 5, 2) AS INTEGER) <= 59))")
    return (f"CASE WHEN regexp_matches({s}, '{_ISO}') AND {valid_offset} "
            f"THEN {local} - to_minutes(CAST({offset_min} AS BIGINT)) END")


PREPARED_PROJECTS = f"""
raw_projects AS (
  SELECT row_number() OVER () - 1 AS input_ordinal, * FROM projects
),
tok_projects AS (
  SELECT input_ordinal,
         {_tok('project_id')} AS project_id, {_tok('name')} AS name,
         {_tok('country')} AS country0, {_tok('project_type')} AS project_type,
         CASE WHEN isnan(issued) THEN NULL ELSE issued END AS issued,
         {_tok('registry')} AS registry,
         CASE WHEN isnan(retired) THEN NULL ELSE retired END AS retired,
         {_tok('first_issuance_at')} AS iss_raw, {_tok('first_retirement_at')} AS ret_raw
  FROM raw_projects
),
prepared_projects AS (
  SELECT input_ordinal, project_id, name, project_type, issued,
         CASE country0
           WHEN 'United States' THEN 'United States of America'
           WHEN 'Congo, The Democratic Republic of the' THEN 'Democratic Republic of the Congo'
           WHEN 'Tanzania, United Republic of' THEN 'United Republic of Tanzania'
           WHEN 'Lao People''s Democratic Republic' THEN 'Laos'
           WHEN 'Viet Nam' THEN 'Vietnam'
           WHEN 'Korea, Republic of' THEN 'South Korea'
           ELSE country0 END AS country,
         coalesce({_parse('iss_raw')}, TIMESTAMP '1900-01-01 00:00:00') AS first_issuance_at,
         coalesce({_parse('ret_raw')}, TIMESTAMP '2025-01-01 00:00:00') AS first_retirement_at,
         coalesce(issued, 0) * 1000.0 AS co2_reduced, registry, retired
  FROM tok_projects
),
projects_x AS (
  SELECT *, CAST(year(first_issuance_at) AS INTEGER) AS implementation_year,
         CAST(trunc(floor(epoch_us(first_retirement_at) / 86400000000.0 - epoch_us(first_issuance_at) / 86400000000.0) / 365.25) AS INTEGER) AS project_duration
  FROM prepared_projects
)"""

PRICED_CREDITS = f"""
raw_credits AS (
  SELECT row_number() OVER () - 1 AS row_ordinal, * FROM credits
),
priced_credits AS (
  SELECT row_ordinal, {_tok('project_id')} AS project_id,
         CASE WHEN isnan(quantity) THEN NULL ELSE quantity END AS volume,
         CASE WHEN isnan(quantity) THEN NULL ELSE quantity END * 1e-1 + 5 + (row_ordinal % 100) / 100.0 AS price,
         {_parse(_tok('transaction_date'))} AS transaction_date
  FROM raw_credits
)"""

MERGED = f"""WITH {PREPARED_PROJECTS},
{PRICED_CREDITS},
merged AS (
  SELECT p.input_ordinal, c.row_ordinal, p.project_id, p.name, p.country, p.project_type, p.registry,
         p.implementation_year, p.project_duration, p.co2_reduced, c.volume, c.price, c.transaction_date
  FROM projects_x p JOIN priced_credits c ON p.project_id = c.project_id
)"""

PROJECTS_ONLY = f"WITH {PREPARED_PROJECTS}"

LATEST_YEAR_PRICE_SUMMARY_SQL = MERGED + """
SELECT project_type, avg(price) AS avg_price, median(price) AS median_price,
       min(price) AS min_price, max(price) AS max_price
FROM merged
WHERE implementation_year = (SELECT max(implementation_year) FROM merged)
  AND project_type IS NOT NULL
GROUP BY project_type
"""

PRICE_SUMMARY_ALL_YEARS_SQL = MERGED + """
SELECT implementation_year, project_type, avg(price) AS avg_price, median(price) AS median_price,
       min(price) AS min_price, max(price) AS max_price
FROM merged WHERE project_type IS NOT NULL
GROUP BY implementation_year, project_type
"""

MARKET_OVERVIEW_SQL = MERGED + """
SELECT count(DISTINCT project_id) AS projects,
       CAST(trunc(coalesce(sum(co2_reduced), 0) / 1000000.0) AS BIGINT) AS co2_millions,
       count(DISTINCT country) AS countries
FROM merged
"""

MARKET_OVERVIEW_PROJECT_GRAIN_SQL = MERGED + """
SELECT (SELECT count(DISTINCT project_id) FROM merged) AS projects,
       CAST(trunc(coalesce(sum(co2_reduced), 0) / 1000000.0) AS BIGINT) AS co2_millions,
       (SELECT count(DISTINCT country) FROM merged) AS countries
FROM (SELECT DISTINCT input_ordinal, co2_reduced FROM merged)
"""

AVAILABLE_YEARS_SQL = MERGED + """
SELECT DISTINCT implementation_year FROM merged ORDER BY implementation_year DESC
"""

YEAR_SUMMARY_SQL = MERGED + """
SELECT CAST((SELECT max(implementation_year) FROM merged) AS INTEGER) AS implementation_year,
       count(*) AS records, count(DISTINCT project_id) AS projects,
       avg(price) AS avg_price, coalesce(sum(co2_reduced), 0) AS co2
FROM merged WHERE implementation_year = (SELECT max(implementation_year) FROM merged)
"""

COUNT_BY_TYPE_SQL = MERGED + """
SELECT project_type, count(*) AS records FROM merged
WHERE implementation_year = (SELECT max(implementation_year) FROM merged) AND project_type IS NOT NULL
GROUP BY project_type
"""

COUNT_BY_TYPE_PROJECT_GRAIN_SQL = MERGED + """
SELECT project_type, count(DISTINCT project_id) AS projects FROM merged
WHERE implementation_year = (SELECT max(implementation_year) FROM merged) AND project_type IS NOT NULL
GROUP BY project_type
"""

CO2_BY_COUNTRY_SQL = PROJECTS_ONLY + """
SELECT country, sum(co2_reduced) AS co2_reduced FROM projects_x
WHERE country IS NOT NULL GROUP BY country
"""

PROJECTS_BY_COUNTRY_SQL = PROJECTS_ONLY + """
SELECT country, count(DISTINCT project_id) AS project_count FROM projects_x
WHERE country IS NOT NULL GROUP BY country
"""

COUNTRY_COUNT_SQL = PROJECTS_ONLY + """
SELECT count(DISTINCT country) AS countries FROM projects_x
"""

TOP_COUNTRY_BY_CO2_SQL = PROJECTS_ONLY + """
SELECT country, sum(co2_reduced) AS co2_reduced FROM projects_x
WHERE country IS NOT NULL GROUP BY country
ORDER BY co2_reduced DESC, country COLLATE "binary" ASC LIMIT 1
"""

TOP_COUNTRY_BY_PROJECTS_SQL = PROJECTS_ONLY + """
SELECT country, count(DISTINCT project_id) AS project_count FROM projects_x
WHERE country IS NOT NULL GROUP BY country
ORDER BY project_count DESC, country COLLATE "binary" ASC LIMIT 1
"""

PROJECT_DURATION_SQL = PROJECTS_ONLY + """
SELECT input_ordinal, project_id, project_duration FROM projects_x
"""

IMPLEMENTATION_YEAR_SQL = PROJECTS_ONLY + """
SELECT input_ordinal, project_id, implementation_year FROM projects_x
"""

MONTHLY_MARKET_SQL = f"WITH {PRICED_CREDITS}," + """
months AS (
  SELECT date_trunc('month', transaction_date)::DATE AS m, sum(volume) AS volume,
         avg(price) AS avg_price
  FROM priced_credits WHERE transaction_date IS NOT NULL GROUP BY 1
),
span AS (SELECT generate_series(min(m), max(m), INTERVAL 1 MONTH) AS s FROM months)
SELECT last_day(CAST(g AS DATE)) AS month_end, coalesce(months.volume, 0.0) AS volume, months.avg_price
FROM (SELECT unnest(s) AS g FROM span) LEFT JOIN months ON months.m = CAST(g AS DATE)
"""

ATTACH_EMISSION_FACTOR_SQL = """
SELECT a.activity_id, a.account_id, a.activity, a.quantity, f.factor, f.unit
FROM activities a LEFT JOIN emission_factors f ON a.activity = f.activity
"""

ESTIMATE_EMISSIONS_SQL = """
SELECT a.activity_id, a.account_id, a.activity, a.quantity, f.factor, f.unit,
       a.quantity * f.factor AS emissions_kg,
       coalesce(f.unit IS NOT NULL AND f.factor IS NOT NULL AND a.quantity >= 0, false) AS in_range
FROM activities a LEFT JOIN emission_factors f ON a.activity = f.activity
"""

EMISSIONS_TOTAL_SQL = """
SELECT count(*) AS activities, count(a.quantity * f.factor) AS known_activities,
       count(DISTINCT a.account_id) AS accounts,
       coalesce(sum(a.quantity * f.factor), 0) AS emissions_kg,
       coalesce(sum(a.quantity * f.factor), 0) / 22.0 AS trees
FROM activities a LEFT JOIN emission_factors f ON a.activity = f.activity
"""

EMISSIONS_REPORT_SQL = """
SELECT a.account_id, count(*) AS activities, count(a.quantity * f.factor) AS known_activities,
       coalesce(sum(a.quantity * f.factor), 0) AS emissions_kg,
       coalesce(sum(a.quantity * f.factor), 0) / 22.0 AS trees
FROM activities a LEFT JOIN emission_factors f ON a.activity = f.activity
GROUP BY a.account_id
"""

PRICE_SCENARIO_SCORING_SQL = """
SELECT scenario_id, co2_reduced, project_duration, project_type,
       CASE WHEN x IS NULL THEN NULL ELSE greatest(0.0, x) END AS predicted_price,
       coalesce(co2_reduced >= 0 AND project_duration BETWEEN 1 AND 30 AND project_type IS NOT NULL, false) AS in_range
FROM (
  SELECT *, -1.2345 + co2_reduced * 0.0005 + project_duration * 0.1234
            + CASE WHEN project_type = 'Forestry' THEN 0.5678
                   WHEN project_type = 'Renewable Energy' THEN 0.3456 ELSE 0.0 END AS x
  FROM price_scenarios
)
"""


MONTHLY_MARKET_BY_TYPE_SQL = MERGED + """,
per AS (
  SELECT project_type, date_trunc('month', transaction_date)::DATE AS m, sum(volume) AS volume,
         avg(price) AS avg_price
  FROM merged WHERE transaction_date IS NOT NULL AND project_type IS NOT NULL GROUP BY 1, 2
),
span AS (
  SELECT project_type, unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS g
  FROM per GROUP BY project_type
)
SELECT span.project_type, last_day(CAST(g AS DATE)) AS month_end,
       coalesce(per.volume, 0.0) AS volume, per.avg_price
FROM span LEFT JOIN per ON per.project_type = span.project_type AND per.m = CAST(g AS DATE)
"""

REGISTRY_SUMMARY_SQL = PROJECTS_ONLY + """
SELECT registry, count(DISTINCT project_id) AS projects, count(*) AS project_rows,
       coalesce(sum(issued), 0) AS issued, coalesce(sum(retired), 0) AS retired,
       CASE WHEN coalesce(sum(issued), 0) <> 0 THEN coalesce(sum(retired), 0) / coalesce(sum(issued), 0) END
         AS retired_share,
       sum(co2_reduced) AS co2_reduced
FROM projects_x WHERE registry IS NOT NULL GROUP BY registry
"""


PRICE_BY_REGISTRY_SQL = MERGED + """
SELECT registry, implementation_year, avg(price) AS avg_price, median(price) AS median_price,
       min(price) AS min_price, max(price) AS max_price
FROM merged WHERE registry IS NOT NULL
GROUP BY registry, implementation_year
"""

RETIRED_SHARE_BY_TYPE_SQL = PROJECTS_ONLY + """
SELECT project_type, implementation_year, coalesce(sum(issued), 0) AS issued,
       coalesce(sum(retired), 0) AS retired,
       CASE WHEN coalesce(sum(issued), 0) <> 0 THEN coalesce(sum(retired), 0) / coalesce(sum(issued), 0) END
         AS retired_share
FROM projects_x WHERE project_type IS NOT NULL GROUP BY project_type, implementation_year
"""


CO2_REDUCED_SQL = PROJECTS_ONLY + """
SELECT input_ordinal, project_id, co2_reduced FROM projects_x
"""

NORMALIZE_COUNTRY_SQL = PROJECTS_ONLY + """
SELECT input_ordinal, project_id, country FROM projects_x
"""

FILL_PROJECT_DATES_SQL = PROJECTS_ONLY + """
SELECT input_ordinal, project_id, first_issuance_at, first_retirement_at FROM projects_x
"""

PROJECT_TYPES_SQL = PROJECTS_ONLY + """
SELECT DISTINCT project_type FROM projects_x
"""

YEAR_SUMMARY_PROJECT_GRAIN_SQL = MERGED + """
SELECT CAST((SELECT max(implementation_year) FROM merged) AS INTEGER) AS implementation_year,
       count(*) AS records, count(DISTINCT project_id) AS projects, avg(price) AS avg_price,
       coalesce((SELECT sum(co2_reduced) FROM (
           SELECT DISTINCT input_ordinal, co2_reduced FROM merged
           WHERE implementation_year = (SELECT max(implementation_year) FROM merged))), 0) AS co2
FROM merged WHERE implementation_year = (SELECT max(implementation_year) FROM merged)
"""

FILTER_YEAR_SQL = MERGED + """
SELECT input_ordinal, row_ordinal, project_id, project_type, implementation_year, co2_reduced, price
FROM merged WHERE implementation_year = (SELECT max(implementation_year) FROM merged)
"""

JOIN_PROJECTS_CREDITS_SQL = MERGED + """
SELECT input_ordinal, row_ordinal, project_id, country, project_type, implementation_year,
       project_duration, co2_reduced, volume, price, transaction_date
FROM merged
"""

TREE_EQUIVALENT_SQL = """
SELECT a.activity_id, a.quantity * f.factor AS emissions_kg, a.quantity * f.factor / 22.0 AS trees
FROM activities a LEFT JOIN emission_factors f ON a.activity = f.activity
"""

SCORE_PRICES_SQL = PROJECTS_ONLY + """
SELECT input_ordinal, project_id, greatest(0.0, x) AS predicted_price,
       coalesce(co2_reduced >= 0 AND project_duration BETWEEN 1 AND 30 AND project_type IS NOT NULL, false)
         AS in_range
FROM (
  SELECT *, -1.2345 + co2_reduced * 0.0005 + project_duration * 0.1234
            + CASE WHEN project_type = 'Forestry' THEN 0.5678
                   WHEN project_type = 'Renewable Energy' THEN 0.3456 ELSE 0.0 END AS x
  FROM projects_x
)
"""

PERIOD_BOUNDS_SQL = f"WITH {PRICED_CREDITS}" + """
SELECT last_day(min(date_trunc('month', transaction_date))::DATE) AS min_date,
       last_day(max(date_trunc('month', transaction_date))::DATE) AS max_date
FROM priced_credits WHERE transaction_date IS NOT NULL
"""


def all_queries() -> dict[str, str]:
    """Query name -> reference SQL."""
    return {
        "latest_year_price_summary": LATEST_YEAR_PRICE_SUMMARY_SQL,
        "price_summary_by_type": LATEST_YEAR_PRICE_SUMMARY_SQL,
        "price_summary_all_years": PRICE_SUMMARY_ALL_YEARS_SQL,
        "market_overview": MARKET_OVERVIEW_SQL,
        "market_overview_project_grain": MARKET_OVERVIEW_PROJECT_GRAIN_SQL,
        "available_years": AVAILABLE_YEARS_SQL,
        "year_summary": YEAR_SUMMARY_SQL,
        "count_by_type": COUNT_BY_TYPE_SQL,
        "count_by_type_project_grain": COUNT_BY_TYPE_PROJECT_GRAIN_SQL,
        "co2_by_country": CO2_BY_COUNTRY_SQL,
        "projects_by_country": PROJECTS_BY_COUNTRY_SQL,
        "country_count": COUNTRY_COUNT_SQL,
        "top_country_by_co2": TOP_COUNTRY_BY_CO2_SQL,
        "top_country_by_projects": TOP_COUNTRY_BY_PROJECTS_SQL,
        "project_duration": PROJECT_DURATION_SQL,
        "implementation_year": IMPLEMENTATION_YEAR_SQL,
        "monthly_market": MONTHLY_MARKET_SQL,
        "attach_emission_factor": ATTACH_EMISSION_FACTOR_SQL,
        "estimate_emissions": ESTIMATE_EMISSIONS_SQL,
        "emissions_total": EMISSIONS_TOTAL_SQL,
        "emissions_report": EMISSIONS_REPORT_SQL,
        "price_scenario_scoring": PRICE_SCENARIO_SCORING_SQL,
        "stream_monthly_market": MONTHLY_MARKET_SQL,
        "monthly_market_by_type": MONTHLY_MARKET_BY_TYPE_SQL,
        "registry_summary": REGISTRY_SUMMARY_SQL,
        "price_by_registry": PRICE_BY_REGISTRY_SQL,
        "retired_share_by_type": RETIRED_SHARE_BY_TYPE_SQL,
        "co2_reduced": CO2_REDUCED_SQL,
        "normalize_country": NORMALIZE_COUNTRY_SQL,
        "fill_project_dates": FILL_PROJECT_DATES_SQL,
        "project_types": PROJECT_TYPES_SQL,
        "year_summary_project_grain": YEAR_SUMMARY_PROJECT_GRAIN_SQL,
        "filter_year": FILTER_YEAR_SQL,
        "join_projects_credits": JOIN_PROJECTS_CREDITS_SQL,
        "tree_equivalent": TREE_EQUIVALENT_SQL,
        "score_prices": SCORE_PRICES_SQL,
        "period_bounds": PERIOD_BOUNDS_SQL,
        "stream_market_overview": MARKET_OVERVIEW_SQL,
        "stream_emissions_by_account": EMISSIONS_REPORT_SQL,
    }
