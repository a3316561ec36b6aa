"""DuckDB reference queries for the jobs in :mod:`panelcast.plans.panel`."""

from panelcast.plans.cleaning_sql import (
    clean_month,
    clean_sector,
    clean_year,
    parse_month_with_format,
    nan_to_null,
    number,
)

# Shared CTEs: the cleaned main table, the month-sector grid, and the dense and series panels.
PANEL_CTES = f"""
reports AS MATERIALIZED (
    SELECT {clean_month("month")} AS month, {clean_sector("sector")} AS sector,
           coalesce({number("amount_new_house_transactions")}, 0) AS amount, reported_at
    FROM new_house_transactions),
grid AS (
    SELECT month, sector, CAST(year(month) AS INTEGER) AS year
    FROM (SELECT sector,
                 unnest((SELECT list(DISTINCT month) FROM reports WHERE month IS NOT NULL)) AS month
          FROM (SELECT DISTINCT sector FROM reports WHERE sector IS NOT NULL))),
winners AS (
    SELECT * FROM reports WHERE month IS NOT NULL AND sector IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY month, sector ORDER BY reported_at DESC NULLS LAST, amount DESC) = 1),
dense AS (
    SELECT month, sector, year, coalesce(amount, 0) AS amount
    FROM grid LEFT JOIN reports USING (month, sector)),
panel AS (
    SELECT month, sector, year, coalesce(amount, 0) AS amount
    FROM grid LEFT JOIN winners USING (month, sector))"""

# CTEs for the cleaned side tables and the sector-city bridge table derived from them.
SIDE_TABLE_CTES = f"""
indexes AS (
    SELECT {clean_year("city_indicator_data_year")} AS year,
           {nan_to_null("COLUMNS(* EXCLUDE city_indicator_data_year)")}
    FROM city_indexes),
profiles AS (
    SELECT nullif(city_name, '') AS city, tier, {nan_to_null("population_10k")} AS population_10k,
           {nan_to_null("area_km2")} AS area_km2
    FROM city_profiles),
land AS (
    SELECT {clean_month("month")} AS month, {clean_sector("sector")} AS sector, land_plots,
           {nan_to_null("land_area")} AS land_area, {nan_to_null("price")} AS price
    FROM land_transactions),
searches AS (
    SELECT {clean_month("date")} AS month, {clean_year("year")} AS year_search_index,
           search_volume, {nan_to_null("price")} AS price_search_index
    FROM search_index),
plans AS (
    SELECT {clean_year("stat_year")} AS year, {clean_sector("sector_id")} AS sector,
           nullif(city_name, '') AS city, planned_units, {nan_to_null("land_quota")} AS land_quota
    FROM sector_plans),
places AS (
    SELECT {clean_sector("sector")} AS sector, nullif(city, '') AS city, residents, schools,
           clinics, shops, transit_stops, {nan_to_null("green_share")} AS green_share,
           nullif(description, '') AS description
    FROM sector_poi),
bridge AS (
    SELECT * FROM (SELECT sector, city FROM plans UNION SELECT sector, city FROM places)
    WHERE sector IS NOT NULL AND city IS NOT NULL)"""

# (table name, cleaned CTE name, grain) for each side table.
_SIDE_GRAINS = (
    ("city_indexes", "indexes", ("year",)),
    ("city_profiles", "profiles", ("city",)),
    ("land_transactions", "land", ("month", "sector")),
    ("search_index", "searches", ("month",)),
    ("sector_plans", "plans", ("year", "sector")),
    ("sector_poi", "places", ("sector",)),
)

KEY_DOMAINS = f"""WITH {PANEL_CTES}
SELECT month, NULL AS sector, count(*) AS n_rows FROM reports WHERE month IS NOT NULL GROUP BY month
UNION ALL
SELECT NULL, sector, count(*) FROM reports WHERE sector IS NOT NULL GROUP BY sector"""

GRID_CELLS = f"""WITH {PANEL_CTES}
SELECT month, sector, amount IS NOT NULL AS is_reported
FROM grid LEFT JOIN winners USING (month, sector)"""

DENSE_PANEL = f"WITH {PANEL_CTES} SELECT * FROM dense"

SERIES_PANEL = f"WITH {PANEL_CTES} SELECT * FROM panel"

SORTED_PANEL = f"""WITH {PANEL_CTES}
SELECT row_number() OVER (ORDER BY sector, month) AS position, month, sector, amount FROM panel"""

SECTOR_CITY_PAIRS = f"WITH {SIDE_TABLE_CTES} SELECT * FROM bridge"

PANEL_WITH_DEALS = f"""WITH {PANEL_CTES},
deals AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month, {clean_sector("sector_id")} AS sector,
           row_id, home_type, {nan_to_null("COLUMNS('floor_area|deal_price|unit_price')")}
    FROM resale_deals)
SELECT * FROM panel LEFT JOIN deals USING (month, sector)"""

PANEL_WITH_SEARCHES = f"""WITH {PANEL_CTES},
searches AS (
    SELECT {parse_month_with_format("date", "Y-M-D")} AS month, {clean_year("year")} AS year_search_index,
           search_volume, {nan_to_null("price")} AS price
    FROM search_index)
SELECT * FROM dense LEFT JOIN searches USING (month)"""

PANEL_WITH_PLANS = f"""WITH {PANEL_CTES}, {SIDE_TABLE_CTES}
SELECT * FROM dense LEFT JOIN plans USING (year, sector)"""

PANEL_WITH_INDEXES = f"""WITH {PANEL_CTES}, {SIDE_TABLE_CTES}
SELECT * FROM dense LEFT JOIN indexes USING (year)"""

PANEL_WITH_PLACES_AND_CITIES = f"""WITH {PANEL_CTES}, {SIDE_TABLE_CTES}
SELECT * FROM dense LEFT JOIN places USING (sector) LEFT JOIN profiles USING (city)"""

PANEL_WITH_BRIDGED_CITIES = f"""WITH {PANEL_CTES}, {SIDE_TABLE_CTES}
SELECT * FROM dense LEFT JOIN bridge USING (sector) LEFT JOIN profiles USING (city)"""

TRAINING_TABLE = f"""WITH {PANEL_CTES}, {SIDE_TABLE_CTES}
SELECT * RENAME (amount AS amount_new_house_transactions)
FROM dense
LEFT JOIN indexes USING (year)
LEFT JOIN bridge USING (sector)
LEFT JOIN profiles USING (city)
LEFT JOIN land USING (month, sector)
LEFT JOIN searches USING (month)
LEFT JOIN (SELECT * RENAME (city AS city_sector_plans) FROM plans) USING (year, sector)
LEFT JOIN (SELECT * RENAME (city AS city_sector_poi) FROM places) USING (sector)"""


def _build_deduplicated_join(
    table: str, join_keys: str, without: str | None = None
) -> str:
    source = f"(SELECT * EXCLUDE ({without}) FROM {table})" if without else table
    measures_expr = f"CAST([*COLUMNS(* EXCLUDE ({join_keys}))] AS DOUBLE[])"
    return f"""LEFT JOIN (
    SELECT * EXCLUDE (measures) FROM (SELECT *, {measures_expr} AS measures FROM {source})
    QUALIFY row_number() OVER (
        PARTITION BY {join_keys}
        ORDER BY list_count(measures) DESC,
                 [{{'known': v IS NOT NULL, 'value': coalesce(v, 0)}} FOR v IN measures] DESC) = 1
) USING ({join_keys})"""


UNIQUE_TRAINING_TABLE = f"""WITH {PANEL_CTES}, {SIDE_TABLE_CTES}
SELECT * FROM panel
{_build_deduplicated_join("indexes", "year")}
LEFT JOIN (SELECT sector, min(city) AS city FROM bridge GROUP BY sector) USING (sector)
{_build_deduplicated_join("profiles", "city")}
{_build_deduplicated_join("land", "month, sector")}
{_build_deduplicated_join("searches", "month", without="year_search_index")}
{_build_deduplicated_join("plans", "year, sector", without="city")}
{_build_deduplicated_join("places", "sector", without="city, description")}"""

TRAINING_TABLE_HEALTH = f"""
WITH merged AS MATERIALIZED ({TRAINING_TABLE}),
cells AS (SELECT count(*) AS n FROM merged GROUP BY month, sector)
SELECT count(*) AS n_rows,
       (SELECT CAST(len([*COLUMNS(*)]) AS INTEGER)
        FROM (SELECT count(COLUMNS(*)) FROM merged)) AS n_columns,
       'amount_new_house_transactions' AS target,
       count(*) - count(amount_new_house_transactions) AS null_targets,
       count(*) FILTER (amount_new_house_transactions = 0) AS zero_targets,
       count(DISTINCT month) AS n_months,
       count(DISTINCT sector) AS n_sectors,
       (SELECT count(*) FROM cells WHERE n > 1) AS repeated_cells,
       (SELECT coalesce(max(n), 0) FROM cells) AS max_cell_rows
FROM merged"""


def _keys_not_null(keys: tuple[str, ...]) -> str:
    return " AND ".join(f"{key} IS NOT NULL" for key in keys)


def _build_duplicate_keys_query(
    table_name: str, cte_name: str, keys: tuple[str, ...]
) -> str:
    return f"""
    SELECT '{table_name}' AS table_name, {", ".join(keys)}, count(*) AS n_rows
    FROM {cte_name} WHERE {_keys_not_null(keys)} GROUP BY ALL HAVING count(*) > 1"""


_KEYED_TABLES = (
    ("new_house_transactions", "reports", ("month", "sector")),
    *_SIDE_GRAINS,
)

DUPLICATE_KEYS = f"""WITH {PANEL_CTES}, {SIDE_TABLE_CTES}
SELECT table_name, month, year, sector, city, n_rows
FROM ({" UNION ALL BY NAME ".join(_build_duplicate_keys_query(*spec) for spec in _KEYED_TABLES)})"""


def _build_coverage_query(
    table_name: str, cte_name: str, join_keys: tuple[str, ...]
) -> str:
    using_clause = f"USING ({', '.join(join_keys)})"
    return f"""
SELECT '{table_name}' AS table_name,
       (SELECT count(*) FROM {cte_name}) AS n_rows,
       (SELECT count(*) FROM {cte_name} WHERE NOT ({_keys_not_null(join_keys)})) AS null_key_rows,
       (SELECT count(*) FROM {cte_name} ANTI JOIN located {using_clause}
        WHERE {_keys_not_null(join_keys)}) AS unmatched_rows,
       (SELECT count(*) FROM grid) AS n_cells,
       (SELECT count(DISTINCT (month, sector))
        FROM located SEMI JOIN {cte_name} {using_clause}) AS covered_cells"""


SIDE_TABLE_COVERAGE = f"""WITH {PANEL_CTES}, {SIDE_TABLE_CTES},
located AS MATERIALIZED (SELECT * FROM grid LEFT JOIN bridge USING (sector))
{" UNION ALL ".join(_build_coverage_query(*spec) for spec in _SIDE_GRAINS)}"""
