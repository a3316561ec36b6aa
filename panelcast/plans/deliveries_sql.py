"""DuckDB SQL equivalents of the jobs in :mod:`panelcast.plans.deliveries`."""

from panelcast.plans.cleaning_sql import (
    clean_month,
    clean_sector,
    clean_year,
    parse_month_with_format,
    number,
    strip_whitespace,
)


def build_csv_ctes(source_query: str) -> str:
    """Build the ``headers`` and ``cells`` CTEs from a query returning ``id`` and CSV ``text``."""
    return rf"""
tokens AS (
    SELECT id, unnest(found) AS token, generate_subscripts(found, 1) AS token_no
    FROM (SELECT id, regexp_extract_all(regexp_replace(text, '^\x{{FEFF}}', '') || chr(10),
                                        '("([^"]|"")*("|$))?[^,\n]*(,|\n|$)') AS found
          FROM ({source_query}))),
placed AS (
    SELECT id, token_no, regexp_replace(token, '(,|\r?\n)$', '') AS field,
           count(*) FILTER (ends_with(token, chr(10))) OVER (
               PARTITION BY id ORDER BY token_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line_no,
           regexp_full_match(token, '"([^"]|"")*') AS unclosed
    FROM tokens WHERE token <> ''),
fields AS MATERIALIZED (
    SELECT id, unclosed,
           CAST(dense_rank() OVER (PARTITION BY id ORDER BY line_no) - 1 AS INTEGER) AS record_no,
           CAST(row_number() OVER (PARTITION BY id, line_no ORDER BY token_no) AS INTEGER)
               AS column_no,
           replace(regexp_extract(field, '^"(([^"]|"")*)"', 1), '""', '"')
               || regexp_replace(field, '^"([^"]|"")*"', '') AS field
    FROM (SELECT * FROM placed
          QUALIFY field <> '' OR count(*) OVER (PARTITION BY id, line_no) > 1)),
readable AS (
    SELECT id FROM fields GROUP BY id
    HAVING NOT bool_or(unclosed) AND max(column_no) = max(column_no) FILTER (record_no = 0)),
headers AS MATERIALIZED (
    SELECT id, column_no, field AS raw_name, {strip_whitespace("field")} AS column_name
    FROM fields SEMI JOIN readable USING (id) WHERE record_no = 0),
cells AS MATERIALIZED (
    SELECT id, record_no, column_no, column_name,
           CASE WHEN field NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None')
                THEN field END AS value
    FROM (SELECT DISTINCT id, record_no FROM fields WHERE record_no > 0)
    JOIN headers USING (id) LEFT JOIN fields USING (id, record_no, column_no))"""


def _select_best_match(expr: str, *candidates: str) -> str:
    rank = f"list_position({list(candidates)}, lower(column_name))"
    return f"first({expr} ORDER BY {rank}, column_no DESC) FILTER ({rank} IS NOT NULL)"


_IS_CSV = "ends_with(file_name, '.csv') AND NOT contains(file_name, '/')"

_FILE_CTES = f"""{build_csv_ctes(f"SELECT file_id AS id, content AS text FROM csv_files WHERE {_IS_CSV}")},
keyed AS (
    SELECT id, CAST(count(*) AS INTEGER) AS n_columns,
           {_select_best_match("column_no", "month", "date")} AS month_no,
           {_select_best_match("column_no", "year", "data_year", "city_indicator_data_year", "stat_year")}
               AS year_no,
           {_select_best_match("column_no", "sector", "sector_id")} AS sector_no,
           {_select_best_match("column_no", "city", "city_id", "city_name")} AS city_no
    FROM headers GROUP BY id),
roles AS (
    SELECT *, CASE WHEN NOT ({_IS_CSV}) THEN 'ignored'
                   WHEN file_name = 'old_prices.csv' THEN 'excluded'
                   WHEN n_columns IS NULL THEN 'unreadable'
                   WHEN file_name = 'new_house_transactions.csv' THEN 'main'
                   ELSE 'side' END AS role
    FROM csv_files LEFT JOIN keyed ON id = file_id),
catalogue AS (
    SELECT *, CASE WHEN role IN ('main', 'side') THEN file_name[:-5] END AS stem,
           CASE WHEN role = 'side' THEN CAST(
               row_number() OVER (PARTITION BY folder, role ORDER BY file_name, file_id) AS INTEGER)
           END AS merge_order
    FROM roles)"""

FILE_CELLS = f"WITH {_FILE_CTES} SELECT * RENAME (id AS file_id) FROM cells"

COLUMN_TYPES = f"""WITH {_FILE_CTES}
SELECT id AS file_id, column_no, column_name,
       CASE WHEN count(value) = 0 THEN 'double'
            WHEN count(value) = count(TRY_CAST({strip_whitespace("value")} AS BIGINT))
                 FILTER (regexp_full_match({strip_whitespace("value")}, '[+-]?[0-9]+')) THEN 'bigint'
            WHEN count(value) = count({number("value")}) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(value) AS n_values, count(record_no) - count(value) AS n_nulls
FROM headers LEFT JOIN cells USING (id, column_no, column_name)
GROUP BY id, column_no, column_name"""

FILE_CATALOGUE = f"""WITH {_FILE_CTES}
SELECT file_id, folder, file_name, role, stem,
       CASE WHEN stem IS NOT NULL THEN n_columns END AS n_columns,
       CASE WHEN stem IS NOT NULL THEN coalesce(n_records, 0) END AS n_records, merge_order
FROM catalogue
LEFT JOIN (SELECT id, count(DISTINCT record_no) AS n_records FROM cells GROUP BY id) USING (id)"""

_EXACT_TARGET = _select_best_match(
    "column_name",
    "amount_new_house_transactions",
    "amount_new_house_transaction",
    "amount_of_new_house_transactions",
    "amount_of_new_house_transaction",
)
_LOOSE_TARGET = """first(column_name ORDER BY column_no) FILTER (list_bool_and(
    [contains(replace(lower(column_name), ' ', ''), w)
     FOR w IN ['amount', 'new', 'house', 'trans']]))"""

MAIN_FILE_COLUMNS = f"""WITH {_FILE_CTES},
mains AS (
    SELECT folder, id, {_select_best_match("column_name", "month", "date")} AS month_column,
           {_select_best_match("column_name", "sector", "sector_id")} AS sector_column,
           coalesce({_EXACT_TARGET}, {_LOOSE_TARGET}) AS target_column
    FROM catalogue JOIN headers USING (id) WHERE role = 'main' GROUP BY folder, id
    QUALIFY id = min(id) OVER (PARTITION BY folder))
SELECT folder,
       CASE WHEN id IS NULL THEN 'no_main' WHEN month_column IS NULL THEN 'no_month'
            WHEN sector_column IS NULL THEN 'no_sector' WHEN target_column IS NULL THEN 'no_target'
            ELSE 'ok' END AS status,
       month_column, sector_column, target_column
FROM (SELECT DISTINCT folder FROM csv_files) LEFT JOIN mains USING (folder)"""

RECORD_KEYS = f"""WITH {_FILE_CTES}
SELECT id AS file_id, record_no, {clean_month("month")} AS month, {clean_year("year")} AS year,
       {clean_sector("sector")} AS sector, city
FROM (SELECT id, record_no,
             max(value) FILTER (column_no = month_no) AS month,
             max(value) FILTER (column_no = year_no) AS year,
             max(value) FILTER (column_no = sector_no) AS sector,
             max(value) FILTER (column_no = city_no) AS city
      FROM cells JOIN keyed USING (id) GROUP BY id, record_no)"""

_FORMAT_MATCH_CASES = " ".join(
    f"WHEN count(text) = count({parse_month_with_format('text', label)}) THEN '{label}'"
    for label in ("Y-M", "Y/M", "YYYYMM", "Y Mon", "Y-M-D", "Y/M/D")
)

MONTH_FORMATS_BY_FILE = f"""WITH {_FILE_CTES}
SELECT id AS file_id,
       CASE WHEN count(text) = 0 THEN NULL {_FORMAT_MATCH_CASES} ELSE 'other' END AS month_format,
       count(text) AS n_values, count(text) - count({clean_month("text")}) AS n_unreadable
FROM (SELECT id, month_no AS column_no FROM keyed WHERE month_no IS NOT NULL)
LEFT JOIN (SELECT id, column_no, {strip_whitespace("value")} AS text FROM cells) USING (id, column_no)
GROUP BY id"""

SIDE_FILE_GRAINS = f"""WITH {_FILE_CTES},
sides AS (
    SELECT *, sector_no IS NOT NULL AND city_no IS NOT NULL AS feeds_bridge,
           CASE WHEN month_no + sector_no > 0 THEN 'month_sector' WHEN month_no > 0 THEN 'month'
                WHEN year_no + sector_no > 0 THEN 'year_sector' WHEN year_no > 0 THEN 'year'
                WHEN sector_no > 0 THEN 'sector' WHEN city_no > 0 THEN 'city' END AS keys
    FROM catalogue WHERE role = 'side'),
judged AS (
    SELECT *, CASE WHEN keys IS NULL THEN 'no_key'
                   WHEN keys = 'city' AND NOT bool_or(feeds_bridge) OVER (PARTITION BY folder)
                   THEN 'no_bridge' END AS skip_reason
    FROM sides)
SELECT file_id, folder, stem, merge_order, CASE WHEN skip_reason IS NULL THEN keys END AS grain,
       feeds_bridge, skip_reason
FROM judged"""
