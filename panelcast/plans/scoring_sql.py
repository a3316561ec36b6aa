"""DuckDB reference queries for :mod:`panelcast.plans.scoring`, excluding tree model predictions."""

from panelcast.plans.cleaning_sql import (
    clean_month,
    finite_or_null,
    nan_to_null,
    number,
)
from panelcast.plans.deliveries_sql import build_csv_ctes
from panelcast.plans.features_sql import (
    FEATURE_LIST,
    PANEL_FEATURE_CTES,
    build_standard_features_query,
)
from panelcast.plans.forecasting_sql import FULL_MODEL, PREDICTION

_AMOUNT = "amount_new_house_transactions"


def _json_string(field: str) -> str:
    return f"CASE WHEN json_type(record, '$.{field}') = 'VARCHAR' THEN record ->> '{field}' END"


# CTEs for the deduplicated requests, their parsed records and their validation statuses.
REQUEST_CTES = f"""
requests AS MATERIALIZED (SELECT DISTINCT * FROM scoring_requests),
envelopes AS MATERIALIZED (
    SELECT request_id, json_extract(document, '$.rows[*]') AS listed
    FROM (SELECT request_id, CASE WHEN json_valid(body) THEN body END AS document
          FROM requests WHERE kind = 'json')
    WHERE json_type(document, '$.rows') = 'ARRAY'
      AND len([t FOR t IN json_type(document, '$.rows[*]') IF t <> 'OBJECT']) = 0),
objects AS (
    SELECT request_id, unnest(listed) AS record, generate_subscripts(listed, 1) AS record_no
    FROM envelopes),
{build_csv_ctes("SELECT request_id AS id, body AS text FROM requests WHERE kind = 'csv'")},
uploads AS (
    SELECT id, min(column_no) FILTER (raw_name = 'year_month') AS month_no,
           min(column_no) FILTER (raw_name = 'sector') AS sector_no,
           min(column_no) FILTER (raw_name = '{_AMOUNT}') AS amount_no
    FROM headers GROUP BY id),
records AS MATERIALIZED (
    SELECT kind, request_id, CAST(record_no AS INTEGER) AS record_no, year_month, sector,
           {number("sent")} AS amount, {clean_month("year_month")} AS month
    FROM (SELECT 'json' AS kind, request_id, record_no, {_json_string("year_month")} AS year_month,
                 {_json_string("sector")} AS sector, record ->> '{_AMOUNT}' AS sent
          FROM objects
          UNION ALL
          SELECT 'csv', id, record_no, max(value) FILTER (column_no = month_no),
                 max(value) FILTER (column_no = sector_no),
                 max(value) FILTER (column_no = amount_no)
          FROM cells JOIN uploads USING (id) GROUP BY id, record_no)),
sent_columns AS (
    SELECT request_id,
           len([r FOR r IN listed IF json_exists(r, '$.year_month')]) > 0 AS has_month,
           len([r FOR r IN listed IF json_exists(r, '$.sector')]) > 0 AS has_sector
    FROM envelopes
    UNION ALL
    SELECT id, month_no IS NOT NULL, sector_no IS NOT NULL FROM uploads),
outcomes AS (
    SELECT request_id, received_at, requests.kind,
           CASE WHEN has_month IS NULL THEN 'malformed'
                WHEN NOT has_month THEN 'missing_year_month'
                WHEN NOT has_sector THEN 'missing_sector'
                WHEN least(count(month), count(sector)) < count(*) THEN 'bad_rows'
                ELSE 'ok' END AS status,
           CASE WHEN has_month IS NOT NULL THEN count(record_no) END AS n_rows,
           count(record_no) - count(amount) AS n_missing
    FROM requests LEFT JOIN sent_columns USING (request_id) LEFT JOIN records USING (request_id)
    GROUP BY request_id, received_at, requests.kind, has_month, has_sector)"""

JSON_RECORDS = f"""WITH {REQUEST_CTES}
SELECT request_id, record_no, year_month, sector, amount FROM records WHERE kind = 'json'"""

UPLOADED_RECORDS = f"""WITH {REQUEST_CTES}
SELECT request_id, record_no, year_month, sector, amount FROM records WHERE kind = 'csv'"""

REQUEST_STATUSES = (
    f"WITH {REQUEST_CTES} SELECT request_id, kind, status, n_rows FROM outcomes"
)

_FEATURES_WITH_HISTORY = build_standard_features_query(
    "continued",
    "PARTITION BY batch_id, sector ORDER BY month, row_id",
    "0 AS fit, row_id, batch_id, sector, year_month, month, amount, to_predict",
)

# Requires an ``accepted`` CTE of batch rows; ``scored`` adds features and linear predictions.
SCORING_CTES = f"""{PANEL_FEATURE_CTES},
history AS (
    SELECT month, sector, amount FROM panel
    QUALIFY row_number() OVER (PARTITION BY sector ORDER BY month DESC) <= 6),
continued AS (
    SELECT * FROM accepted
    UNION ALL BY NAME
    SELECT batch_id, sector, month, amount
    FROM (SELECT batch_id, sector, min(month) AS first_month FROM accepted GROUP BY ALL)
    JOIN history USING (sector) WHERE month < first_month),
scored AS (
    SELECT *, {PREDICTION} AS prediction
    FROM ({_FEATURES_WITH_HISTORY}) LEFT JOIN ({FULL_MODEL}) USING (fit) WHERE row_id IS NOT NULL)"""

_BATCH_CTES = f"""
sent AS (
    SELECT row_id, batch_id, year_month, sector, {clean_month("year_month")} AS month,
           {finite_or_null(_AMOUNT)} AS amount, {nan_to_null(_AMOUNT)} IS NULL AS to_predict
    FROM scoring_rows),
accepted AS (
    SELECT * FROM sent
    QUALIFY bool_and(sector IS NOT NULL AND month IS NOT NULL) OVER (PARTITION BY batch_id))"""

BATCH_COUNTS = f"""WITH {_BATCH_CTES}
SELECT batch_id, count(*) AS n_rows_input, count(*) FILTER (to_predict) AS n_rows_pred,
       bool_and(sector IS NOT NULL AND month IS NOT NULL) AS accepted
FROM sent GROUP BY batch_id"""

BATCH_FEATURES = f"""WITH {_BATCH_CTES}, {SCORING_CTES}
SELECT row_id, batch_id, sector, year_month, {FEATURE_LIST} FROM scored"""

BATCH_PREDICTIONS = f"""WITH {_BATCH_CTES}, {SCORING_CTES}
SELECT row_id, batch_id, sector, year_month, prediction FROM scored WHERE to_predict"""

BATCH_PREVIEWS = f"""WITH {_BATCH_CTES}, {SCORING_CTES}
SELECT batch_id,
       CAST(row_number() OVER (PARTITION BY batch_id ORDER BY sector, month, row_id) AS INTEGER)
           AS position,
       row_id, sector, year_month, prediction
FROM scored WHERE to_predict QUALIFY position <= 10"""

# The final CTE, ``answered``, holds features and linear predictions for records of valid requests.
SCORED_REQUEST_CTES = f"""{REQUEST_CTES},
accepted AS (
    SELECT record_no AS row_id, request_id AS batch_id, year_month, sector, month, amount,
           amount IS NULL AS to_predict
    FROM records JOIN outcomes USING (request_id) WHERE status = 'ok'),
{SCORING_CTES},
answered AS (
    SELECT * FROM (SELECT * RENAME (batch_id AS request_id, row_id AS record_no) FROM scored)
    JOIN (SELECT request_id, kind FROM requests) USING (request_id))"""

JSON_REQUEST_FEATURES = f"""WITH {SCORED_REQUEST_CTES}
SELECT request_id, record_no, sector, year_month, {FEATURE_LIST}
FROM answered WHERE kind = 'json' AND to_predict"""

UPLOAD_FEATURES = f"""WITH {SCORED_REQUEST_CTES}
SELECT request_id, record_no,
       CAST(row_number() OVER (PARTITION BY request_id ORDER BY sector, month, record_no)
            AS INTEGER) AS position,
       sector, year_month, amount, to_predict, {FEATURE_LIST}
FROM answered WHERE kind = 'csv'"""
