"""DuckDB reference queries for :mod:`panelcast.plans.refresh` after all input is processed."""

from panelcast.plans.cleaning_sql import nan_to_null
from panelcast.plans.features_sql import (
    DEALS,
    PANEL_FEATURE_CTES,
    build_deal_features_query,
)
from panelcast.plans.forecasting_sql import (
    NEXT_PREDICTION,
    PRE_HOLDOUT_MODEL,
    RECENT_AMOUNTS,
)
from panelcast.plans.panel_sql import PANEL_CTES
from panelcast.plans.scoring_sql import REQUEST_CTES, SCORED_REQUEST_CTES

REFRESHED_FEATURES = f"""WITH {PANEL_FEATURE_CTES},
known AS (SELECT month, sector FROM reports WHERE reported_at < TIMESTAMP '2024-07-01')
SELECT *, NOT (EXISTS (SELECT 1 FROM known WHERE known.month = featured.month)
               AND EXISTS (SELECT 1 FROM known WHERE known.sector = featured.sector)) AS is_new
FROM featured"""

CURRENT_AMOUNTS = (
    f"WITH {PANEL_CTES} SELECT month, sector, amount, reported_at FROM winners"
)

CURRENT_FORECASTS = f"""WITH {PANEL_FEATURE_CTES}
SELECT sector, CAST(last_month + to_months(1) AS DATE) AS month, {NEXT_PREDICTION} AS prediction
FROM ({RECENT_AMOUNTS}) JOIN ({PRE_HOLDOUT_MODEL}) USING (fit)"""

LAST_DEALS = f"""
SELECT sector_id,
       CAST(row_number() OVER (PARTITION BY sector_id ORDER BY date DESC, row_id DESC) AS INTEGER)
           AS steps_back,
       row_id, date, {nan_to_null("deal_price")} AS deal_price
FROM {DEALS} QUALIFY steps_back <= 6"""

CURRENT_PRICE_FEATURES = build_deal_features_query(
    "deal_price", lags=(1,), windows=(3,)
)

REQUEST_PREDICTIONS = f"""WITH {SCORED_REQUEST_CTES}
SELECT request_id, record_no, sector, year_month, prediction FROM answered WHERE to_predict"""

DAILY_TRAFFIC = f"""WITH {REQUEST_CTES}
SELECT CAST(received_at AS DATE) AS day, kind, status, count(*) AS n_requests,
       CAST(sum(CASE WHEN status = 'ok' THEN n_rows ELSE 0 END) AS BIGINT) AS n_rows_input,
       CAST(sum(CASE WHEN status = 'ok' THEN n_missing ELSE 0 END) AS BIGINT) AS n_rows_pred
FROM outcomes GROUP BY ALL"""
