"""DuckDB reference queries for the linear model jobs in :mod:`panelcast.plans.forecasting`."""

from panelcast.plans.features_sql import PANEL_FEATURE_CTES, FEATURES
from panelcast.plans.panel_sql import PANEL_CTES


def build_least_squares_query(training_query: str) -> str:
    """Build a query returning weights ``w0`` to ``w3``, ``intercept`` and ``n_train`` per ``fit``.

    Solves the normal equations in covariance form by Gauss-Jordan elimination, using one nested
    subquery per feature.
    """
    columns = (*FEATURES, "amount")
    n = len(FEATURES)
    indices = [(i, j) for i in range(n) for j in range(n + 1)]
    means = ", ".join(f"avg({name}) AS m{i}" for i, name in enumerate(columns))
    covariances = ", ".join(
        f"covar_pop({columns[i]}, {columns[j]}) AS c{i}{j}" for i, j in indices
    )
    query = f"SELECT fit, count(*) AS n_train, {means}, {covariances} FROM ({training_query}) GROUP BY fit"
    for pivot in range(n):
        elimination_exprs = (
            (
                f"s.c{pivot}{j} / s.c{pivot}{pivot} AS c{i}{j}"
                if i == pivot
                else f"s.c{i}{j} - s.c{i}{pivot} * s.c{pivot}{j} / s.c{pivot}{pivot} AS c{i}{j}"
            )
            for i, j in indices
        )
        query = f"SELECT * REPLACE ({', '.join(elimination_exprs)}) FROM ({query}) s"
    weights = ", ".join(f"c{i}{n} AS w{i}" for i in range(n))
    weighted_sum = " + ".join(f"c{i}{n} * m{i}" for i in range(n))
    return f"SELECT fit, n_train, {weights}, m{n} - ({weighted_sum}) AS intercept FROM ({query})"


PREDICTION = "intercept + " + " + ".join(
    f"w{i} * coalesce({name}, 0)" for i, name in enumerate(FEATURES)
)

FULL_MODEL = build_least_squares_query("SELECT 0 AS fit, * FROM filled")

PRE_HOLDOUT_MODEL = build_least_squares_query(
    "SELECT 0 AS fit, * FROM filled WHERE month < DATE '2024-01-01'"
)

_SCORES = """sqrt(avg((prediction - amount) ** 2)) AS rmse, avg(abs(prediction - amount)) AS mae,
       CASE WHEN min(amount) < max(amount)
            THEN 1 - avg((prediction - amount) ** 2) / var_pop(amount) END AS r2"""

LINEAR_FORECASTS = f"""WITH {PANEL_FEATURE_CTES}
SELECT month, sector, amount, {PREDICTION} AS prediction
FROM (SELECT 0 AS fit, * FROM filled) JOIN ({PRE_HOLDOUT_MODEL}) USING (fit)
WHERE month >= DATE '2024-01-01'"""

FORECAST_SCORES = f"""
SELECT CASE WHEN grouping(month) = 0 THEN 'month' WHEN grouping(sector) = 0 THEN 'sector'
            ELSE 'all' END AS scope,
       month, sector, count(*) AS n_rows, {_SCORES}
FROM ({LINEAR_FORECASTS}) GROUP BY GROUPING SETS ((), (month), (sector))"""

_FOLD_CTES = """
calendar AS (
    SELECT month, row_number() OVER (ORDER BY month) - 1 AS number, count(*) OVER () AS total
    FROM (SELECT DISTINCT month FROM panel)),
folds AS (
    SELECT CAST(fold AS INTEGER) AS fold, month,
           CASE WHEN number < total - (5 - fold) * (total // 6) THEN 'train' ELSE 'test' END AS role
    FROM (SELECT *, unnest(range(5)) AS fold FROM calendar)
    WHERE total >= 6 AND number < total - (4 - fold) * (total // 6))"""

FOLD_MEMBERS = f"""WITH {PANEL_CTES}, {_FOLD_CTES}
SELECT fold, month, sector, amount, role FROM panel JOIN folds USING (month)"""

FOLD_SCORES = f"""WITH {PANEL_FEATURE_CTES}, {_FOLD_CTES},
members AS (SELECT fold AS fit, * FROM filled JOIN folds USING (month)),
models AS ({build_least_squares_query("SELECT * FROM members WHERE role = 'train'")})
SELECT fold, min(month) AS test_start, n_train, count(*) AS n_test, {_SCORES}
FROM (SELECT *, {PREDICTION} AS prediction FROM members JOIN models USING (fit) WHERE role = 'test')
GROUP BY fold, n_train"""

WALK_FORWARD_FORECASTS = f"""WITH {PANEL_FEATURE_CTES},
tested AS (SELECT DISTINCT month AS fit FROM filled WHERE month >= DATE '2024-01-01'),
models AS ({build_least_squares_query("SELECT * FROM filled JOIN tested ON month < fit")})
SELECT month, sector, amount, n_train, {PREDICTION} AS prediction
FROM filled JOIN models ON month = fit"""

# One-step-ahead prediction from ``recent``, a list of amounts ordered newest first.
NEXT_PREDICTION = """intercept + w0 * recent[1] + w1 * coalesce(recent[3], 0)
        + w2 * CASE WHEN len(recent) >= 3 THEN list_avg(recent[:3]) ELSE 0 END
        + w3 * CASE WHEN len(recent) >= 6 THEN list_avg(recent[:6]) ELSE 0 END"""

RECENT_AMOUNTS = """
SELECT 0 AS fit, sector, max(month) AS last_month, list(amount ORDER BY month DESC)[:6] AS recent
FROM panel GROUP BY sector"""

YEAR_AHEAD_FORECASTS = f"""WITH RECURSIVE {PANEL_FEATURE_CTES},
model AS MATERIALIZED ({FULL_MODEL}),
steps AS (
    SELECT 0 AS horizon, * FROM ({RECENT_AMOUNTS})
    UNION ALL
    SELECT horizon + 1, fit, sector, last_month, list_prepend({NEXT_PREDICTION}, recent)
    FROM steps JOIN model USING (fit) WHERE horizon < 12)
SELECT sector, horizon, CAST(last_month + to_months(horizon) AS DATE) AS month,
       recent[1] AS prediction
FROM steps WHERE horizon > 0"""
