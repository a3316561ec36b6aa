"""DuckDB SQL equivalents of the jobs in :mod:`panelcast.plans.features`."""

from panelcast.plans.cleaning_sql import finite_or_null, nan_to_null
from panelcast.plans.panel_sql import PANEL_CTES, UNIQUE_TRAINING_TABLE

# SQL template per statistic: {values} lists the window's values, with non-finite ones as null,
# and {latest} is the last of them.
_STATISTICS = {
    "mean": "list_avg({values})",
    "std": "list_stddev_samp({values})",
    "min": "list_min({values})",
    "max": "list_max({values})",
    "sum": "list_sum({values})",
    "var": "list_var_samp({values})",
    "sem": "sqrt(list_var_samp({values}) / (list_count({values}) - 1))",
    "median": "list_median({values})",
    "rank": """CASE WHEN {latest} IS NOT NULL THEN len([v FOR v IN {values} IF v < {latest}])
        + (len([v FOR v IN {values} IF v = {latest}]) + 1) / 2 END""",
    "skew": """CASE WHEN list_min({values}) < list_max({values})
        THEN list_skewness([v - list_avg({values}) FOR v IN {values}]) END""",
    "kurt": """CASE WHEN list_min({values}) < list_max({values})
        THEN list_kurtosis([v - list_avg({values}) FOR v IN {values}]) END""",
}

FEATURES = (
    "amount_lag1",
    "amount_lag3",
    "amount_rollmean3_s1_mp3",
    "amount_rollmean6_s1_mp6",
)
FEATURE_LIST = ", ".join(FEATURES)


def build_features_query(
    source: str,
    window_spec: str,
    passthrough_columns: str,
    columns: tuple[str, ...],
    lags: tuple[int, ...] = (),
    windows: tuple[int, ...] = (3, 6),
    statistics: tuple[str, ...] = ("mean",),
    minimum: int | None = None,
    shifts: tuple[int, ...] = (1,),
) -> str:
    """Build a query on ``source`` for ``passthrough_columns`` and features over ``window_spec``."""
    window_exprs = ["row_number() OVER series AS row_no"]
    feature_exprs = []
    for column in columns:
        for lag in lags:
            window_exprs.append(
                f"lag({nan_to_null(f'{column}::DOUBLE')}, {lag}) OVER series AS {column}_lag{lag}"
            )
            feature_exprs.append(f"{column}_lag{lag}")
    for column in columns:
        finite_expr = finite_or_null(f"{column}::DOUBLE")
        for size, shift in ((size, shift) for size in windows for shift in shifts):
            values_alias = f"{column}_values{size}_{shift}"
            latest_alias = f"{column}_latest{size}_{shift}"
            frame = f"series ROWS BETWEEN {shift + size - 1} PRECEDING AND {shift} PRECEDING"
            window_exprs.append(f"list({finite_expr}) OVER ({frame}) AS {values_alias}")
            window_exprs.append(
                f"lag({finite_expr}, {shift}) OVER series AS {latest_alias}"
            )
            min_periods = size if minimum is None else minimum
            for statistic in statistics:
                if statistic == "count":
                    count_expr = "row_no"
                    stat_expr = f"coalesce(list_count({values_alias}), 0)::DOUBLE"
                else:
                    count_expr = f"list_count({values_alias})"
                    stat_expr = _STATISTICS[statistic].format(
                        values=values_alias, latest=latest_alias
                    )
                feature_name = (
                    f"{column}_roll{statistic}{size}_s{shift}_mp{min_periods}"
                )
                feature_exprs.append(
                    f"CASE WHEN {count_expr} >= {min_periods} THEN {stat_expr} END AS {feature_name}"
                )
    return f"""SELECT {passthrough_columns}, {", ".join(feature_exprs)}
FROM (SELECT *, {", ".join(window_exprs)} FROM {source} WINDOW series AS ({window_spec}))"""


def build_standard_features_query(
    source: str, window_spec: str, passthrough_columns: str
) -> str:
    return build_features_query(
        source, window_spec, passthrough_columns, ("amount",), lags=(1, 3)
    )


DEALS = "(SELECT * FROM resale_deals WHERE sector_id IS NOT NULL AND date IS NOT NULL)"
_TYPED_DEALS = f"(SELECT * FROM {DEALS} WHERE home_type IS NOT NULL)"
_WINDOW_BY_DATE = "PARTITION BY sector_id ORDER BY date, row_id"
_WINDOW_BY_MONTH = "PARTITION BY sector ORDER BY month"
_PANEL_COLUMNS = "month, sector, amount"


def build_deal_features_query(
    column: str, window_spec: str = _WINDOW_BY_DATE, **feature_options
) -> str:
    return build_features_query(
        DEALS, window_spec, "row_id, sector_id, date", (column,), **feature_options
    )


SERIES_CHECKS = """
SELECT sector_id, count(*) AS n_rows, count(*) - count(date) AS null_times,
       count(date) FILTER (same_time > 1) AS tied_rows,
       count(*) FILTER (deal_price IS NULL OR isnan(deal_price)) AS missing_values,
       sector_id IS NOT NULL AND count(*) = count(date) AS can_fit
FROM (SELECT *, count(*) OVER (PARTITION BY sector_id, date) AS same_time FROM resale_deals)
GROUP BY sector_id"""

PRICE_LAGS = f"""
SELECT row_id, sector_id, date, price AS deal_price_lag0,
       lag(price, 1) OVER series AS deal_price_lag1,
       lag(price, 3) OVER series AS deal_price_lag3,
       lag(price, 12) OVER series AS deal_price_lag12,
       lead(price, 1) OVER series AS deal_price_lead1
FROM (SELECT *, {nan_to_null("deal_price")} AS price FROM {DEALS})
WINDOW series AS ({_WINDOW_BY_DATE})"""

ROLLING_MEANS = build_deal_features_query("unit_price")

ROLLING_DEVIATIONS = build_deal_features_query("deal_price", statistics=("std",))

ROLLING_EXTREMES = build_deal_features_query(
    "unit_price", windows=(3, 12), statistics=("min", "max")
)

ROLLING_TOTALS = build_deal_features_query(
    "floor_area", windows=(6,), statistics=("sum", "count"), minimum=3
)

ROLLING_MEDIANS_AND_RANKS = build_deal_features_query(
    "deal_price", windows=(6,), statistics=("median", "rank"), minimum=3
)

ROLLING_MOMENTS = build_deal_features_query(
    "deal_price", windows=(12,), statistics=("var", "sem", "skew", "kurt"), minimum=4
)

PARTLY_FILLED_WINDOWS = build_deal_features_query(
    "deal_price", windows=(6, 500), statistics=("mean", "std"), minimum=1
)

REVERSED_PRICE_FEATURES = build_deal_features_query(
    "deal_price", "PARTITION BY sector_id ORDER BY date DESC, row_id", lags=(1,)
)

FEATURE_MATRIX = build_features_query(
    _TYPED_DEALS,
    "PARTITION BY sector_id, home_type ORDER BY date, row_id",
    "row_id, date, sector_id, home_type, unit_price",
    ("floor_area", "deal_price"),
    lags=(1, 3),
    statistics=("mean", "std", "min", "max"),
)

FEATURES_BY_POSITION = build_features_query(
    DEALS,
    _WINDOW_BY_DATE,
    "row_number() OVER (ORDER BY row_id) AS position",
    ("deal_price",),
    lags=(1,),
)

LAST_DEALS_BY_HOME_TYPE = f"""
SELECT row_id, sector_id, home_type, date, {nan_to_null("deal_price")} AS deal_price,
       CAST(row_number() OVER (PARTITION BY sector_id, home_type ORDER BY date DESC, row_id DESC)
            AS INTEGER) AS steps_back
FROM {_TYPED_DEALS} QUALIFY steps_back <= 13"""

_DEAL_COLUMNS = "row_id, date, sector_id, home_type, floor_area, deal_price, unit_price"

LATER_DEAL_FEATURES = f"""
SELECT * FROM ({build_features_query(DEALS, _WINDOW_BY_DATE, _DEAL_COLUMNS, ("deal_price",), lags=(1,))})
WHERE date >= DATE '2024-01-01'"""

LATER_DEALS_WITH_HISTORY = f"""
WITH later AS (SELECT * FROM {DEALS} WHERE date >= DATE '2024-01-01')
SELECT *, false AS is_history FROM later
UNION ALL BY NAME
SELECT row_id, date, sector_id, {nan_to_null("deal_price")} AS deal_price, true AS is_history
FROM {DEALS} SEMI JOIN later USING (sector_id) WHERE date < DATE '2024-01-01'
QUALIFY row_number() OVER (PARTITION BY sector_id ORDER BY date DESC, row_id DESC) <= 6"""

# CTEs for the panel features, with nulls preserved (featured) and zero-filled (filled).
PANEL_FEATURE_CTES = f"""{PANEL_CTES},
featured AS ({build_standard_features_query("panel", _WINDOW_BY_MONTH, _PANEL_COLUMNS)}),
filled AS MATERIALIZED (
    SELECT {_PANEL_COLUMNS}, {", ".join(f"coalesce({name}, 0) AS {name}" for name in FEATURES)}
    FROM featured)"""

PANEL_FEATURES = f"WITH {PANEL_FEATURE_CTES} SELECT * FROM featured"

ZERO_FILLED_FEATURES = f"WITH {PANEL_FEATURE_CTES} SELECT * FROM filled"

WARMED_UP_FEATURES = (
    f"WITH {PANEL_FEATURE_CTES} SELECT * FROM featured WHERE COLUMNS(*) IS NOT NULL"
)

SHIFTED_MEANS = f"""WITH {PANEL_CTES}
{build_features_query("panel", _WINDOW_BY_MONTH, _PANEL_COLUMNS, ("amount",), windows=(3,), shifts=(0, 3, 12))}"""

SIDE_COLUMN_FEATURES = build_features_query(
    f"({UNIQUE_TRAINING_TABLE})",
    _WINDOW_BY_MONTH,
    _PANEL_COLUMNS,
    ("land_area", "price", "search_volume"),
    lags=(1,),
    windows=(6,),
    minimum=1,
)

ORDER_PANEL_FEATURES = f"""
WITH totals AS (
    SELECT CAST(date_trunc('month', o_orderdate) AS DATE) AS month,
           CAST(o_custkey AS VARCHAR) AS sector, sum({finite_or_null("o_totalprice")}) AS amount
    FROM orders WHERE o_orderdate IS NOT NULL AND o_custkey IS NOT NULL GROUP BY ALL),
panel AS (
    SELECT month, sector, coalesce(amount, 0) AS amount
    FROM (SELECT sector, unnest((SELECT list(DISTINCT month) FROM totals)) AS month
          FROM (SELECT DISTINCT sector FROM totals))
    LEFT JOIN totals USING (month, sector))
{build_standard_features_query("panel", _WINDOW_BY_MONTH, _PANEL_COLUMNS)}"""
