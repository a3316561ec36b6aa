"""Jobs that compute lag and rolling features.

Resale deals form long, irregular time series, keyed by the raw sector ID. The monthly panel
forms short, regular ones.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.columns import select_columns
from panelcast.ml import forecaster
from panelcast.ml.forecaster import SECTOR_MONTHS, STANDARD_RECIPE
from panelcast.ml.stages import LagRoller, LagRollerModel
from panelcast.operators import features, history, panel, quality
from panelcast.operators.dataset import with_side_measures
from panelcast.operators.features import Recipe, Series, add_features
from panelcast.operators.ordering import sort_with_position
from panelcast.plans.inputs import read_canonical_tables
from panelcast.plans.panel import series_panel
from panelcast.sources.tables import read_table
from panelcast.workspace import new_scratch_path

# Models are trained on data before this date and evaluated on the rest.
HOLDOUT_START = date(2024, 1, 1)

SECTOR_DEAL_SERIES = Series("sector_id", "date", tiebreak="row_id")
HOME_TYPE_DEAL_SERIES = Series(("sector_id", "home_type"), "date", tiebreak="row_id")
PRICE_FEATURE_SPEC = Recipe("deal_price")


def _read_deals(
    spark: SparkSession, data_dir: str, series: Series = SECTOR_DEAL_SERIES
) -> DataFrame:
    return series.placeable(read_table(spark, data_dir, "resale_deals"))


def _build_deal_features(
    spark: SparkSession,
    data_dir: str,
    recipe: Recipe,
    series: Series = SECTOR_DEAL_SERIES,
) -> DataFrame:
    features_df = add_features(_read_deals(spark, data_dir), series, recipe)
    return select_columns(
        features_df, ["row_id", "sector_id", "date", *recipe.feature_names]
    )


def validate_series(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report null dates, duplicate dates, missing prices and validity for fitting, per sector."""
    deals_df = read_table(spark, data_dir, "resale_deals")
    return quality.validate_series(deals_df, SECTOR_DEAL_SERIES, ["deal_price"], strict)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price lags of 0, 1, 3 and 12 deals, and a lead of 1 deal."""
    recipe = Recipe("deal_price", lags=(0, 1, 3, 12, -1), windows=())
    lagged_df = _build_deal_features(spark, data_dir, recipe)
    return lagged_df.withColumnRenamed("deal_price_lag-1", "deal_price_lead1")


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean unit price over the previous 3 and 6 deals."""
    return _build_deal_features(spark, data_dir, Recipe("unit_price", lags=()))


def rolling_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volatility as the sample standard deviation of the previous 3 and 6 prices."""
    return _build_deal_features(
        spark, data_dir, Recipe("deal_price", lags=(), statistics="std")
    )


def rolling_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum and maximum unit price over the previous 3 and 12 deals."""
    recipe = Recipe("unit_price", lags=(), windows=(3, 12), statistics=("min", "max"))
    return _build_deal_features(spark, data_dir, recipe)


def rolling_sum_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum and count of non-missing floor areas over the previous 6 deals."""
    recipe = Recipe(
        "floor_area", lags=(), windows=6, statistics=("sum", "count"), min_periods=3
    )
    return _build_deal_features(spark, data_dir, recipe)


def rolling_median_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median of the previous 6 prices and the rank of the latest in that window."""
    recipe = Recipe(
        "deal_price", lags=(), windows=6, statistics=("median", "rank"), min_periods=3
    )
    return _build_deal_features(spark, data_dir, recipe)


def rolling_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the variance, standard error, skewness and kurtosis of the previous 12 prices."""
    moments = ("var", "sem", "skew", "kurt")
    recipe = Recipe(
        "deal_price", lags=(), windows=12, statistics=moments, min_periods=4
    )
    return _build_deal_features(spark, data_dir, recipe)


def rolling_min_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and stddev of the previous 6 and 500 prices, allowing partial windows."""
    recipe = Recipe(
        "deal_price",
        lags=(),
        windows=(6, 500),
        statistics=("mean", "std"),
        min_periods=1,
    )
    return _build_deal_features(spark, data_dir, recipe)


def descending_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price features in descending date order, so they cover subsequent deals."""
    return _build_deal_features(
        spark,
        data_dir,
        PRICE_FEATURE_SPEC,
        replace(SECTOR_DEAL_SERIES, ascending=False),
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace floor area and price with 20 lag and rolling features per sector and home type."""
    recipe = Recipe(
        ("floor_area", "deal_price"),
        lags=(1, 3),
        statistics=("mean", "std", "min", "max"),
    )
    deals_df = _read_deals(spark, data_dir, HOME_TYPE_DEAL_SERIES)
    return add_features(deals_df, HOME_TYPE_DEAL_SERIES, recipe).drop(*recipe.columns)


def features_in_input_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the price features and a row position, sorted in input order."""
    features_df = _build_deal_features(spark, data_dir, PRICE_FEATURE_SPEC).drop(
        "sector_id", "date"
    )
    return sort_with_position(features_df, "row_id").drop("row_id")


def history_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest deals per sector and home type needed for a 12-row window shifted by 2."""
    recipe = Recipe("deal_price", lags=(1, 3), windows=(6, 12), shift=2)
    tail_df = history.get_history_tail(
        _read_deals(spark, data_dir, HOME_TYPE_DEAL_SERIES),
        HOME_TYPE_DEAL_SERIES,
        recipe,
    )
    return select_columns(tail_df, ["row_id", *tail_df.columns])


def history_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the holdout deals with the lookback rows needed to compute their features."""
    deals_df = _read_deals(spark, data_dir)
    is_train = F.col("date") < HOLDOUT_START
    tail_df = history.get_history_tail(
        deals_df.filter(is_train), SECTOR_DEAL_SERIES, PRICE_FEATURE_SPEC
    )
    return history.prepend_history(
        deals_df.filter(~is_train), tail_df, SECTOR_DEAL_SERIES
    )


def fit_transform_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the price feature model on training deals, save and reload it, and transform the holdout."""
    deals_df = _read_deals(spark, data_dir)
    is_train = F.col("date") < HOLDOUT_START
    path = output or new_scratch_path(spark, "price-features")
    LagRoller(SECTOR_DEAL_SERIES, PRICE_FEATURE_SPEC).fit(
        deals_df.filter(is_train)
    ).write().session(spark).save(path)
    return (
        LagRollerModel.read()
        .session(spark)
        .load(path)
        .transform(deals_df.filter(~is_train))
    )


def panel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecaster features per sector and month: lags 1 and 3, and 3- and 6-month means."""
    return forecaster.add_panel_features(series_panel(spark, data_dir).drop("year"))


def fill_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training rows with the null features in each sector's warm-up months set to zero."""
    return features.fill_zero(
        panel_features(spark, data_dir), STANDARD_RECIPE.feature_names
    )


def drop_warmup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training rows excluding each sector's warm-up months, which have null features."""
    return features.drop_warmup(
        panel_features(spark, data_dir), STANDARD_RECIPE.feature_names
    )


def rolling_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 3-month rolling means shifted by 0, 3 and 12 months."""
    recipes = [
        Recipe("amount", lags=(), windows=3, shift=shift) for shift in (0, 3, 12)
    ]
    return add_features(
        series_panel(spark, data_dir).drop("year"), SECTOR_MONTHS, *recipes
    )


def side_column_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1-month lags and 6-month means of land sales and search volume per panel row."""
    side_tables = read_canonical_tables(
        spark, data_dir, "land_transactions", "search_index"
    )
    joined_df = with_side_measures(series_panel(spark, data_dir), side_tables)
    recipe = Recipe(("land_area", "price", "search_volume"), windows=6, min_periods=1)
    features_df = add_features(joined_df, SECTOR_MONTHS, recipe)
    return features_df.select("month", "sector", "amount", *recipe.feature_names)


def order_panel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the same panel and feature pipeline to monthly order value per customer."""
    orders_df = panel.clean_reports(
        read_table(spark, data_dir, "orders").dropna(
            subset=["o_orderdate", "o_custkey"]
        ),
        month_column="o_orderdate",
        sector_column="o_custkey",
        target_column="o_totalprice",
    )
    panel_df = panel.build_dense_panel(
        panel.sum_reports(orders_df), panel.collect_distinct_months(orders_df)
    )
    return forecaster.add_panel_features(panel_df.drop("year"))
