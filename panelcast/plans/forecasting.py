"""Jobs that train, evaluate, tune and apply models to forecast each sector's monthly amount."""

from pyspark.ml import Estimator
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.ml import metrics, selection, tuning, validation, workflow
from panelcast.ml.forecaster import LABEL, SECTOR_MONTHS, STANDARD_RECIPE, Forecaster
from panelcast.ml.linear import LeastSquares, monthly_moments
from panelcast.ml.stages import build_forecasting_pipeline
from panelcast.ml.trees import Boosting, Forest, TrainingSet
from panelcast.operators.dataset import with_side_measures
from panelcast.operators.features import Recipe, fill_zero
from panelcast.operators.panel import (
    build_dense_panel,
    get_latest_reports,
    collect_distinct_months,
)
from panelcast.plans.features import HOLDOUT_START, panel_features
from panelcast.plans.inputs import read_canonical_tables, read_reports
from panelcast.plans.panel import series_panel
from panelcast.sources.sinks import write_json, write_months
from panelcast.sources.tables import SIDE_TABLES, create_small_dataframe
from panelcast.workspace import checkpoint, new_scratch_path, materialize

HOLDOUT = validation.make_holdout_fold(HOLDOUT_START)
FEATURES = STANDARD_RECIPE.feature_names

CANDIDATE_FEATURE_SPECS = {
    "last": Recipe(LABEL, lags=1, windows=()),
    "default": Recipe(LABEL),
    "standard": STANDARD_RECIPE,
    "yearly": Recipe(LABEL, lags=(1, 3, 12), windows=(3, 6, 12)),
}

# Side columns that are plausible predictors of sales, and so worth evaluating individually.
CANDIDATE_SIDE_COLUMNS = (
    "land_area",
    "price",
    "planned_units",
    "land_quota",
    "residents",
    "shops",
)

_FORECAST_COLUMNS = ["month", "sector", LABEL, "prediction"]


def _build_modelling_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the panel features with all numeric side columns and materialize the result."""
    side_tables = read_canonical_tables(spark, data_dir, *SIDE_TABLES)
    return with_side_measures(panel_features(spark, data_dir), side_tables, store=True)


def linear_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-month-ahead holdout forecasts from a least squares model."""
    features_df = checkpoint(panel_features(spark, data_dir))
    moments_by_month = monthly_moments(features_df, [*FEATURES, LABEL])
    folds = [HOLDOUT] if any(map(HOLDOUT.trains, moments_by_month)) else []
    return validation.predict_folds(
        features_df, FEATURES, moments_by_month, folds
    ).select(_FORECAST_COLUMNS)


def staged_forecast(
    spark: SparkSession, data_dir: str, regressor: Estimator | None = None
) -> DataFrame:
    """Forecast the holdout using an ML pipeline with any MLlib regressor (linear by default)."""
    train_df, test_df = HOLDOUT.split(
        checkpoint(series_panel(spark, data_dir).drop("year"))
    )
    pipeline = build_forecasting_pipeline(
        SECTOR_MONTHS, STANDARD_RECIPE, LABEL, regressor or LinearRegression()
    )
    return pipeline.fit(train_df).transform(test_df).select(_FORECAST_COLUMNS)


def _forecast_with_trees(
    spark: SparkSession, data_dir: str, learner: Forest | Boosting
) -> DataFrame:
    train_df, test_df = HOLDOUT.split(checkpoint(panel_features(spark, data_dir)))
    return (
        learner.fit(train_df, FEATURES, LABEL)
        .predict(test_df)
        .select(_FORECAST_COLUMNS)
    )


def forest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-month-ahead holdout forecasts from a random forest."""
    return _forecast_with_trees(spark, data_dir, Forest())


def boosted_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-month-ahead holdout forecasts from gradient-boosted trees."""
    return _forecast_with_trees(spark, data_dir, Boosting())


def baseline_side_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict all panel rows with a random forest using only side columns, not target history."""
    features_df = _build_modelling_table(spark, data_dir)
    train_df, _ = HOLDOUT.split(features_df)
    model = workflow.WIDE_LEARNER.fit(
        train_df, workflow.side_features(features_df), LABEL
    )
    is_holdout = HOLDOUT.tests(F.col("month")).alias("is_holdout")
    return model.predict(features_df).select(
        "month", "sector", LABEL, is_holdout, "prediction"
    )


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the linear forecasts overall, by month and by sector."""
    return metrics.scores_by(linear_forecast(spark, data_dir), ["month", "sector"])


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate p50, p90 and p99 errors of the linear forecasts per month."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return metrics.error_quantiles(linear_forecast(spark, data_dir), "month", quantiles)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank three model families on the holdout under both missing-feature policies."""
    features_df = checkpoint(panel_features(spark, data_dir))
    leaderboard = selection.compare_models(features_df, FEATURES, HOLDOUT)
    return create_small_dataframe(spark, leaderboard, selection.LEADERBOARD_SCHEMA)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the lag, rolling and side features by random forest feature importance."""
    train_df, _ = HOLDOUT.split(_build_modelling_table(spark, data_dir))
    feature_groups = {"history": FEATURES, "side": workflow.side_features(train_df)}
    training_set = TrainingSet.prepare(
        train_df, [*FEATURES, *feature_groups["side"]], LABEL
    )
    ranking = selection.rank_features(
        training_set, feature_groups, workflow.WIDE_LEARNER
    )
    return create_small_dataframe(spark, ranking, selection.RANKING_SCHEMA)


def feature_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run backward elimination from ten candidate features to one, reporting errors per step."""
    side_tables = read_canonical_tables(
        spark, data_dir, "land_transactions", "sector_plans", "sector_poi"
    )
    features_df = with_side_measures(panel_features(spark, data_dir), side_tables)
    return selection.eliminate_features(
        features_df, [*FEATURES, *CANDIDATE_SIDE_COLUMNS], HOLDOUT
    )


def time_series_split(
    spark: SparkSession, data_dir: str, n_folds: int = 5
) -> DataFrame:
    """Assign panel rows to the train and test sets of each expanding-window fold."""
    reports_df = read_reports(spark, data_dir)
    months = collect_distinct_months(reports_df)
    panel_df = build_dense_panel(get_latest_reports(reports_df), months).drop("year")
    return validation.assign_folds(
        panel_df, validation.make_expanding_folds(months, n_folds)
    )


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the linear forecaster with 5-fold time series cross-validation."""
    return validation.cross_validate(
        checkpoint(panel_features(spark, data_dir)), FEATURES
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each holdout month with a linear model refitted on the preceding months."""
    features_df = checkpoint(panel_features(spark, data_dir))
    backtest_df = validation.walk_forward(features_df, FEATURES, HOLDOUT_START)
    return backtest_df.select("month", "sector", LABEL, "n_train", "prediction")


def random_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate 4 GBT hyperparameter sets on 3 folds, then refit the best on all data and save it."""
    features_df = materialize(panel_features(spark, data_dir), "panel-features")
    search_result = tuning.random_search(
        features_df, FEATURES, tuning.draw_candidates(4)
    )
    best_model = Forecaster.from_regressor(
        search_result.best.fit(features_df, FEATURES, LABEL), features_df
    )
    best_model.save(output or new_scratch_path(spark, "tuned-forecaster"))
    return search_result.trials.drop("trees")


def tuned_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare tuned and untuned GBT forecasts on 3 folds and the holdout; save the tuned model."""
    features_df = materialize(panel_features(spark, data_dir), "panel-features")
    comparison = tuning.challenge(
        features_df, FEATURES, HOLDOUT, tuning.draw_candidates(4)
    )
    output = output or new_scratch_path(spark, "tuned-forecaster")
    Forecaster.from_regressor(
        comparison.search.best.fit(features_df, FEATURES, LABEL), features_df
    ).save(output)
    for name, report_df in (
        ("trials", comparison.search.trials),
        ("holdout", comparison.scores),
    ):
        write_json(report_df.coalesce(1), f"{output}/reports/{name}")
    prediction_columns = ["untuned_prediction", "tuned_prediction"]
    return comparison.forecasts.select(
        "fold", "month", "sector", LABEL, *prediction_columns
    )


def feature_recipe_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank four lag and window configurations by 5-fold time series cross-validation error."""
    return tuning.search_recipes(series_panel(spark, data_dir), CANDIDATE_FEATURE_SPECS)


def train_and_publish_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the training workflow, save the final forecaster and return each stage's metrics.

    The workflow joins the side tables, compares models, selects features and tunes hyperparameters.
    """
    return workflow.train_and_publish(
        series_panel(spark, data_dir),
        read_canonical_tables(spark, data_dir, *SIDE_TABLES),
        HOLDOUT,
        output or new_scratch_path(spark, "forecaster"),
    )


def model_roundtrip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return a forecaster's holdout predictions before saving and after reloading it."""
    train_df, test_df = HOLDOUT.split(
        checkpoint(series_panel(spark, data_dir).drop("year"))
    )
    path = output or new_scratch_path(spark, "forecaster")
    model = Forecaster.fit(train_df)
    model.save(path)

    join_keys = ["month", "sector"]
    before_df = model.transform(test_df).select(
        *join_keys, F.col("prediction").alias("prediction_before")
    )
    after_df = fill_zero(Forecaster.load(spark, path).transform(test_df), FEATURES)
    joined_df = after_df.withColumnRenamed("prediction", "prediction_after").join(
        before_df, join_keys
    )
    return joined_df.select(
        *join_keys, LABEL, *FEATURES, "prediction_before", "prediction_after"
    )


def next_month_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast the next month for each sector, overwriting only that month's output partition."""
    forecasts_df = (
        Forecaster.fit(series_panel(spark, data_dir)).forecast().drop("horizon")
    )
    write_months(forecasts_df, output or new_scratch_path(spark, "forecasts"))
    return forecasts_df


def recursive_forecast(
    spark: SparkSession, data_dir: str, horizon: int = 12
) -> DataFrame:
    """Forecast ``horizon`` months ahead per sector, using earlier predictions as inputs."""
    linear_model = Forecaster.fit(series_panel(spark, data_dir), LeastSquares())
    return linear_model.forecast(horizon).drop(*FEATURES)
