import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from panelcast.ml.stages import LagRoller, build_forecasting_pipeline
from panelcast.operators.features import Recipe, Series, add_features
from panelcast.sources.tables import create_small_dataframe
from tests.support import assert_same_rows, collect_rows

SCHEMA = "id int, g string, t string, y double"
SERIES = Series("g", "t")
RECIPE = Recipe("y", windows=3)
FEATURES = ["y_lag1", "y_rollmean3_s1_mp3"]


@pytest.fixture
def past(spark):
    rows = [(n, "a", f"2024-{n + 6}", float(n)) for n in (4, 2, 3, 1)]
    return create_small_dataframe(spark, [*rows, (5, "b", "2024-10", 10.0)], SCHEMA)


@pytest.fixture
def later(spark):
    return create_small_dataframe(
        spark,
        [
            (8, "a", "2024-11", None),
            (7, "c", "2024-11", 1.0),
            (6, "b", "2025-01", None),
        ],
        SCHEMA,
    )


def test_known_series_use_history_and_unseen_series_get_null_features(past, later):
    estimator = LagRoller(SERIES, RECIPE)
    assert estimator.feature_names == FEATURES
    features_df = estimator.fit(past).transform(later)
    assert_same_rows(
        features_df.select("g", *FEATURES),
        [("a", 4.0, 3.0), ("b", 10.0, None), ("c", None, None)],
    )


@pytest.mark.parametrize(
    ("settings", "kept"),
    [
        ({}, ["id", "g", "t", "y"]),
        ({"output": "drop_sources"}, ["id", "g", "t"]),
        ({"output": "features_only"}, []),
        ({"output": "features_only", "idCols": ["id"]}, ["id"]),
    ],
)
def test_output_columns_are_fixed_at_fit(past, later, settings, kept):
    model = LagRoller(SERIES, RECIPE, **settings).fit(past)
    assert (
        model.transform(later.withColumn("extra", F.lit(1))).columns == kept + FEATURES
    )


def test_output_is_sorted_by_order_cols(past, later):
    model = LagRoller(SERIES, RECIPE, "features_only", orderCols=["id"]).fit(past)
    assert collect_rows(model.transform(later)) == [
        (10.0, None),
        (None, None),
        (4.0, 3.0),
    ]


def test_rejects_invalid_input(past, later):
    estimator = LagRoller(SERIES, RECIPE)
    with pytest.raises(RuntimeError, match="not fitted"):
        estimator.transform(later)
    with pytest.raises(ValueError, match="column: g, y"):
        estimator.fit(past.drop("g", "y"))
    for invalid_time in (None, "soon"):
        with pytest.raises(ValueError, match="unreadable times"):
            estimator.fit(past.withColumn("t", F.lit(invalid_time).cast("string")))

    model = estimator.fit(past)
    with pytest.raises(ValueError, match="column: id"):
        model.transform(later.drop("id"))
    with pytest.raises(SparkRuntimeException, match="unreadable times"):
        model.transform(later.withColumn("t", F.lit("soon"))).collect()


def test_feature_spec_is_tunable_via_param_map(past, later):
    estimator = LagRoller(SERIES, RECIPE)
    model = estimator.fit(past, {estimator.recipe: Recipe("y", lags=4, windows=())})
    assert collect_rows(model.transform(later).filter("g = 'a'").select("y_lag4")) == [
        (1.0,)
    ]


def test_unfitted_and_fitted_pipelines_can_be_saved_and_loaded(past, later, tmp_path):
    build_forecasting_pipeline(SERIES, RECIPE, "y", LinearRegression()).save(
        str(tmp_path / "unfitted")
    )
    pipeline = Pipeline.load(str(tmp_path / "unfitted"))
    estimator = pipeline.getStages()[0]
    assert (estimator.getSeries(), estimator.getRecipe()) == (SERIES, RECIPE)
    fitted_model = pipeline.fit(past)
    fitted_model.save(str(tmp_path / "model"))
    loaded_model = PipelineModel.load(str(tmp_path / "model"))
    assert_same_rows(
        *(
            model.transform(later).drop("features")
            for model in (loaded_model, fitted_model)
        )
    )


@pytest.mark.parametrize("ascending", [True, False])
def test_split_within_tied_timestamps_matches_single_pass_features(spark, ascending):
    months = sorted([1, 2, 2, 2, 2, 3], reverse=not ascending)
    rows = [(n, "a", f"2024-{month}", 9.0 - n) for n, month in enumerate(months)]
    rows = create_small_dataframe(spark, rows, SCHEMA)
    series = Series("g", "t", "id", ascending)
    features_df = (
        LagRoller(series, RECIPE)
        .fit(rows.filter("id < 3"))
        .transform(rows.filter("id >= 3"))
    )
    assert_same_rows(features_df, add_features(rows, series, RECIPE).filter("id >= 3"))
